"""Idempotent incremental loads that count each row exactly once, even if it is duplicated or arrives late.

Deduplication state is kept in a date-partitioned table rather than in memory. An update reads only
the affected partitions and is safe to retry after an interruption at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.operators.skew import split_by_possible_match
from clickmill.session import materialize
from clickmill.sources import filesystem
from clickmill.sources.parquet import DatedTable
from clickmill.sources.versioned import KeyedTable


class AppendResult(NamedTuple):
    """The inserted rows and all distinct dates in the input."""

    inserted: DataFrame
    days: list[date | None]


def append_missing(
    table: DatedTable, df: DataFrame, key_cols: Sequence[str]
) -> AppendResult:
    """Append rows whose key is not in the table, using null-safe equality. ``df`` must already be deduplicated."""
    df = materialize(df)
    days = [row.dt for row in df.select("dt").distinct().collect()]
    if table.exists():
        existing_df, _ = split_by_possible_match(table.read_days(days), df, key_cols)
        join_conditions = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"known.{name}")) for name in key_cols
        ]
        df = materialize(
            df.alias("new").join(
                existing_df.alias("known"), join_conditions, "left_anti"
            )
        )
    table.append(df)
    return AppendResult(df, days)


@dataclass(frozen=True)
class RunningTotals:
    """Incrementally maintained totals per key over all distinct rows added so far.

    ``summarise`` aggregates rows into totals, and ``combine`` holds the aggregate expressions that merge them.
    Each new row is appended to the ``ledger`` with ``load_no`` set to the first version of ``totals`` that
    will include it. If a run is interrupted between the two writes, that version stays uncommitted and
    the next run picks up the pending rows from the ledger. Repeating a completed run adds nothing.
    """

    ledger: DatedTable
    totals: KeyedTable
    summarise: Callable[[DataFrame], DataFrame]
    combine: Sequence[Column]

    def add(self, df: DataFrame) -> None:
        """Add previously unseen rows of ``df`` to the totals, writing only the affected keys."""
        spark = self.totals.spark
        marker_path = f"{self.totals.path}/last_run"
        was_interrupted = filesystem.read_text(spark, marker_path) == "started"
        filesystem.write_text(spark, marker_path, "started")

        load_no = self.totals.version() + 1
        batch_df = df.distinct().withColumn("load_no", F.lit(load_no).cast("bigint"))
        days = append_missing(self.ledger, batch_df, df.columns).days
        # Only an interrupted run can leave pending rows outside this batch's date partitions.
        ledger_df = (
            self.ledger.read() if was_interrupted else self.ledger.read_days(days)
        )
        self._fold_in(
            materialize(self.summarise(ledger_df.filter(F.col("load_no") == load_no)))
        )
        filesystem.write_text(spark, marker_path, "finished")

    def _fold_in(self, changes_df: DataFrame) -> None:
        if not changes_df.isEmpty():
            key_cols = list(self.totals.key)
            existing_df = self.totals.candidates_for(changes_df).join(
                changes_df, key_cols, "left_semi"
            )
            self.totals.upsert(
                materialize(
                    existing_df.unionByName(changes_df)
                    .groupBy(*key_cols)
                    .agg(*self.combine)
                )
            )
