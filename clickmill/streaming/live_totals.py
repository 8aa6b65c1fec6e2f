"""Metric tables updated incrementally from the live feed. Each batch adds only rows not already counted."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import (
    explode_session_and_user,
    is_funnel_stage,
    is_event_type,
    purchase_cents,
)
from clickmill.functions.money import amount_or_zero, from_cents
from clickmill.functions.reshape import alias_columns
from clickmill.functions.times import hour_start
from clickmill.operators.cleaning import with_date
from clickmill.operators.rfm import buyer_purchases, buyer_totals
from clickmill.plans import compaction
from clickmill.plans.increments import RunningTotals
from clickmill.schema import CART, EVENT_COLUMNS, PURCHASE, VIEW
from clickmill.sources.parquet import DatedTable
from clickmill.sources.versioned import USER_PARTITIONS, KeyedTable, hash_partition_expr
from clickmill.streaming.detail_ingest import MAX_DELAY, quarantine_reason
from clickmill.streaming.job import StreamJob


class LiveTotals(StreamJob):
    """A streaming job that maintains :class:`RunningTotals` over its prepared rows."""

    @property
    @abstractmethod
    def running(self) -> RunningTotals:
        """The job's deduplication ledger and running totals."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.running.add(batch_df)

    def backfill(self, history_df: DataFrame) -> None:
        """Backfill the totals from stored history, which may overlap with the feed. The stream must not be running."""
        self.running.add(self.prepare(history_df))

    def compact(self) -> None:
        compaction.compact(self.running.ledger)

    def _ledger(self, schema_ddl: str) -> DatedTable:
        return DatedTable(
            self.spark,
            f"{self.folder}/ledger",
            f"{schema_ddl}, load_no bigint, dt date",
        )

    def _totals(
        self, schema_ddl: str, key: list[str], num_partitions: int = 1
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/totals",
            schema_ddl,
            key,
            hash_partition_expr(key, num_partitions),
        )


class DailyFunnel(LiveTotals):
    """Exact distinct session and user counts per day and funnel stage, regardless of how late events arrive.

    The ledger has one row per session and one per user for each day and stage, which makes the
    distinct counts additive across batches.
    """

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            with_date(messages.filter(is_funnel_stage()))
            .dropna(subset="dt")
            .select("dt", "event_type", explode_session_and_user())
        )

    @property
    def running(self) -> RunningTotals:
        key = ["dt", "event_type"]
        id_columns = {"session_count": "user_session", "user_count": "user_id"}
        return RunningTotals(
            ledger=self._ledger(
                "event_type string, user_session string, user_id bigint"
            ),
            totals=self._totals(
                "dt date, event_type string, session_count bigint, user_count bigint",
                key,
            ),
            summarise=lambda df: df.groupBy(*key).agg(
                *[F.count(col).alias(name) for name, col in id_columns.items()]
            ),
            combine=[F.sum(name).alias(name) for name in id_columns],
        )

    def table(self) -> DataFrame:
        return self.running.totals.read()


@dataclass(frozen=True)
class HourlyKpis(LiveTotals):
    """Hourly event, view, cart and purchase counts and GMV, excluding messages more than ``max_delay`` late."""

    max_delay: timedelta = MAX_DELAY

    def prepare(self, messages: DataFrame) -> DataFrame:
        on_time_df = with_date(messages).filter(
            quarantine_reason(F.col("event_timestamp"), self.max_delay).isNull()
        )
        return on_time_df.select(
            *EVENT_COLUMNS, hour_start("event_timestamp").alias("hour_start"), "dt"
        )

    @property
    def running(self) -> RunningTotals:
        metrics = {
            "event_count": F.count("*"),
            "pv": F.count_if(is_event_type(VIEW)),
            "carts": F.count_if(is_event_type(CART)),
            "purchases": F.count_if(is_event_type(PURCHASE)),
            "cents": F.sum(purchase_cents()),
        }
        return RunningTotals(
            ledger=self._ledger(f"{schema.EVENT}, hour_start timestamp"),
            totals=self._totals(
                "hour_start timestamp, event_count bigint, pv bigint, carts bigint, purchases bigint, cents double",
                ["hour_start"],
            ),
            summarise=lambda df: df.groupBy("hour_start").agg(*alias_columns(metrics)),
            combine=[F.sum(name).alias(name) for name in metrics],
        )

    def table(self) -> DataFrame:
        return (
            self.running.totals.read()
            .withColumn("gmv", amount_or_zero(F.col("cents")))
            .drop("cents")
        )


@dataclass(frozen=True)
class BuyerTotals(LiveTotals):
    """Each buyer's last purchase date, purchase count and total spend, stored in ``parts`` hash partitions."""

    parts: int = USER_PARTITIONS

    def prepare(self, messages: DataFrame) -> DataFrame:
        return with_date(buyer_purchases(messages)).select(*EVENT_COLUMNS, "dt")

    @property
    def running(self) -> RunningTotals:
        agg_funcs = {"last_purchase_date": F.max, "frequency": F.sum, "cents": F.sum}
        return RunningTotals(
            ledger=self._ledger(schema.EVENT),
            totals=self._totals(
                "user_id bigint, last_purchase_date date, frequency bigint, cents double",
                ["user_id"],
                self.parts,
            ),
            summarise=buyer_totals,
            combine=[
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            ],
        )

    def table(self) -> DataFrame:
        return self.running.totals.read().select(
            "user_id",
            "last_purchase_date",
            F.col("frequency").cast("int"),
            from_cents(F.col("cents")).alias("monetary"),
        )
