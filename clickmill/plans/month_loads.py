"""Incremental monthly loads that keep the warehouse detail table equal to a full load of all months loaded so far.

There are two cross-month dependencies: a session may exceed the bot threshold only once a later month is
loaded, and a month may contain late-arriving or undated rows. A ledger stored next to the table tracks both.
For each month it holds a row count and checksum per session and date, plus the out-of-month rows themselves
in the ``stray`` column. Each date's expected digest is computed from the ledger, and only date partitions
whose digest has changed are rewritten.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.reshape import create_literal_df, union_all
from clickmill.functions.times import year_month
from clickmill.operators import folding
from clickmill.operators.bots import BOT_THRESHOLD, sessions_over_threshold
from clickmill.operators.cleaning import (
    deduplicate_events,
    to_warehouse_detail,
    with_date,
)
from clickmill.operators.skew import exclude_keys
from clickmill.schema import EVENT_COLUMNS
from clickmill.session import materialize, under_own_setting
from clickmill.sources import filesystem, parquet, reports
from clickmill.sources.raw_tables import RawTable
from clickmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    f"user_session string, dt date, stray struct<{schema.EVENT}>, "
    "event_count bigint, checksum decimal(30, 0), dt_month string"
)
_NULL_DATE_KEY = ""
_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
_MERGERS_PER_READER = 2

# Date key -> source month -> [row count, checksum, deduplicate flag]. None marks a write in progress.
Digests = dict[str, dict[str, list] | None]


class DayChange(NamedTuple):
    """The number of raw rows that a load added to and removed from a date."""

    dt: date | None
    rows_added: int
    rows_withdrawn: int


def load_months(
    raw_table: RawTable,
    months: Sequence[str] = (),
    bot_threshold: int = BOT_THRESHOLD,
    *,
    deduplicate: bool = False,
    force: bool = False,
) -> list[DayChange]:
    """Load the given months of the raw table (all by default), and return the changes for each date written.

    Bot detection covers all months loaded so far and counts each once, so reloading a month is idempotent.
    A month must be reloaded if its files change. An interrupted load is completed by the next one. ``force``
    also rewrites dates that appear up to date. Dates loaded by another job are never overwritten with only
    out-of-month rows.
    """
    untracked_days = set(map(_date_to_key, raw_table.warehouse.days())) - set(
        _recorded(raw_table.warehouse)
    )
    protected_days = [day for day in untracked_days if day[:7] not in months]
    if (
        months
        and protected_days
        and not with_date(raw_table.read(months))
        .filter(_date_key_filter(protected_days))
        .isEmpty()
    ):
        raise ValueError(
            "These months hold rows of days loaded by another job, which loading them would replace."
        )
    _update_ledger(raw_table, months)
    return _rewrite_stale_partitions(
        raw_table, bot_threshold, deduplicate, first_day=_NULL_DATE_KEY, force=force
    )


def load_days_since(
    raw_table: RawTable,
    since: date,
    bot_threshold: int = BOT_THRESHOLD,
    *,
    deduplicate: bool = False,
) -> list[DayChange]:
    """Update dates on or after ``since`` to match a full load, deferring earlier and undated rows to a later load.

    Months before ``since`` are read only if they are not yet in the ledger.
    """
    ledger_partitions = filesystem.list_names(
        raw_table.spark, _ledger_path(raw_table.warehouse)
    )
    pending_months = [
        month
        for month in raw_table.register()
        if month >= _date_to_key(since)[:7]
        or f"dt_month={month}" not in ledger_partitions
    ]
    if pending_months:
        _update_ledger(raw_table, pending_months)
    return _rewrite_stale_partitions(
        raw_table,
        bot_threshold,
        deduplicate,
        first_day=_date_to_key(since),
        force=False,
    )


def load_months_sequentially(
    raw_table: RawTable, months: Sequence[str], bot_threshold: int = BOT_THRESHOLD
) -> DataFrame:
    """Load one month at a time, and report counts after each load for every date that has rows or was just emptied."""
    load_summaries = []
    for load_no, month in enumerate(months, start=1):
        day_changes = load_months(raw_table, [month], bot_threshold)
        changes_df = create_literal_df(
            raw_table.spark,
            day_changes,
            "dt date, rows_added bigint, rows_withdrawn bigint",
        )
        stored_df = raw_table.warehouse.detail().selectExpr(
            "dt", "1 AS row_count", "price_is_illegal AS illegal_price_count"
        )
        combined_df = changes_df.unionByName(stored_df, allowMissingColumns=True)
        daily_df = combined_df.groupBy("dt").agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:]]
        )
        load_summaries.append(
            materialize(
                daily_df.select(
                    F.lit(load_no).alias("load_no"), F.lit(month).alias("dt_month"), "*"
                )
            )
        )
    return union_all(load_summaries)


def mark_all_stale(warehouse: Warehouse) -> None:
    """Invalidate all recorded digests when another job writes the detail table, so the next load rewrites each date."""
    _record(warehouse, dict.fromkeys(_recorded(warehouse)))


def _update_ledger(raw_table: RawTable, months: Sequence[str]) -> None:
    """Overwrite the ledger partitions for ``months`` in a single pass over their raw rows."""
    is_out_of_month = ~year_month("dt").eqNullSafe(F.col("dt_month"))
    events_df = with_date(raw_table.read(months)).withColumns(
        {
            "stray": F.when(is_out_of_month, F.struct(*EVENT_COLUMNS)),
            # Count duplicate out-of-month rows per task to limit how many events one ledger row represents.
            "task": F.when(is_out_of_month, F.spark_partition_id()),
            "hash": F.xxhash64(*EVENT_COLUMNS, *map(F.isnull, EVENT_COLUMNS)).cast(
                "decimal(20, 0)"
            ),
        }
    )
    counts_df = events_df.groupBy(
        "user_session", "dt", "stray", "task", "dt_month"
    ).agg(F.count("*").alias("event_count"), F.sum("hash").alias("checksum"))
    # Add a placeholder row per month so that months that are now empty are also overwritten.
    placeholders_df = create_literal_df(raw_table.spark, zip(months), "dt_month string")
    entries_df = counts_df.drop("task").unionByName(
        placeholders_df, allowMissingColumns=True
    )
    # Use more shuffle partitions than input partitions so that the data per task doesn't grow with the event log.
    num_partitions = max(
        int(raw_table.spark.conf.get(_SHUFFLE_TASKS)),
        _MERGERS_PER_READER * events_df.rdd.getNumPartitions(),
    )
    with under_own_setting(
        entries_df, _SHUFFLE_TASKS, str(num_partitions)
    ) as configured_df:
        parquet.replacing_partitions(configured_df, "dt_month").parquet(
            _ledger_path(raw_table.warehouse), compression="zstd"
        )


def _rewrite_stale_partitions(
    raw_table: RawTable,
    bot_threshold: int,
    deduplicate: bool,
    first_day: str,
    force: bool,
) -> list[DayChange]:
    """Rewrite date partitions on or after ``first_day`` whose recorded digest differs from the ledger's."""
    warehouse = raw_table.warehouse
    recorded = _recorded(raw_table.warehouse)
    ledger_df = parquet.read_or_empty(
        raw_table.spark, _ledger_path(warehouse), _LEDGER_SCHEMA
    ).dropna(subset="event_count")
    bot_sessions_df = materialize(sessions_over_threshold(ledger_df, bot_threshold))
    non_bot_df = exclude_keys(ledger_df, bot_sessions_df, "user_session")

    expected: Digests = {day: {} for day in recorded}
    for day, month, row_count, checksum in (
        non_bot_df.groupBy("dt", "dt_month").sum("event_count", "checksum").collect()
    ):
        expected.setdefault(_date_to_key(day), {})[month] = [
            row_count,
            str(checksum),
            deduplicate,
        ]
    stale_days = [
        day
        for day in expected
        if day >= first_day and (force or expected[day] != recorded.get(day))
    ]
    log.info("%d of %d dates are to be written", len(stale_days), len(expected))
    if not stale_days:
        return []

    out_of_month_df = non_bot_df.filter(
        F.col("stray").isNotNull() & _date_key_filter(stale_days)
    )
    events_df = out_of_month_df.select(
        "stray", F.explode(F.sequence(F.lit(1), "event_count"))
    ).select("stray.*")
    unshuffled_dfs = []
    if month_counts := _count_in_month_rows(expected, stale_days):
        if missing_months := set(month_counts) - set(raw_table.register()):
            raise FileNotFoundError(
                f"The raw table no longer has the months {sorted(missing_months)}."
            )
        in_month_df = with_date(raw_table.read(sorted(month_counts))).filter(
            _date_key_filter(stale_days) & (year_month("dt") == F.col("dt_month"))
        )
        in_month_df = exclude_keys(
            in_month_df.select(*EVENT_COLUMNS, "dt_month"),
            bot_sessions_df,
            "user_session",
        )
        # Write large months directly from the tasks that read them, unless deduplication requires a shuffle.
        large_months = [
            month
            for month in sorted(month_counts)
            if month_counts[month] > folding.ROWS_PER_TASK and not deduplicate
        ]
        unshuffled_dfs = [
            _month_detail(in_month_df, month, month_counts[month])
            for month in large_months
        ]
        events_df = events_df.union(
            in_month_df.filter(~F.col("dt_month").isin(large_months)).drop("dt_month")
        )

    _record(warehouse, recorded | dict.fromkeys(stale_days))
    warehouse.replace_days(
        to_warehouse_detail(
            deduplicate_events(events_df) if deduplicate else events_df
        ),
        *unshuffled_dfs,
    )
    warehouse.empty_days(_key_to_date(day) for day in stale_days if not expected[day])
    _record(warehouse, recorded | {day: expected[day] for day in stale_days})
    return [
        _compute_day_change(day, recorded.get(day) or {}, expected[day])
        for day in stale_days
    ]


def _count_in_month_rows(digests: Digests, days: Sequence[str]) -> Counter[str]:
    """Count each source month's rows for the ``days`` that fall within that month."""
    month_counts: Counter[str] = Counter()
    for day in days:
        if digest := digests[day].get(day[:7]):
            month_counts[day[:7]] += digest[0]
    return month_counts


def _month_detail(events_df: DataFrame, month: str, row_count: int) -> DataFrame:
    """Return one month's detail rows, coalesced based on ``row_count`` because each task may write a file per date."""
    return to_warehouse_detail(events_df.filter(F.col("dt_month") == month)).coalesce(
        row_count // folding.ROWS_PER_TASK + 1
    )


def _compute_day_change(
    day: str, before: dict[str, list], after: dict[str, list]
) -> DayChange:
    deltas = [
        after.get(month, [0])[0] - before.get(month, [0])[0] for month in before | after
    ]
    return DayChange(
        _key_to_date(day),
        sum(delta for delta in deltas if delta > 0),
        -sum(delta for delta in deltas if delta < 0),
    )


def _date_to_key(day: date | None) -> str:
    return day.isoformat() if day else _NULL_DATE_KEY


def _key_to_date(key: str) -> date | None:
    return date.fromisoformat(key) if key else None


def _date_key_filter(date_keys: Sequence[str]) -> Column:
    return parquet.date_filter(list(map(_key_to_date, date_keys)))


def _ledger_path(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/month_loads/ledger"


def _recorded(warehouse: Warehouse) -> Digests:
    return (
        reports.read_json(warehouse.spark, f"{warehouse.folder}/month_loads/days.json")
        or {"days": {}}
    )["days"]


def _record(warehouse: Warehouse, digests: Digests) -> None:
    reports.write_json(
        warehouse.spark, f"{warehouse.folder}/month_loads/days.json", {"days": digests}
    )
