"""Cohort retention.

Events are first aggregated by :func:`active_days`. This leaves at most one row per user and calendar
day, so highly active users do not skew later steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type
from clickmill.functions.reshape import stack_records
from clickmill.schema import VIEW

# Number of days a cohort is tracked in the warehouse and the heat map.
RETENTION_WINDOW_DAYS = 14

# The heat map's colour scale is capped at this percentile of its cells or at the floor, whichever is higher.
_COLOR_CAP_PERCENTILE = 0.95
_COLOR_CAP_FLOOR = 0.15


def active_days(events: DataFrame, cohort_event: str | None = None) -> DataFrame:
    """Return one row per user and day. ``starts`` flags days with ``cohort_event``, or all days if it is None."""
    is_cohort_event = (
        F.lit(True) if cohort_event is None else is_event_type(cohort_event)
    )
    return (
        events.dropna(subset=["user_id", "dt"])
        .groupBy("user_id", "dt")
        .agg(F.bool_or(is_cohort_event).alias("starts"))
    )


def cohort_retention(
    events: DataFrame, *, cohort_event: str | None = None, max_period: int | None = None
) -> DataFrame:
    """Compute retention for daily cohorts by number of days since the cohort date.

    The cohort date is that of the user's first event, or first ``cohort_event`` if given. Any event counts as activity.
    """
    activity = _with_cohort(events, cohort_event).withColumn(
        "period", F.datediff("dt", "cohort_date")
    )
    in_retention_window = (
        F.col("period") >= 0
        if max_period is None
        else F.col("period").between(0, max_period)
    )
    return count_cohorts(activity.filter(in_retention_window), "cohort_date")


def calendar_retention(events: DataFrame, cohort_event: str | None = VIEW) -> DataFrame:
    """Compute retention for weekly cohorts by ISO week and for monthly cohorts by calendar month."""

    def periods_since_cohort_start(grain: str) -> Column:
        period_start = F.trunc("dt", grain)
        cohort_start = F.trunc("cohort_date", grain)
        return (
            F.datediff(period_start, cohort_start) / 7
            if grain == "week"
            else F.months_between(period_start, cohort_start)
        ).cast("int")

    cohort_periods = stack_records(
        {
            "grain": grain,
            "cohort_start": F.trunc("cohort_date", grain),
            "period": periods_since_cohort_start(grain),
        }
        for grain in ("week", "month")
    )
    user_periods = (
        _with_cohort(events, cohort_event)
        .select("user_id", cohort_periods)
        .filter(F.col("period") >= 0)
        .distinct()
    )
    return count_cohorts(user_periods, "grain", "cohort_start")


def count_cohorts(user_periods: DataFrame, *cohort_columns: str) -> DataFrame:
    """Build a retention table from ``user_periods``, which has one row per user and active ``period``."""
    return _with_rates(
        user_periods.groupBy(*cohort_columns, "period").agg(
            F.count("*").alias("retention_count")
        ),
        *cohort_columns,
    )


def next_day_retention(events: DataFrame) -> DataFrame:
    """Count daily active users, both new and returning, and how many are active again the next day."""
    next_active_date = F.lead("dt").over(Window.partitionBy("user_id").orderBy("dt"))
    return (
        active_days(events)
        .withColumn("returns", F.datediff(next_active_date, "dt") == 1)
        .groupBy("dt")
        .agg(
            F.count("*").alias("active_count"),
            F.count_if("returns").alias("retention_count"),
        )
        .withColumn("retention_rate", F.col("retention_count") / F.col("active_count"))
    )


def pooled_retention_curve(retention: DataFrame) -> DataFrame:
    """Pool cohorts into one curve: total retained users divided by total cohort size for each period."""
    return (
        retention.groupBy("period")
        .agg(
            F.count("*").alias("cohort_count"),
            F.sum("retention_count").alias("retention_count"),
            F.sum("cohort_size").alias("cohort_size"),
        )
        .withColumn("retention_rate", F.col("retention_count") / F.col("cohort_size"))
    )


def heat_map(retention: DataFrame, days: int = RETENTION_WINDOW_DAYS) -> DataFrame:
    """Pivot a retention table to one row per cohort and one column per day, and add the colour scale cap."""
    period = F.col("period")
    rate = F.col("retention_rate")
    # The unpartitioned window is safe: it holds at most ``days + 1`` rows per cohort date.
    percentile_rate = F.percentile(
        F.when(period > 0, rate), _COLOR_CAP_PERCENTILE
    ).over(Window.partitionBy())
    return (
        retention.filter(period <= days)
        .withColumn(
            "color_cap",
            F.greatest(
                F.coalesce(percentile_rate, F.lit(1.0)), F.lit(_COLOR_CAP_FLOOR)
            ),
        )
        .groupBy("cohort_date", "cohort_size")
        .agg(
            *[
                F.max(F.when(period == day, rate)).alias(f"day_{day}")
                for day in range(1, days + 1)
            ],
            F.max("color_cap").alias("color_cap"),
        )
    )


def build_user_state(
    events: DataFrame, max_period: int = RETENTION_WINDOW_DAYS
) -> DataFrame:
    """Build the per-user state for incremental updates: ``cohort_date`` and active ``periods``.

    New events can only move a cohort date earlier, so days beyond ``max_period`` are safe to drop.
    """
    return (
        _with_cohort(events, None)
        .withColumn("period", F.datediff("dt", "cohort_date"))
        .filter(F.col("period") <= max_period)
        .groupBy("user_id", "cohort_date")
        .agg(F.sort_array(F.collect_list("period")).alias("periods"))
    )


def changed_users(
    existing_state: DataFrame,
    new_activity: DataFrame,
    max_period: int = RETENTION_WINDOW_DAYS,
) -> DataFrame:
    """Return the user states changed by ``new_activity``, with the previous state, if any, in ``former``.

    ``existing_state`` must include the stored state of every user in ``new_activity``.
    """
    existing_activity = _explode_state_periods(existing_state).select(
        "user_id", F.date_add("cohort_date", "period").alias("dt")
    )
    state = F.struct("cohort_date", "periods")
    merged_state = build_user_state(
        existing_activity.unionByName(new_activity.select("user_id", "dt")), max_period
    )
    joined_df = merged_state.join(
        existing_state.select("user_id", state.alias("former")), "user_id", "left"
    )
    return joined_df.filter(~state.eqNullSafe(F.col("former")))


def apply_retention_changes(
    retention: DataFrame, state_changes: DataFrame
) -> DataFrame:
    """Update retention counts incrementally by subtracting each changed user's old state and adding the new one."""
    key_columns = ["cohort_date", "period"]
    increments = _explode_state_periods(state_changes).select(*key_columns, F.lit(1))
    decrements = _explode_state_periods(
        state_changes.select("user_id", "former.*")
    ).select(*key_columns, F.lit(-1))
    combined_df = (
        retention.select(*key_columns, "retention_count")
        .union(increments)
        .union(decrements)
    )
    counts = combined_df.groupBy(*key_columns).agg(
        F.sum("retention_count").alias("retention_count")
    )
    return _with_rates(counts.filter(F.col("retention_count") > 0), "cohort_date")


def retention_from_state(state: DataFrame) -> DataFrame:
    """Build a retention table from the output of :func:`build_user_state`."""
    return count_cohorts(_explode_state_periods(state), "cohort_date")


def _with_rates(counts: DataFrame, *cohort_columns: str) -> DataFrame:
    cohort_size = F.max(F.when(F.col("period") == 0, F.col("retention_count"))).over(
        Window.partitionBy(*cohort_columns)
    )
    counts_with_size = counts.withColumn("cohort_size", cohort_size)
    return counts_with_size.withColumn(
        "retention_rate", F.col("retention_count") / F.col("cohort_size")
    )


def _explode_state_periods(state: DataFrame) -> DataFrame:
    return state.select("user_id", "cohort_date", F.explode("periods").alias("period"))


def _with_cohort(events: DataFrame, cohort_event: str | None) -> DataFrame:
    """Return active days with each user's ``cohort_date``, which is null if the user has no qualifying event."""
    cohort_date = F.min(F.when(F.col("starts"), F.col("dt"))).over(
        Window.partitionBy("user_id")
    )
    return active_days(events, cohort_event).withColumn("cohort_date", cohort_date)
