"""Data quality checks that must pass before publishing. Failures are returned as rows, not raised."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type
from clickmill.functions.numbers import ratio_or_zero
from clickmill.functions.reshape import stack_records
from clickmill.operators.audience import Measures, any_event, aggregate_audience
from clickmill.schema import KNOWN_EVENT_TYPES, PURCHASE, STAGES, VIEW

# Dropping this fraction of the raw rows or more during cleaning fails the row count check.
MAX_ROW_LOSS = 0.001


def detail_checks(
    raw: DataFrame, detail: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Validate the detail table, returning each check's failing row count and its ratio to the raw row count.

    The row count may differ by a fraction below :data:`MAX_ROW_LOSS`; all other checks require zero failures.
    """
    failure_conditions = {
        "null_user_id": F.isnull("user_id"),
        "null_event_type": F.isnull("event_type"),
        "null_event_time": F.isnull("dt"),
        "unexpected_event_type": ~F.col("event_type").isin(*KNOWN_EVENT_TYPES),
        "unflagged_negative_price": (F.col("price") < 0)
        & ~F.col("price_is_illegal").eqNullSafe(1),
        "date_out_of_range": ~F.col("dt").between(start_date, end_date),
    }
    counts = detail.agg(
        F.count("*").alias("rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )
    failure_counts = {
        "row_delta": F.abs(F.col("raw_rows") - F.col("rows")),
        **{name: F.col(name) for name in failure_conditions},
    }
    within_tolerance = (F.col("check_name") == "row_delta") & (
        F.col("failing_rate") < MAX_ROW_LOSS
    )
    return (
        counts.withColumn("raw_rows", raw.agg(F.count("*")).scalar())
        .select(
            "raw_rows",
            stack_records(
                {"check_name": name, "failing_rows": count}
                for name, count in failure_counts.items()
            ),
        )
        .withColumn(
            "failing_rate", ratio_or_zero(F.col("failing_rows"), F.col("raw_rows"))
        )
        .withColumn("passed", (F.col("failing_rows") == 0) | within_tolerance)
        .drop("raw_rows")
    )


def daily_metric_checks(events: DataFrame) -> DataFrame:
    """Compute daily KPIs with sanity checks and a check for date gaps."""
    measures = Measures(
        users={
            "uv": any_event(),
            "viewers": is_event_type(VIEW),
            "buyers": is_event_type(PURCHASE),
        },
        events={"pv": is_event_type(VIEW)},
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    days_since_last = F.datediff("dt", F.lag("dt").over(Window.orderBy("dt")))
    checks = {
        "rate_ok": F.coalesce(F.col("conversion_rate") <= 1, F.lit(False)),
        "uv_ok": F.col("uv") <= F.col("pv"),
        "buyers_ok": F.col("buyers") <= F.col("uv"),
        "continuous_ok": F.coalesce(days_since_last == 1, F.lit(True)),
    }
    return (
        aggregate_audience(events.dropna(subset="dt"), ["dt"], measures)
        .select(
            "dt",
            "pv",
            "uv",
            "viewers",
            "buyers",
            F.try_divide("buyers", "viewers").alias("conversion_rate"),
        )
        .withColumns(checks)
        .withColumn("passed", F.least(*checks))
    )


def missing_stage_days(events: DataFrame) -> DataFrame:
    """Return the (date, stage) pairs in the log's date range that have no events. ``whole_day`` flags empty dates."""
    missing_stages = F.array_compact(
        F.array(
            *[F.when(F.count_if(is_event_type(stage)) == 0, stage) for stage in STAGES]
        )
    )
    observed_days = (
        events.dropna(subset="dt")
        .groupBy(F.col("dt").alias("seen"))
        .agg(missing_stages.alias("absent"))
    )
    # Fill date gaps by extending each observed date to the day before the next. The window has only one row per day.
    gap_end = F.coalesce(
        F.date_sub(F.lead("seen").over(Window.orderBy("seen")), 1), "seen"
    )
    stages = F.when(F.col("whole_day"), F.lit(list(STAGES))).otherwise(F.col("absent"))
    return (
        observed_days.withColumn("until", gap_end)
        .withColumn("dt", F.explode(F.sequence("seen", "until")))
        .withColumn("whole_day", F.col("dt") != F.col("seen"))
        .select("dt", F.explode(stages).alias("event_type"), "whole_day")
    )
