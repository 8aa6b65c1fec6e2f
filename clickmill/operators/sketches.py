"""Approximate distinct counts from HyperLogLog sketches. Only sketches are shuffled, not raw IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import is_funnel_stage
from clickmill.functions.reshape import stack_records
from clickmill.functions.times import year_month

# 2**12 registers give a standard error of 1.6% in at most 4 KB. Low-cardinality counts are nearly exact.
LOG_REGISTERS = 12


def estimate_distinct(column: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values in ``column``."""
    return F.hll_sketch_estimate(_sketch(column))


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build one user sketch and one session sketch per day."""
    events_by_day = events.dropna(subset="dt").groupBy("dt")
    return events_by_day.agg(
        _sketch("user_id").alias("users"), _sketch("user_session").alias("sessions")
    )


def uniques_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and sessions per day, week, month and overall."""
    period_starts = {
        "day": F.col("dt"),
        "week": F.trunc("dt", "week"),
        "month": F.trunc("dt", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = stack_records(
        {"grain": grain, "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        sketches.select(periods, "users", "sessions")
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("day_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("uv"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions"),
        )
    )


def monthly_brand_funnel(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct sessions and users per month and funnel stage for every brand."""
    return (
        events.filter(is_funnel_stage())
        .dropna(subset="dt")
        .groupBy(F.trunc("dt", "month").alias("year_month"), "brand", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            estimate_distinct("user_session").alias("session_count"),
            estimate_distinct("user_id").alias("user_count"),
        )
        .withColumn("year_month", year_month("year_month"))
    )


def _sketch(column: str) -> Column:
    # Hash IDs first because the sketch ignores the empty string, which is a valid session ID.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), LOG_REGISTERS
    )
