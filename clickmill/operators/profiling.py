"""Data profiling for event logs: size, missing values, key skew and session statistics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.numbers import finite_or_null, ratio_or_zero
from clickmill.functions.reshape import stack_records
from clickmill.operators.bots import session_sizes
from clickmill.operators.prices import PERCENTILES
from clickmill.operators.quantiles import quantile_by_label, exact_quantiles
from clickmill.operators.sketches import estimate_distinct
from clickmill.operators.skew import rank_top_n
from clickmill.schema import EVENT_COLUMNS

# Number of most frequent values that the audit reports per column.
TOP_VALUES = 30

# A relative rank error of 1/10,000, small enough to distinguish the 99.9th percentile from the maximum.
_PERCENTILE_ACCURACY = 10_000

_SESSION_PERCENTILES = {
    "min_events": 0,
    "p50": 50,
    "p90": 90,
    "p99": 99,
    "max_events": 100,
}


def log_summary(events: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate user count, session count and price percentiles in one pass."""
    summary = events.agg(
        F.count("*").alias("rows"),
        estimate_distinct("user_id").alias("users"),
        estimate_distinct("user_session").alias("sessions"),
        F.percentile_approx(
            finite_or_null(F.col("price")),
            [float(probability) for probability in PERCENTILES.values()],
            _PERCENTILE_ACCURACY,
        ).alias("prices"),
    )
    metrics = [
        ("size", "rows", F.col("rows"), None),
        ("size", "users", None, F.col("users")),
        ("size", "sessions", None, F.col("sessions")),
        *[
            ("price", label, None, F.col("prices")[index])
            for index, label in enumerate(PERCENTILES)
        ],
    ]
    return summary.select(
        stack_records(
            {
                "section": section,
                "item": item,
                "exact_count": F.lit(count).cast("bigint"),
                "estimate": F.lit(estimate).cast("double"),
            }
            for section, item, count, estimate in metrics
        )
    )


def value_counts(events: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each distinct value of a column, including null."""
    return events.groupBy(column).agg(F.count("*").alias("row_count"))


def top_values(events: DataFrame, column: str, limit: int = TOP_VALUES) -> DataFrame:
    """Return a column's most frequent values with their share and cumulative share of all rows, to reveal skew."""
    counts = value_counts(events, column).withColumnRenamed(column, "item")
    return (
        rank_top_n(counts, limit, F.desc("row_count"), F.asc_nulls_first("item"))
        .withColumn("share", F.col("row_count") / events.agg(F.count("*")).scalar())
        .withColumn("cum_share", F.sum("share").over(Window.orderBy("rank_no")))
    )


def missing_values(events: DataFrame) -> DataFrame:
    """Count null or NaN values per event column and assign a usage policy based on the missing rate."""
    missing_counts = [
        F.count_if(_is_missing(name)).alias(name) for name in EVENT_COLUMNS
    ]
    rate = F.col("missing_rate")
    policy = (
        F.when(rate < 0.05, "usable")
        .when(rate <= 0.30, "use_with_caution")
        .when(rate <= 0.50, "auxiliary_only")
        .otherwise("review_scope")
    )
    return (
        events.agg(F.count("*").alias("rows"), *missing_counts)
        .select(
            "rows",
            stack_records(
                {"column_name": name, "missing_count": F.col(name)}
                for name in EVENT_COLUMNS
            ),
        )
        .withColumn(
            "missing_rate", ratio_or_zero(F.col("missing_count"), F.col("rows"))
        )
        .withColumn("policy", policy)
        .drop("rows")
    )


def describe_sessions(events: DataFrame) -> DataFrame:
    """Return one row of exact events-per-session statistics. With no sessions, all but the count are null."""
    probabilities = {
        label: Fraction(percent, 100) for label, percent in _SESSION_PERCENTILES.items()
    }
    return exact_quantiles(session_sizes(events), ["event_count"], probabilities).agg(
        F.zeroifnull(F.max("n")).alias("session_count"),
        *[
            quantile_by_label(label).cast("bigint").alias(label)
            for label in probabilities
        ],
        F.max("mean").alias("avg_events"),
    )


def _is_missing(name: str) -> Column:
    return F.isnull(name) | F.isnan(name) if name == "price" else F.isnull(name)
