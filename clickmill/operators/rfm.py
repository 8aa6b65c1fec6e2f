"""Recency, frequency and monetary (RFM) analysis: buyer measures, quintile scores and segments."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type
from clickmill.functions.money import amount_or_zero, from_cents, to_cents
from clickmill.functions.numbers import percent_or_zero
from clickmill.operators.quantiles import exact_median, exact_quantiles
from clickmill.schema import PURCHASE

MEASURES = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")

# Dashboard labels for the two segmentation schemes.
FOUR_SEGMENTS = ("Core Users", "At-Risk Users", "New Users", "General Users")
EIGHT_SEGMENTS = (
    "Champions",
    "Potential Loyalist",
    "Promising",
    "Loyal",
    "New Customers",
    "Need Attention",
    "At Risk",
    "Hibernating",
)

_QUINTILES = {f"q{i}": Fraction(i, 5) for i in range(1, 5)}

CutPoints = dict[str, list[float]]


def buyer_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null ``user_id``."""
    return events.filter(is_event_type(PURCHASE) & F.col("user_id").isNotNull())


def buyer_totals(events: DataFrame, *, count_sessionless: bool = False) -> DataFrame:
    """Aggregate ``last_purchase_date``, ``frequency`` and ``cents`` spent per buyer.

    Purchases with a null session count toward frequency only if ``count_sessionless`` is true.
    """
    return (
        buyer_purchases(events)
        .groupBy("user_id")
        .agg(
            F.max("dt").alias("last_purchase_date"),
            F.count("*" if count_sessionless else "user_session").alias("frequency"),
            F.sum(to_cents(F.col("price"))).alias("cents"),
        )
    )


def buyer_measures(totals: DataFrame, as_of: date | None) -> DataFrame:
    """Compute each buyer's recency (in days before ``as_of``), frequency and monetary value.

    Recency is null if no purchase has a date, and monetary value is null if none has a price.
    """
    return totals.select(
        "user_id",
        F.datediff(F.lit(as_of).cast("date"), "last_purchase_date").alias("recency"),
        F.col("frequency").cast("int"),
        from_cents(F.col("cents")).alias("monetary"),
    )


def latest_date(events: DataFrame) -> date | None:
    """Return the latest event date across all event types."""
    return events.agg(F.max("dt")).first()[0]


def exact_cut_points(buyers: DataFrame) -> CutPoints:
    """Compute the distinct quintile boundaries of each measure. Ties merge boundaries, leaving some scores unused."""
    quantiles = exact_quantiles(buyers, MEASURES, _QUINTILES).collect()
    return {
        name: sorted({row.value for row in quantiles if row.column == name})
        for name in MEASURES
    }


def approximate_cut_points(
    buyers: DataFrame, relative_error: float = 0.001
) -> CutPoints:
    """Approximate :func:`exact_cut_points` in one pass, with a relative rank error of at most ``relative_error``."""
    quantiles = buyers.approxQuantile(
        list(MEASURES),
        [float(probability) for probability in _QUINTILES.values()],
        relative_error,
    )
    return {
        name: sorted(set(boundaries)) for name, boundaries in zip(MEASURES, quantiles)
    }


def with_scores(buyers: DataFrame, cut_points: CutPoints) -> DataFrame:
    """Add R, F and M scores from 1 to 5. Recent, frequent and high-spending buyers score higher."""
    recency_bucket, frequency_bucket, monetary_bucket = (
        F.expr(
            " + ".join(f"int({name} >= {boundary!r}D)" for boundary in cut_points[name])
            or "0"
        )
        for name in MEASURES
    )
    return buyers.withColumns(
        dict(
            zip(SCORES, (5 - recency_bucket, 1 + frequency_bucket, 1 + monetary_bucket))
        )
    )


def with_four_segments(scored_df: DataFrame) -> DataFrame:
    """Add ``rfm_segment``, one of :data:`FOUR_SEGMENTS`."""
    core, at_risk, new, general = FOUR_SEGMENTS
    is_recent = F.col("r_score") > 3
    is_high_value = F.least("f_score", "m_score") > 3
    segment = (
        F.when(is_high_value, F.when(is_recent, core).otherwise(at_risk))
        .when(is_recent & (F.col("m_score") <= 2), new)
        .otherwise(general)
    )
    return scored_df.withColumn("rfm_segment", segment)


def value_threshold(scored_df: DataFrame) -> int | None:
    """Return the smallest integer above the median value score (``f_score + m_score``)."""
    median = exact_median(
        scored_df.select(_value_score().alias("value_score")), "value_score"
    )
    return None if median is None else math.floor(median) + 1


def with_eight_segments(scored_df: DataFrame, threshold: int | None) -> DataFrame:
    """Add ``rfm_segment``, one of :data:`EIGHT_SEGMENTS`, from recency and value score relative to ``threshold``."""
    (
        champions,
        potential,
        promising,
        loyal,
        new,
        needs_attention,
        at_risk,
        hibernating,
    ) = EIGHT_SEGMENTS
    score_diff = _value_score() - F.lit(threshold)
    recent_segment = (
        F.when(score_diff > 0, champions)
        .when(score_diff == 0, potential)
        .otherwise(promising)
    )
    mid_recency_segment = (
        F.when(score_diff >= 0, loyal)
        .when(F.col("frequency") > 1, needs_attention)
        .otherwise(new)
    )
    lapsed_segment = F.when(score_diff >= 0, at_risk).otherwise(hibernating)
    r_score = F.col("r_score")
    return scored_df.withColumn(
        "rfm_segment",
        F.when(r_score > 3, recent_segment)
        .when(r_score == 3, mid_recency_segment)
        .otherwise(lapsed_segment),
    )


def segment_sizes(segmented_df: DataFrame) -> DataFrame:
    """Compute buyer count, buyer share and total spend per segment."""
    return (
        segmented_df.groupBy("rfm_segment")
        .agg(F.count("*").alias("buyer_count"), _total_monetary())
        .withColumn(
            "buyer_share",
            F.col("buyer_count") / segmented_df.agg(F.count("*")).scalar(),
        )
        .select("rfm_segment", "buyer_count", "buyer_share", "total_monetary")
    )


def score_grid(segmented_df: DataFrame) -> DataFrame:
    """Compute buyer count, mean recency, mean frequency and total spend per segment and score combination."""
    return segmented_df.groupBy("rfm_segment", *SCORES).agg(
        F.count("*").alias("buyer_count"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        _total_monetary(),
    )


def buyer_kpis(buyers: DataFrame) -> DataFrame:
    """Return one row with buyer count, mean frequency, repeat buyer percentage and total spend."""
    return buyers.agg(
        F.count("*").alias("buyer_count"),
        F.zeroifnull(F.avg("frequency")).alias("avg_frequency"),
        percent_or_zero(F.count_if(F.col("frequency") > 1), F.count("*")).alias(
            "repeat_pct"
        ),
        _total_monetary(),
    )


def _value_score() -> Column:
    return F.col("f_score").cast("bigint") + F.col("m_score")


def _total_monetary() -> Column:
    return amount_or_zero(F.sum(to_cents(F.col("monetary")))).alias("total_monetary")
