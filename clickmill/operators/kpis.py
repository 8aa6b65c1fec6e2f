"""Governed KPIs computed from deduplicated events.

``pv`` counts view events, ``uv`` counts distinct users, and ``gmv`` sums finite purchase prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import brand_labels, is_event_type, purchase_cents
from clickmill.functions.money import amount_or_zero
from clickmill.functions.reshape import alias_columns
from clickmill.functions.times import hour_of_day, iso_week, year_month
from clickmill.operators.audience import (
    Measures,
    any_event,
    aggregate_audience,
    aggregate_audience_by_grain,
)
from clickmill.operators.cleaning import get_timestamp_column
from clickmill.schema import PURCHASE, VIEW


def headline_kpis(events: DataFrame) -> DataFrame:
    """Return a single row with traffic, buyers, GMV, and user and session conversion rates."""
    measures = Measures(
        sessions={
            "sessions": any_event(),
            "purchase_sessions": is_event_type(PURCHASE),
        },
        users={
            "uv": any_event(),
            "viewers": is_event_type(VIEW),
            "buyers": is_event_type(PURCHASE),
        },
        events={"pv": is_event_type(VIEW)},
        sums={"cents": purchase_cents()},
    )
    return aggregate_audience(events, [], measures).select(
        "pv",
        "uv",
        "sessions",
        "viewers",
        "buyers",
        "purchase_sessions",
        amount_or_zero(F.col("cents")).alias("gmv"),
        F.try_divide("buyers", "viewers").alias("user_conversion"),
        F.try_divide("purchase_sessions", "sessions").alias("session_conversion"),
    )


def trends(detail: DataFrame) -> DataFrame:
    """Aggregate traffic and GMV by day, ISO week, month and hour of day."""
    events = detail.dropna(subset="dt").withColumns(
        {
            "hour": hour_of_day(get_timestamp_column(detail)),
            "week": F.trunc("dt", "week"),
            "month": F.trunc("dt", "month"),
        }
    )
    measures = Measures(
        sessions={"sessions": any_event()},
        users={"uv": any_event()},
        events={"pv": is_event_type(VIEW), "purchases": is_event_type(PURCHASE)},
        sums={"cents": purchase_cents()},
    )
    grains = {"day": ["dt"], "week": ["week"], "month": ["month"], "hour": ["hour"]}
    label = F.coalesce(
        F.col("dt").cast("string"),
        iso_week("week"),
        year_month("month"),
        F.lpad(F.col("hour").cast("string"), 2, "0"),
    )
    gmv = amount_or_zero(F.col("cents"))
    return aggregate_audience_by_grain(events, grains, measures).select(
        "grain",
        label.alias("period_label"),
        "pv",
        "purchases",
        "uv",
        "sessions",
        gmv.alias("gmv"),
    )


def brand_sales(events: DataFrame) -> DataFrame:
    """Compute purchases, buyers, GMV and share of total GMV per brand, including the null brand."""
    purchases = events.filter(is_event_type(PURCHASE)).withColumn(
        "cents", purchase_cents()
    )
    rounded_cents = F.zeroifnull(F.round(F.sum("cents"))).alias("cents")
    total_cents = (
        purchases.groupBy("brand").agg(rounded_cents).agg(F.sum("cents")).scalar()
    )
    return (
        purchases.groupBy("brand")
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            rounded_cents,
        )
        .select(
            *alias_columns(brand_labels()),
            "purchase_count",
            "buyer_count",
            amount_or_zero(F.col("cents")).alias("gmv"),
            F.try_divide("cents", total_cents).alias("gmv_share"),
        )
    )


def brand_group_sales(events: DataFrame, brand_dim: DataFrame) -> DataFrame:
    """Compute monthly traffic and GMV per parent company. Events with no matching brand are kept and flagged.

    Events are pre-aggregated by month, brand and buyer before the dimension join. The join has no
    hint: Spark broadcasts the dimension table if it is small enough, and shuffles it otherwise.
    """
    buyer = F.when(is_event_type(PURCHASE), F.col("user_id")).alias("buyer")
    pre_aggregated = events.groupBy(
        F.trunc("dt", "month").alias("month"), "brand", buyer
    ).agg(F.count("*").alias("events"), F.sum(purchase_cents()).alias("cents"))
    brand_lookup = brand_dim.select(
        "brand", "brand_group", F.lit(True).alias("is_listed")
    )
    status = (
        F.when(F.col("brand").isNull(), "no_brand")
        .when(F.col("is_listed"), "listed")
        .otherwise("unlisted")
    )
    return (
        pre_aggregated.join(brand_lookup, "brand", "left")
        .groupBy(
            year_month("month").alias("year_month"),
            status.alias("match_status"),
            "brand_group",
        )
        .agg(
            F.sum("events").alias("event_count"),
            F.count_distinct("brand").alias("brand_count"),
            F.count_distinct("buyer").alias("buyer_count"),
            amount_or_zero(F.sum("cents")).alias("gmv"),
        )
    )
