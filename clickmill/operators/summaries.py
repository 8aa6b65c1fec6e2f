"""Daily aggregates, the layer between the detail table and the metrics. Events with a null date are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type, purchase_cents
from clickmill.functions.money import amount_or_zero
from clickmill.operators.audience import (
    Measures,
    any_event,
    aggregate_audience_small_groups,
)
from clickmill.schema import PURCHASE, STAGES


def user_daily(events: DataFrame) -> DataFrame:
    """Aggregate event counts, session count and spend per user and day."""
    measures = Measures(
        sessions={"session_count": any_event()},
        events={"event_count": any_event(), **_stage_counts()},
        sums={"cents": purchase_cents()},
    )
    return _aggregate_daily(events, "user_id", measures)


def product_daily(events: DataFrame) -> DataFrame:
    """Aggregate revenue and event, user, session and buyer counts per product and day."""
    measures = Measures(
        sessions={"session_count": any_event()},
        users={"user_count": any_event(), "buyer_count": is_event_type(PURCHASE)},
        events=_stage_counts(),
        sums={"cents": purchase_cents()},
    )
    return _aggregate_daily(events, "product_id", measures).select(
        "dt",
        "product_id",
        *measures.events,
        "user_count",
        "session_count",
        "buyer_count",
        "purchase_amount",
    )


def _stage_counts() -> dict[str, Column]:
    return {f"{stage}_count": is_event_type(stage) for stage in STAGES}


def _aggregate_daily(events: DataFrame, key: str, measures: Measures) -> DataFrame:
    daily_df = aggregate_audience_small_groups(
        events.dropna(subset=["dt", key]), ["dt", key], measures
    )
    amount = amount_or_zero(F.col("cents")).alias("purchase_amount")
    return daily_df.select(
        "dt", key, *measures.events, *measures.users, *measures.sessions, amount
    )
