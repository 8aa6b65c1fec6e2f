"""Column expressions for an event's funnel stage, revenue and display brand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.money import to_cents
from clickmill.schema import PURCHASE, STAGES

UNKNOWN_BRAND = "unknown brand"


def is_event_type(event_type: str) -> Column:
    """Check whether the event type matches exactly, including case and whitespace."""
    return F.col("event_type") == event_type


def is_funnel_stage() -> Column:
    """Check whether the event type is view, cart or purchase."""
    return F.col("event_type").isin(*STAGES)


def has_invalid_price() -> Column:
    """Check whether the price is zero or negative. Return null for a null price."""
    return F.col("price") <= 0


def purchase_cents() -> Column:
    """Return revenue in cents for a purchase with a finite price, otherwise null."""
    return F.when(is_event_type(PURCHASE), to_cents(F.col("price")))


def explode_session_and_user() -> Column:
    """Explode each event into two rows: one with only ``user_session`` set and one with only ``user_id`` set."""
    return F.expr("stack(2, user_session, NULL, NULL, user_id)").alias(
        "user_session", "user_id"
    )


def brand_labels() -> dict[str, Column]:
    """Return the display brand and a null flag that distinguishes the placeholder from a real brand."""
    return {
        "brand_display": F.coalesce("brand", F.lit(UNKNOWN_BRAND)),
        "brand_is_null": F.col("brand").isNull().cast("int"),
    }
