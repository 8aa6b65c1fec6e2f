"""Persist daily summary tables so that reports can be built without rescanning the events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmill.operators.sketches import daily_sketches
from clickmill.operators.summaries import product_daily, user_daily
from clickmill.sources import parquet

SUMMARIES = {
    "user_daily": user_daily,
    "product_daily": product_daily,
    "daily_sketches": daily_sketches,
}


def refresh_summary(name: str, detail_df: DataFrame, folder: str) -> DataFrame:
    """Recompute one of the :data:`SUMMARIES`, overwrite it in ``folder``, and return the stored rows."""
    return parquet.store(SUMMARIES[name](detail_df), f"{folder}/{name}")
