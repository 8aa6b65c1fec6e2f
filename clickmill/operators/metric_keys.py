"""Encode and decode the funnel and retention tables as key-value rows with string cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import is_funnel_stage

SEPARATOR = "#"
_FUNNEL_KEY_COLUMNS = ("dimension", "dt", "event_type", "brand")


def encode_funnel(funnel: DataFrame) -> DataFrame:
    """Encode funnel rows with the row key ``dimension#dt#event_type#brand``. Null key parts become empty strings.

    Only the three stages are published: other event types are free text and would make keys ambiguous.
    """
    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in _FUNNEL_KEY_COLUMNS
    ]
    return funnel.filter(is_funnel_stage()).select(
        F.concat_ws(SEPARATOR, *key_parts).alias("row_key"),
        F.col("session_count").cast("string"),
        F.col("user_count").cast("string"),
    )


def decode_funnel(encoded: DataFrame) -> DataFrame:
    """Decode the output of :func:`encode_funnel`. The brand is the last key part, so it may contain the separator."""
    key_parts = F.split("row_key", SEPARATOR, len(_FUNNEL_KEY_COLUMNS))
    dimension, day, event_type, brand = (
        F.get(key_parts, index) for index in range(len(_FUNNEL_KEY_COLUMNS))
    )
    return encoded.select(
        event_type.alias("event_type"),
        F.col("session_count").cast("bigint"),
        F.col("user_count").cast("bigint"),
        dimension.alias("dimension"),
        day.try_cast("date").alias("dt"),
        F.when(dimension == "brand", brand).alias("brand"),
    )


def encode_retention(retention: DataFrame) -> DataFrame:
    """Encode retention rows with the row key ``cohort#period``, zero-padding the period to three digits for sorting."""
    # Use decimal arithmetic so that exact ties round half up at four decimal places.
    rate = F.col("retention_count").cast("decimal(18)") / F.col("cohort_size").cast(
        "decimal(18)"
    )
    return retention.select(
        F.format_string(
            f"%s{SEPARATOR}%03d", F.col("cohort_date").cast("string"), "period"
        ).alias("row_key"),
        F.col("retention_count").cast("string"),
        F.col("cohort_size").cast("string"),
        F.round(rate, 4).cast("string").alias("retention_rate"),
    )


def decode_retention(encoded: DataFrame) -> DataFrame:
    """Decode the output of :func:`encode_retention`. Rates remain rounded to four decimal places."""
    return encoded.select(
        F.substring_index("row_key", SEPARATOR, 1).cast("date").alias("cohort_date"),
        F.substring_index("row_key", SEPARATOR, -1).cast("int").alias("period"),
        F.col("retention_count").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        F.col("retention_rate").cast("double"),
    )
