"""Build and maintain the detail layer, the source for all metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.numbers import percent_or_zero
from clickmill.functions.times import event_timestamp
from clickmill.operators import prices
from clickmill.operators.bots import BOT_THRESHOLD, drop_bots
from clickmill.operators.cleaning import clean, deduplicate_events, to_warehouse_detail
from clickmill.plans.increments import append_missing
from clickmill.sources import parquet
from clickmill.sources.parquet import DatedTable
from clickmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_detail(
    raw: DataFrame,
    path: str,
    *,
    deduplicate: bool = True,
    bot_threshold: int | None = None,
) -> DatedTable:
    """Clean raw events and overwrite the date-partitioned detail table at ``path``."""
    table = DatedTable(raw.sparkSession, path, schema.DETAIL)
    observation = Observation()
    cleaned_df = clean(raw, deduplicate=deduplicate, bot_threshold=bot_threshold)
    detail_df = parquet.gathered_by(cleaned_df, "dt", derived=_parsed_time())
    metrics = F.count("*").alias("rows"), F.count_if(
        F.col("price_is_illegal") == 1
    ).alias("illegal")
    parquet.overwrite_writer(detail_df.observe(observation, *metrics)).parquet(
        path, partitionBy="dt", compression=parquet.CODEC
    )
    log.info(
        "The detail table has %(rows)d rows, %(illegal)d with an illegal price",
        observation.get,
    )
    return table


def load_warehouse_detail(
    raw: DataFrame,
    warehouse: Warehouse,
    bot_threshold: int = BOT_THRESHOLD,
    *,
    deduplicate: bool = False,
) -> DataFrame:
    """Load non-bot events, overwriting only their date partitions, and return the loaded rows.

    Bot detection uses only this load's events, including duplicates. Duplicates are kept unless
    ``deduplicate`` is set.
    """
    non_bot_df = drop_bots(raw, bot_threshold)
    detail_df = to_warehouse_detail(
        deduplicate_events(non_bot_df) if deduplicate else non_bot_df
    )
    warehouse.replace_days(detail_df)
    return detail_df


def merge_events(table: DatedTable, events_df: DataFrame) -> DataFrame:
    """Clean and deduplicate raw events, insert those not yet in the detail table, and return the inserted rows."""
    return append_missing(table, clean(events_df), schema.EVENT_COLUMNS).inserted


def summarize_merge(table: DatedTable, inserted_df: DataFrame) -> DataFrame:
    """Return the before, inserted and after row counts per date for a merge that has just completed."""
    after_df = table.read().select("dt", F.lit(False).alias("is_insert"))
    combined_df = after_df.union(inserted_df.select("dt", F.lit(True)))
    rows_inserted = F.count_if("is_insert")
    rows_after = F.count_if(~F.col("is_insert"))
    return combined_df.groupBy("dt").agg(
        (rows_after - rows_inserted).alias("rows_before"),
        rows_inserted.alias("rows_inserted"),
        rows_after.alias("rows_after"),
    )


def store_by_date_and_type(detail_df: DataFrame, path: str) -> DataFrame:
    """Write detail rows partitioned by date and event type, and return the row count of each stored partition.

    Counts come from the Parquet footers. Empty and null event types share a partition.
    """
    partition_cols = ["dt", "event_type"]
    stored_df = parquet.store(detail_df, path, partition_cols, derived=_parsed_time())
    return stored_df.groupBy(*partition_cols).agg(F.count("*").alias("row_count"))


def flag_price_outliers(events_df: DataFrame, path: str) -> DataFrame:
    """Write all events with a 0/1 ``price_is_outlier`` flag, and return the outliers with reason and threshold."""
    flagged_df = prices.with_outlier_reason(events_df).withColumn(
        "price_is_outlier", F.isnotnull("reason").cast("int")
    )
    stored_df = parquet.store(flagged_df, path)
    outlier_count, outlier_pct = stored_df.agg(
        F.count("reason"), percent_or_zero(F.count("reason"), F.count("*"))
    ).first()
    log.info("%d events (%.4f%%) have an outlying price", outlier_count, outlier_pct)
    return stored_df.filter(F.col("price_is_outlier") == 1).drop("price_is_outlier")


def _parsed_time() -> dict[str, Column]:
    """Define ``event_timestamp`` as a derived column, so that only the event time string is shuffled."""
    return {"event_timestamp": event_timestamp()}
