"""Event log readers and scratch storage helpers shared by the queries."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import is_event_type
from clickmill.operators.bots import drop_bots
from clickmill.operators.cleaning import (
    clean,
    deduplicate_events,
    to_warehouse_detail,
    with_date,
)
from clickmill.plans.buyers import compute_current_rfm
from clickmill.schema import PURCHASE
from clickmill.session import run_folder
from clickmill.sources import deliveries
from clickmill.sources.inputs import read_input, read_log
from clickmill.sources.raw_tables import CsvRawTable
from clickmill.sources.warehouse import MetricFolder, Warehouse

# The log's expected date range. The following day is the warehouse's reference date for recency.
FIRST_DAY = date(2019, 10, 1)
LAST_DAY = date(2020, 4, 30)
BASELINE_DAY = date(2020, 5, 1)
MONTHS = ("2019-10", "2019-11", "2019-12", "2020-01", "2020-02", "2020-03", "2020-04")


def read_dated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw rows with parsed event times. Avoids a shuffle when duplicates can't affect the result."""
    return with_date(read_log(spark, data_dir))


def read_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated events, for queries that don't need parsed timestamps."""
    return deduplicate_events(read_log(spark, data_dir))


def read_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log as rows of the file-based detail table: deduplicated, with bots included."""
    return clean(read_log(spark, data_dir))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase subset of :func:`read_detail_rows`, filtering first so only purchases are deduplicated."""
    return clean(read_log(spark, data_dir).filter(is_event_type(PURCHASE)))


def read_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log as rows of the warehouse detail table: bots removed, duplicates kept."""
    return to_warehouse_detail(drop_bots(read_log(spark, data_dir)))


def compute_log_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics per buyer as of the log's latest event date. Only purchases are deduplicated."""
    return compute_current_rfm(
        read_purchases(spark, data_dir), dated_by=read_dated_log(spark, data_dir)
    )


def unpack_delivery(
    spark: SparkSession, data_dir: str, archive: str = "raw_file_lines"
) -> str:
    """Unpack an archived delivery into a new directory and return its path."""
    return deliveries.unpack(
        read_input(spark, data_dir, archive), run_folder(spark, "delivery")
    )


def new_metric_folder(spark: SparkSession) -> MetricFolder:
    """Create an empty file-based store for metric tables."""
    return MetricFolder(spark, run_folder(spark, "metrics"))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a uniquely named database."""
    return Warehouse.open(
        spark, f"clickmill_{uuid.uuid4().hex[:12]}", run_folder(spark, "warehouse")
    )


def new_raw_table(spark: SparkSession) -> CsvRawTable:
    """Create a raw table in a new warehouse, backed by an external directory."""
    return CsvRawTable(new_warehouse(spark), run_folder(spark, "raw"))
