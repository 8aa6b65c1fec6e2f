"""Raw layer queries. Deliveries are stored as tables of text lines and unpacked into files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type
from clickmill.functions.reshape import create_literal_df
from clickmill.operators.profiling import value_counts
from clickmill.operators.raw_lines import line_counts
from clickmill.plans import ingest
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    MONTHS,
    new_raw_table,
    new_warehouse,
    unpack_delivery,
)
from clickmill.schema import PURCHASE
from clickmill.session import run_folder
from clickmill.sources import deliveries
from clickmill.sources.inputs import read_input, read_log
from clickmill.sources.raw_tables import LandedRawTable


def month_extract(
    spark: SparkSession, data_dir: str, month: str = "2019-10"
) -> DataFrame:
    """Extract one month of typed events from all delivered CSV files, write them to Parquet and read them back."""
    return ingest.extract_month(
        spark, unpack_delivery(spark, data_dir), run_folder(spark, "month"), month
    )


MONTH_EXTRACT_SQL = f"{sql.FILE_EVENT_CTES} SELECT {sql.EVENT_COLUMN_LIST} FROM file_events WHERE starts_with(event_time, '2019-10')"


def raw_file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per CSV file and in total, to verify the size of a delivery."""
    return line_counts(deliveries.read_lines(spark, unpack_delivery(spark, data_dir)))


RAW_FILE_LINE_COUNTS_SQL = """
SELECT file_name, count(*) AS line_count
FROM raw_file_lines WHERE ends_with(file_name, '.csv') GROUP BY ROLLUP (file_name)
"""


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by schema validation, each with its rejection reason."""
    lines = read_input(spark, data_dir, "raw_file_lines")
    return ingest.validate_lines(lines, run_folder(spark, "validation")).rejected


RAW_FILE_VALIDATION_SQL = f"""{sql.FILE_EVENT_CTES}
SELECT * FROM (
    SELECT file_name, line_no, CASE
        WHEN len(f) <> 9 THEN 'field_count'
        WHEN f[3] IS NOT NULL AND product_id IS NULL OR f[4] IS NOT NULL AND category_id IS NULL
          OR f[8] IS NOT NULL AND user_id IS NULL
          OR NOT regexp_full_match(f[7], '{sql.DECIMAL_PATTERN}') THEN 'bad_number'
        WHEN event_time IS NULL OR event_type IS NULL OR user_id IS NULL THEN 'missing_key'
        WHEN {sql.parsed_time()} IS NULL THEN 'bad_time' END AS reason, line_text
    FROM file_events)
WHERE reason IS NOT NULL
"""


def ods_land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial and resent deliveries, and return each month's reload status, final size and row count."""
    raw_table = LandedRawTable(new_warehouse(spark), run_folder(spark, "raw"))
    ingest.land_files(unpack_delivery(spark, data_dir), raw_table, MONTHS)
    reload_outcomes = ingest.land_files(
        unpack_delivery(spark, data_dir, "resent_file_lines"), raw_table, MONTHS
    ).outcomes
    status_rows = [
        (month, reload_outcomes.get(month, "kept"), size)
        for month, size in raw_table.sizes().items()
    ]
    status_df = create_literal_df(
        spark, status_rows, "dt_month string, status string, size_bytes bigint"
    )
    return status_df.join(
        value_counts(raw_table.read(), "dt_month"), "dt_month", "left"
    ).fillna({"row_count": 0})


ODS_LAND_FILES_SQL = """
WITH months AS (
         SELECT strftime(day, '%Y-%b.csv') AS file_name, strftime(day, '%Y-%m') AS dt_month
         FROM generate_series(DATE '2019-10-01', DATE '2020-04-01', INTERVAL 1 MONTH) AS firsts (day)),
     files AS (
         SELECT is_resent, dt_month, sum(strlen(line_text) + 1)::BIGINT AS bytes,
                count(*) FILTER (WHERE line_text <> '' AND NOT starts_with(line_text, 'event_time,')) AS n
         FROM (SELECT false AS is_resent, * FROM raw_file_lines UNION ALL SELECT true, * FROM resent_file_lines)
         JOIN months USING (file_name) GROUP BY ALL)
SELECT dt_month,
       CASE WHEN b.bytes IS NULL THEN 'kept' WHEN a.bytes IS NULL THEN 'added'
            WHEN abs(a.bytes - b.bytes) >= 1024 THEN 'replaced' ELSE 'skipped' END AS status,
       CASE WHEN status IN ('kept', 'skipped') THEN a.bytes ELSE b.bytes END AS size_bytes,
       CASE WHEN status IN ('kept', 'skipped') THEN a.n ELSE b.n END AS row_count
FROM (FROM files WHERE NOT is_resent) AS a FULL JOIN (FROM files WHERE is_resent) AS b USING (dt_month)
"""


def ods_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly partitions without updating the catalog, recover them, and query the table for monthly counts."""
    raw_table = new_raw_table(spark)
    raw_table.store(read_log(spark, data_dir))
    raw_table.register()
    return (
        raw_table.read()
        .groupBy("dt_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if(is_event_type(PURCHASE)).alias("purchase_count"),
        )
    )


ODS_PARTITION_REPAIR_SQL = f"""
SELECT dt_month, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       {sql.count_events("purchase")} AS purchase_count
FROM user_behavior GROUP BY dt_month
"""
