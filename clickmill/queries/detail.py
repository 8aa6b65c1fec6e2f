"""Queries for the detail (DWD) layer and the daily summary (DWS) tables built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import has_invalid_price, purchase_cents
from clickmill.functions.money import amount_or_zero
from clickmill.functions.times import utc_date
from clickmill.operators.cleaning import with_date, with_report_labels
from clickmill.plans import audits, compaction, detail
from clickmill.plans.month_loads import load_months_sequentially, load_months
from clickmill.plans.storage_comparison import compare_formats
from clickmill.plans.summaries import refresh_summary
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    FIRST_DAY,
    read_detail_rows,
    new_raw_table,
    new_warehouse,
)
from clickmill.session import materialize, run_folder
from clickmill.sources.inputs import read_input, read_log
from clickmill.sources.parquet import DatedTable


def dwd_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date-partitioned detail table: deduplicated events with parsed timestamps and an invalid-price flag."""
    return detail.build_detail(
        read_log(spark, data_dir), run_folder(spark, "detail")
    ).read()


DWD_CLEAN_SQL = f"""{sql.LOG_CTES}
SELECT {sql.EVENT_COLUMN_LIST}, ts AS event_timestamp, coalesce(price <= 0, false)::INT AS price_is_illegal, dt FROM events
"""


def dwd_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months into the warehouse detail table, excluding bots, and read it back from the catalog."""
    warehouse = new_warehouse(spark)
    detail.load_warehouse_detail(read_log(spark, data_dir), warehouse)
    return warehouse.detail()


DWD_WAREHOUSE_LOAD_SQL = f"""{sql.LOG_CTES}
SELECT * EXCLUDE (dt_month, ts, dt) REPLACE (ts AS event_time), (price <= 0)::INT AS price_is_illegal, dt FROM humans
"""


def dwd_month_load(
    spark: SparkSession, data_dir: str, months: Sequence[str] = ("2019-10", "2019-11")
) -> DataFrame:
    """Backfill the given months from the raw table into an empty warehouse and return counts per date."""
    raw_table = new_raw_table(spark)
    raw_table.store(read_log(spark, data_dir))
    load_months(raw_table, months)
    return _day_counts(raw_table.warehouse.detail())


DWD_MONTH_LOAD_SQL = f"""{sql.LOG_CTES}
SELECT dt, count(*) AS row_count, count(DISTINCT user_session) AS session_count,
       count(*) FILTER (WHERE price <= 0) AS illegal_price_count
FROM {sql.without_bots("(FROM raw WHERE dt_month IN ('2019-10', '2019-11'))")} GROUP BY dt
"""


def dwd_incremental_load(
    spark: SparkSession, data_dir: str, again: Sequence[str] = ("2019-12",)
) -> DataFrame:
    """Load month by month, then reload those in ``again``; count rows added, removed and stored per load and date."""
    raw_table = new_raw_table(spark)
    raw_table.store(read_log(spark, data_dir))
    return load_months_sequentially(raw_table, [*raw_table.register(), *again])


DWD_INCREMENTAL_LOAD_SQL = f"""{sql.LOG_CTES},
     months AS (SELECT (row_number() OVER (ORDER BY dt_month))::INT AS load_no, dt_month FROM raw GROUP BY dt_month),
     loads AS (FROM months UNION ALL SELECT (count(*) + 1)::INT, '2019-12' FROM months),
     counted AS (
         SELECT dt, price, user_session, load_no AS came,
                count(user_session) OVER (PARTITION BY user_session ORDER BY load_no) AS so_far
         FROM raw JOIN months USING (dt_month)),
     stays AS (
         SELECT *, coalesce(min(came) FILTER (WHERE so_far > 500) OVER (PARTITION BY user_session), 1e9) AS went
         FROM counted)
SELECT load_no, dt_month, dt, count(*) FILTER (WHERE came = load_no) AS rows_added,
       count(*) FILTER (WHERE went = load_no) AS rows_withdrawn, count(*) FILTER (WHERE went > load_no) AS row_count,
       count(*) FILTER (WHERE went > load_no AND price <= 0) AS illegal_price_count
FROM loads JOIN stays ON came < went AND load_no BETWEEN came AND went GROUP BY ALL
"""


def dwd_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Write the log, append the feed by arrival date, and compact; return write, file and row statistics per date."""
    table = DatedTable(spark, run_folder(spark, "detail"), f"{schema.EVENT}, dt date")
    log = with_date(read_log(spark, data_dir))
    feed = with_date(
        read_input(spark, data_dir, "behavior_feed").withColumn(
            "arrival", utc_date("received_at")
        )
    )
    table.append(log)
    for (arrival_date,) in sorted(feed.select("arrival").distinct().collect()):
        table.append(feed.filter(F.col("arrival") == arrival_date))
    files_before = materialize(compaction.file_counts(table))
    compaction.compact(table, rows_per_file)

    write_counts = (
        feed.select("dt", "arrival")
        .union(log.select("dt", F.lit(None)))
        .distinct()
        .groupBy("dt")
        .count()
    )
    metrics = {
        "write_count": write_counts,
        "files_before": files_before,
        "files_after": compaction.file_counts(table),
    }
    daily_stats = _day_counts(table.read())
    for name, counts in metrics.items():
        metric_df = counts.select(
            F.col("dt").alias("day"), counts[1].cast("int").alias(name)
        )
        daily_stats = daily_stats.join(
            metric_df, F.col("dt").eqNullSafe(F.col("day"))
        ).drop("day")
    return daily_stats.select(
        "dt", *metrics, "row_count", "session_count", "illegal_price_count"
    )


def dwd_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, then overwrite the resent date partitions; return each partition's source load and totals."""
    warehouse = new_warehouse(spark)
    detail.load_warehouse_detail(read_log(spark, data_dir), warehouse)
    resent = detail.load_warehouse_detail(
        read_input(spark, data_dir, "behavior_resent"), warehouse
    )
    replaced_dates = resent.select(
        F.col("dt").alias("resent_dt"), F.lit("resent").alias("loaded_from")
    ).distinct()
    return (
        warehouse.detail()
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("price_is_illegal") == 1).alias("illegal_price_count"),
            amount_or_zero(F.sum(purchase_cents())).alias("purchase_amount"),
        )
        .join(replaced_dates, F.col("dt").eqNullSafe(F.col("resent_dt")), "left")
        .fillna({"loaded_from": "first"})
        .select(
            "dt", "loaded_from", "row_count", "illegal_price_count", "purchase_amount"
        )
    )


DWD_PARTITION_REPLACE_SQL = f"""{sql.LOG_CTES}, resent AS {sql.without_bots(sql.with_event_date("behavior_resent"))}
SELECT dt, loaded_from, count(*) AS row_count, count(*) FILTER (WHERE price <= 0) AS illegal_price_count,
       {sql.GMV} AS purchase_amount
FROM (SELECT *, 'resent' AS loaded_from FROM resent
      UNION ALL SELECT *, 'first' FROM humans
                WHERE NOT EXISTS (FROM resent WHERE resent.dt IS NOT DISTINCT FROM humans.dt))
GROUP BY dt, loaded_from
"""


def dwd_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the log's detail table and return the before, inserted and after row counts per date."""
    table = detail.build_detail(read_log(spark, data_dir), run_folder(spark, "detail"))
    return detail.summarize_merge(
        table, detail.merge_events(table, read_input(spark, data_dir, "behavior_feed"))
    )


DWD_FEED_MERGE_SQL = f"""
WITH stored AS (SELECT DISTINCT {sql.EVENT_COLUMN_LIST} FROM user_behavior),
     merged AS (SELECT *, false AS is_new FROM stored
                UNION ALL SELECT *, true FROM (SELECT {sql.EVENT_COLUMN_LIST} FROM behavior_feed EXCEPT FROM stored))
SELECT dt, count(*) FILTER (WHERE NOT is_new) AS rows_before, count(*) FILTER (WHERE is_new) AS rows_inserted,
       count(*) AS rows_after
FROM {sql.with_event_date("merged")} GROUP BY dt
"""


def dwd_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail rows partitioned by date and event type, and list the partitions from the files alone."""
    return detail.store_by_date_and_type(
        read_detail_rows(spark, data_dir), run_folder(spark, "detail")
    )


DWD_PARTITION_INVENTORY_SQL = f"""{sql.LOG_CTES}
SELECT dt, nullif(event_type, '') AS event_type, count(*) AS row_count FROM events GROUP BY 1, 2
"""


def dwd_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery month's raw row count with the rows kept and those dropped as bots or duplicates."""
    return audits.reconcile_cleaning(
        read_log(spark, data_dir), f"{run_folder(spark, 'audit')}/reconciliation.json"
    )


DWD_RECONCILIATION_SQL = f"""{sql.LOG_CTES}, judged AS (
    SELECT *, user_session IS NOT NULL AND count(*) OVER (PARTITION BY user_session) > 500 AS is_bot,
           NOT is_bot AND row_number() OVER (PARTITION BY {sql.EVENT_COLUMN_LIST} ORDER BY dt_month) = 1 AS is_kept
    FROM raw)
SELECT dt_month, count(*) AS raw_rows, count(*) FILTER (WHERE is_bot) AS bot_rows,
       count(*) FILTER (WHERE NOT is_bot AND NOT is_kept) AS repeat_rows, count(*) FILTER (WHERE is_kept) AS kept_rows,
       count(*) FILTER (WHERE is_kept AND dt IS NULL) AS undated_rows,
       count(*) FILTER (WHERE is_kept AND strftime(dt, '%Y-%m') < dt_month) AS late_rows,
       count(*) FILTER (WHERE is_kept AND price <= 0) AS illegal_price_rows
FROM judged GROUP BY dt_month
"""


def event_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned events with their reporting dimensions: ISO week, month, hour and display brand."""
    return with_report_labels(read_detail_rows(spark, data_dir))


EVENT_REPORT_LABELS_SQL = f"""{sql.LOG_CTES}
SELECT {sql.EVENT_COLUMN_LIST}, dt, strftime(dt, '%G-W%V') AS iso_week, strftime(dt, '%Y-%m') AS year_month,
       hour(ts)::INT AS hour_of_day,
       coalesce(brand, 'unknown brand') AS brand_display, (brand IS NULL)::INT AS brand_is_null
FROM events
"""

_STAGE_COUNTS = ", ".join(
    f"{sql.count_events(stage)} AS {stage}_count"
    for stage in ("view", "cart", "purchase")
)


def dws_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary table of events, sessions and spend per user."""
    return refresh_summary(
        "user_daily", read_detail_rows(spark, data_dir), run_folder(spark, "summaries")
    )


DWS_USER_DAILY_SQL = f"""{sql.LOG_CTES}
SELECT dt, user_id, count(*) AS event_count, {_STAGE_COUNTS}, count(DISTINCT user_session) AS session_count,
       {sql.GMV} AS purchase_amount
FROM events WHERE dt IS NOT NULL AND user_id IS NOT NULL GROUP BY dt, user_id
"""


def dws_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary table of events, users, sessions, buyers and revenue per product."""
    return refresh_summary(
        "product_daily",
        read_detail_rows(spark, data_dir),
        run_folder(spark, "summaries"),
    )


DWS_PRODUCT_DAILY_SQL = f"""{sql.LOG_CTES}
SELECT dt, product_id, {_STAGE_COUNTS}, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_session) AS session_count,
       {sql.count_distinct_ids("user_id", "purchase")} AS buyer_count, {sql.GMV} AS purchase_amount
FROM events WHERE dt IS NOT NULL AND product_id IS NOT NULL GROUP BY dt, product_id
"""


def storage_format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CSV and Parquet storage on three queries: total row count, price sum and single-day row count."""
    return compare_formats(
        read_log(spark, data_dir), run_folder(spark, "formats"), FIRST_DAY
    )


STORAGE_FORMAT_COMPARISON_SQL = f"""{sql.LOG_CTES}
SELECT 'full_count' AS scenario, 'csv' AS file_format, count(*)::DOUBLE AS answer FROM raw
UNION ALL SELECT 'full_count', 'parquet', count(*) FROM events
UNION ALL SELECT 'sum_price', 'csv', coalesce({sql.sum_money()}, 0) FROM raw
UNION ALL SELECT 'sum_price', 'parquet', coalesce({sql.sum_money()}, 0) FROM events
UNION ALL SELECT 'one_day', 'csv', count(*) FROM raw WHERE contains(event_time, '2019-10-01')
UNION ALL SELECT 'one_day', 'parquet', count(*) FROM events WHERE dt = DATE '2019-10-01'
"""


def _day_counts(detail_df: DataFrame) -> DataFrame:
    return detail_df.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_session").alias("session_count"),
        F.count_if(has_invalid_price()).alias("illegal_price_count"),
    )
