"""Queries that export metric tables for dashboards."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.money import from_cents, to_cents
from clickmill.functions.reshape import create_literal_df, union_all
from clickmill.operators.retention import RETENTION_WINDOW_DAYS
from clickmill.plans import serving
from clickmill.plans.buyers import refresh_buyer_rfm
from clickmill.plans.full_history import refresh_all_metrics
from clickmill.plans.metrics import refresh_retention, refresh_stage_funnel
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    BASELINE_DAY,
    read_dated_log,
    new_metric_folder,
    new_warehouse,
    read_purchases,
    read_warehouse_rows,
)
from clickmill.session import run_folder, run_concurrently
from clickmill.sources.databases import Database, rehearsal_database
from clickmill.sources.inputs import read_input

DATABASE_URL = "spark.clickmill.database.url"


def serving_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run initial, repeated and forced CSV exports of the warehouse tables, and return outcomes and control totals."""
    warehouse = new_warehouse(spark)
    detail = read_warehouse_rows(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: refresh_stage_funnel(detail, warehouse),
            lambda: refresh_retention(detail, warehouse, RETENTION_WINDOW_DAYS),
            lambda: refresh_buyer_rfm(detail, warehouse, BASELINE_DAY),
        ],
    )
    exports = serving.CsvExports(spark, run_folder(spark, "serving"))
    runs = [exports.export(warehouse, force=force) for force in (False, False, True)]

    null_date = F.lit(None).cast("date")
    monetary_total = from_cents(F.sum(to_cents(F.col("monetary"))))
    control_exprs = {
        "funnel_stats": (F.col("dt"), F.sum("session_count")),
        "user_retention": (F.col("cohort_date"), F.sum("retention_count")),
        "user_rfm": (null_date, monetary_total),
        "user_clusters": (null_date, monetary_total),
    }
    return union_all(
        exports.read(name).agg(
            F.lit(name).alias("export_name"),
            F.lit(",".join(run[name] for run in runs)).alias("outcomes"),
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            total.cast("double").alias("control_total"),
        )
        for name, (date_col, total) in control_exprs.items()
    )


SERVING_CSV_EXPORT_SQL = f"""{sql.WAREHOUSE_CTES}
SELECT 'funnel_stats' AS export_name, 'exported,skipped,exported' AS outcomes, count(*) AS row_count,
       min(dt) AS first_date,
       max(dt) AS last_date, sum(session_count)::DOUBLE AS control_total FROM funnel
UNION ALL SELECT 'user_retention', 'exported,skipped,exported', count(*), min(cohort_date), max(cohort_date),
                 sum(retention_count)::DOUBLE FROM retention
UNION ALL SELECT 'user_rfm', 'exported,skipped,exported', count(*), NULL, NULL,
                 {sql.sum_money(amount="monetary")} FROM buyers
UNION ALL SELECT 'user_clusters', 'missing,missing,missing', 0, NULL, NULL, NULL
"""


def serving_resegment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign stored profiles to the eight RFM segments, export to CSV, and read back the old and new segments."""
    exports = serving.CsvExports(spark, run_folder(spark, "serving"))
    exported = serving.export_resegmented(
        read_input(spark, data_dir, "profile_store"), exports
    )
    return exported.select("row_key", "old_segment", "fm_threshold", "rfm_segment")


SERVING_RESEGMENT_EXPORT_SQL = f"""{sql.PROFILE_CTES}
SELECT row_key, segment AS old_segment, h AS fm_threshold, rfm_segment FROM {sql.eight_segments("profiles")}
"""


def serving_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four metric tables in the dashboard database and return their row counts.

    The JDBC URL is read from the :data:`DATABASE_URL` session config. If it is unset, a single-process
    session does a dry run against the embedded in-memory database bundled with Spark.
    """
    url = spark.conf.get(DATABASE_URL, None)
    with (
        nullcontext(Database(spark, url)) if url else rehearsal_database(spark)
    ) as database:
        store = new_metric_folder(spark)
        refresh_all_metrics(
            read_purchases(spark, data_dir),
            store,
            with_repeats=read_dated_log(spark, data_dir),
        )
        row_counts = serving.export_to_database(
            store, database, serving.SEGMENTED_EXPORTS
        )
    return create_literal_df(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


SERVING_DATABASE_EXPORT_SQL = f"""{sql.LOG_AND_BUYER_CTES}
SELECT 'ads_funnel_stats' AS table_name, count(*) AS row_count FROM {sql.funnel("events")}
UNION ALL SELECT 'ads_user_retention', count(*) FROM {sql.retention("events")}
UNION ALL SELECT unnest(['ads_user_rfm', 'ads_user_clusters']), count(*) FROM buyers
"""
