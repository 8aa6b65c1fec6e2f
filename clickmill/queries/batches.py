"""End-to-end batch queries that run several pipeline layers from one entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.reshape import union_all
from clickmill.plans.daily_batch import DailyBatch
from clickmill.plans.full_history import refresh_all_metrics, run_full_history
from clickmill.plans.gated_batch import GatedBatch, GateFailed
from clickmill.plans.verification import verify_metrics
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    BASELINE_DAY,
    FIRST_DAY,
    LAST_DAY,
    read_dated_log,
    new_metric_folder,
    new_raw_table,
    new_warehouse,
    read_purchases,
    unpack_delivery,
)
from clickmill.schema import EVENT_COLUMNS
from clickmill.session import materialize, run_folder
from clickmill.sources.inputs import read_input, read_log


def daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse batch on the log and return each task's status, row count and control total."""
    batch = DailyBatch(
        new_raw_table(spark), BASELINE_DAY, arrivals=read_log(spark, data_dir)
    )
    return batch.summary(batch.run()).drop("attempt")


DAILY_BATCH_SQL = f"""{sql.WAREHOUSE_CTES}, tasks (task_name, task_order, row_count, total) AS (
    SELECT 'ods', 1, count(*), count(DISTINCT dt_month) FROM raw
    UNION ALL SELECT 'dwd', 2, count(*), sum((price <= 0)::INT) FROM humans
    UNION ALL SELECT 'rfm', 3, count(*), sum(frequency) FROM buyers
    UNION ALL SELECT 'funnel', 4, count(*), sum(session_count) FROM funnel
    UNION ALL SELECT 'retention', 5, count(*), sum(retention_count) FROM retention)
SELECT task_name, task_order, 'ok' AS status, row_count, coalesce(total, 0)::BIGINT AS control_total FROM tasks
"""


def daily_batch_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated batch on the log, then twice with the feed; report quality checks and published tables per run.

    The second run waives no failures, so a failed quality gate leaves the first run's tables and exports in place.
    """
    log = read_log(spark, data_dir).select(*EVENT_COLUMNS)
    log_with_feed = log.union(
        read_input(spark, data_dir, "behavior_feed").select(*EVENT_COLUMNS)
    )
    serving_dir = run_folder(spark, "serving")
    batch = GatedBatch(
        new_warehouse(spark),
        serving_dir,
        FIRST_DAY,
        LAST_DAY,
        deduplicate=True,
        eight_segments=True,
    )
    reports = []
    for run_no, (events, waive) in enumerate(
        [(log, True), (log_with_feed, False), (log_with_feed, True)], start=1
    ):
        try:
            record = batch.run(events, waive=waive, run_id=str(run_no))
        except GateFailed as exc:
            record = exc.record
        failures = [
            F.lit(getattr(record, name)).cast("int").alias(name)
            for name in ("failed_checks", "failed_days")
        ]
        summary = batch.summary()
        published = F.lit(record.published).alias("published")
        report = summary.select(
            F.lit(run_no).alias("run_no"),
            "table_name",
            *failures,
            published,
            *summary.columns[1:],
        )
        reports.append(materialize(report))
    return union_all(reports)


def _gated_run_sql(rows: str) -> str:
    return f"""(
        WITH raw AS {sql.with_event_date(f"({rows})")}, events AS (SELECT DISTINCT * FROM {sql.without_bots("raw")}),
             stages AS (FROM events WHERE {sql.IS_STAGE}), {sql.BUYER_CTES},
             totals (table_name, row_count, total) AS (
                 SELECT 'dwd', count(*), sum((price <= 0)::INT) FROM events
                 UNION ALL SELECT 'rfm', count(*), sum((rfm_segment = 'Champions')::INT) FROM eight_segments
                 UNION ALL SELECT 'funnel', count(*), sum(session_count) FROM {sql.funnel("stages")}
                 UNION ALL SELECT 'retention', count(*), sum(retention_count)
                           FROM {sql.retention("events", "period BETWEEN 0 AND 14")})
        SELECT table_name, (SELECT count(*) FROM {sql.DETAIL_CHECKS} WHERE NOT passed)::INT AS failed_checks,
               (SELECT count(*) FROM {sql.DAY_CHECKS} WHERE NOT passed)::INT AS failed_days, true AS published,
               row_count, coalesce(total, 0)::BIGINT AS control_total
        FROM totals)"""


_LOG_ROWS = f"SELECT {sql.EVENT_COLUMN_LIST} FROM user_behavior"
DAILY_BATCH_GATED_SQL = f"""
WITH earlier AS {_gated_run_sql(_LOG_ROWS)},
     later AS {_gated_run_sql(f"{_LOG_ROWS} UNION ALL SELECT {sql.EVENT_COLUMN_LIST} FROM behavior_feed")},
     runs AS (
         SELECT 1 AS run_no, * FROM earlier
         UNION ALL SELECT 2, table_name, later.failed_checks, if(later.failed_checks = 0, later.failed_days, NULL),
                          later.failed_checks + later.failed_days = 0 AS passes,
                          if(passes, later.row_count, earlier.row_count),
                          if(passes, later.control_total, earlier.control_total)
                   FROM earlier JOIN later USING (table_name)
         UNION ALL SELECT 3, * FROM later)
SELECT * EXCLUDE (control_total), if(table_name = 'dwd', NULL, row_count) AS exported_rows, control_total FROM runs
"""


def full_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all delivered files end to end; return each table's row count, control total and exported row count."""
    return run_full_history(
        spark, unpack_delivery(spark, data_dir), run_folder(spark, "history")
    )


FULL_HISTORY_RUN_SQL = f"""{sql.FILE_EVENT_CTES},
     events AS {sql.with_event_date(f"(SELECT DISTINCT {sql.EVENT_COLUMN_LIST} FROM file_events)")}, {sql.BUYER_CTES},
     totals (table_name, row_count, total) AS (
         SELECT 'dwd', count(*), sum((price <= 0)::INT) FROM events
         UNION ALL SELECT 'funnel_stats', count(*), sum(session_count) FROM {sql.funnel("events")}
         UNION ALL SELECT 'user_retention', count(*), sum(retention_count) FROM {sql.retention("events")}
         UNION ALL SELECT 'user_rfm', count(*), sum(r_score + f_score + m_score) FROM scored
         UNION ALL SELECT 'user_clusters', count(*), sum(frequency) FROM buyers)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total,
       CASE WHEN table_name <> 'dwd' THEN row_count END AS exported_rows
FROM totals
"""


def ads_verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel, retention and buyer tables, read them back, and check them for consistency."""
    store = new_metric_folder(spark)
    purchases = read_purchases(spark, data_dir)
    refresh_all_metrics(
        purchases, store, with_repeats=read_dated_log(spark, data_dir), clusters=False
    )
    return verify_metrics(store, f"{store.folder}/verification.txt")


ADS_VERIFICATION_REPORT_SQL = f"""{sql.LOG_AND_BUYER_CTES},
     overall AS (FROM {sql.funnel("events")} WHERE dimension = 'global'), retention AS {sql.retention("events")}
SELECT 'funnel_sessions' AS section, event_type AS item, session_count::DOUBLE AS metric_value FROM overall
UNION ALL SELECT 'funnel_users', event_type, user_count FROM overall
UNION ALL (SELECT 'retention', concat(cohort_date, '#', period), retention_rate FROM retention
           WHERE period <= 1 ORDER BY cohort_date, period LIMIT 10)
UNION ALL SELECT 'segment', rfm_segment, count(*) FROM four_segments GROUP BY rfm_segment
UNION ALL SELECT 'check', 'buyers_not_scored', {sql.count_distinct_ids("user_id", "purchase")} - (SELECT count(*) FROM buyers)
          FROM events
UNION ALL SELECT 'check', 'period_zero_not_one', count(*) FROM retention WHERE period = 0 AND retention_rate <> 1
"""
