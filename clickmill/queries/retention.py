"""Cohort retention queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import retention
from clickmill.operators.cleaning import with_date
from clickmill.operators.retention import RETENTION_WINDOW_DAYS
from clickmill.plans.metrics import IncrementalRetention, refresh_retention
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    read_dated_log,
    new_metric_folder,
    new_warehouse,
    read_warehouse_rows,
)
from clickmill.schema import PURCHASE
from clickmill.session import run_folder
from clickmill.sources.inputs import read_input


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily retention table, with users grouped into cohorts by first-seen date."""
    return refresh_retention(read_dated_log(spark, data_dir), new_metric_folder(spark))


RETENTION_COHORTS_SQL = f"{sql.LOG_CTES} SELECT * FROM {sql.retention('raw')}"


def retention_14_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse retention table: daily cohorts over a 14-day window, excluding bots."""
    return refresh_retention(
        read_warehouse_rows(spark, data_dir),
        new_warehouse(spark),
        RETENTION_WINDOW_DAYS,
    )


RETENTION_14_DAYS_SQL = f"{sql.WAREHOUSE_CTES} SELECT * FROM retention"


def retention_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention, with buyers grouped into cohorts by first purchase date."""
    return retention.cohort_retention(
        read_dated_log(spark, data_dir), cohort_event=PURCHASE
    )


RETENTION_FIRST_PURCHASE_SQL = f"""{sql.LOG_CTES} SELECT * FROM {sql.retention("raw", starts="event_type = 'purchase'")}"""


def retention_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users and their next-day retention."""
    return retention.next_day_retention(read_dated_log(spark, data_dir))


RETENTION_NEXT_DAY_SQL = f"""{sql.LOG_CTES},
     active AS (SELECT DISTINCT user_id, dt FROM raw WHERE user_id IS NOT NULL AND dt IS NOT NULL)
SELECT today.dt, count(*) AS active_count, count(tomorrow.dt) AS retention_count,
       count(tomorrow.dt) / count(*) AS retention_rate
FROM active AS today LEFT JOIN active AS tomorrow ON today.user_id = tomorrow.user_id AND tomorrow.dt = today.dt + 1
GROUP BY today.dt
"""


def retention_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly retention, with users grouped into cohorts by first view."""
    return retention.calendar_retention(read_dated_log(spark, data_dir))


RETENTION_WEEKLY_MONTHLY_SQL = f"""{sql.LOG_CTES},
     starts AS (
         SELECT user_id, min(dt) AS first_view, unnest(['week', 'month']) AS grain
         FROM raw WHERE event_type = 'view' AND user_id IS NOT NULL AND dt IS NOT NULL GROUP BY user_id),
     cohorts AS (
         SELECT user_id, grain, date_trunc(grain, first_view)::DATE AS cohort_start,
                count(*) OVER (PARTITION BY grain, date_trunc(grain, first_view)) AS cohort_size
         FROM starts)
SELECT grain, cohort_start,
       (CASE grain WHEN 'week' THEN (dt - cohort_start) // 7
                   ELSE date_diff('month', cohort_start, dt) END)::INT AS period,
       count(DISTINCT user_id) AS retention_count, cohort_size, count(DISTINCT user_id) / cohort_size AS retention_rate
FROM raw JOIN cohorts USING (user_id) WHERE dt >= cohort_start GROUP BY 1, 2, 3, cohort_size
"""


def retention_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool all daily cohorts into one retention curve, which provides the day 1, 3 and 7 rates."""
    return retention.pooled_retention_curve(
        retention.cohort_retention(read_dated_log(spark, data_dir))
    )


RETENTION_POOLED_SQL = f"""{sql.LOG_CTES}
SELECT period, count(*) AS cohort_count, sum(retention_count)::BIGINT AS retention_count,
       sum(cohort_size)::BIGINT AS cohort_size, sum(retention_count) / sum(cohort_size) AS retention_rate
FROM {sql.retention("raw")} GROUP BY period
"""


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention into a matrix of cohorts by days 1 to 14, with the upper bound of the heat map's color scale."""
    return retention.heat_map(
        retention.cohort_retention(
            read_dated_log(spark, data_dir), max_period=RETENTION_WINDOW_DAYS
        )
    )


RETENTION_MATRIX_SQL = f"""{sql.LOG_CTES}, cells AS {sql.retention("raw", "period BETWEEN 0 AND 14")}
SELECT cohort_date, cohort_size,
       {", ".join(f"max(retention_rate) FILTER (WHERE period = {day}) AS day_{day}" for day in range(1, 15))},
       (SELECT greatest(coalesce(quantile_cont(retention_rate, 0.95), 1), 0.15)
        FROM cells WHERE period > 0) AS color_cap
FROM cells GROUP BY cohort_date, cohort_size
"""


def retention_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 14-day retention from the log, then update it incrementally from the feed."""
    incremental_retention = IncrementalRetention(spark, run_folder(spark, "retention"))
    incremental_retention.build(read_dated_log(spark, data_dir))
    return incremental_retention.update(
        with_date(read_input(spark, data_dir, "behavior_feed"))
    )


RETENTION_INCREMENTAL_SQL = f"""
WITH arrived AS (SELECT user_id, event_time FROM user_behavior UNION ALL SELECT user_id, event_time FROM behavior_feed),
     together AS {sql.with_event_date("arrived")}
SELECT * FROM {sql.retention("together", "period BETWEEN 0 AND 14")}
"""
