"""Queries for headline KPIs and the dashboard overview page."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import is_funnel_stage
from clickmill.operators import dashboard, kpis, sketches
from clickmill.operators.funnel import build_funnel_table
from clickmill.plans.summaries import refresh_summary
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    read_dated_log,
    read_detail_rows,
    read_distinct_events,
    read_warehouse_rows,
)
from clickmill.queries.funnels import funnel_stats_warehouse
from clickmill.session import run_folder


def kpi_governed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact page views, users, sessions, buyers, GMV, and user and session conversion for the full log."""
    return kpis.headline_kpis(read_distinct_events(spark, data_dir))


KPI_GOVERNED_SQL = f"""{sql.LOG_CTES}
SELECT {sql.count_events("view")} AS pv, count(DISTINCT user_id) AS uv, count(DISTINCT user_session) AS sessions,
       {sql.count_distinct_ids("user_id", "view")} AS viewers, {sql.count_distinct_ids("user_id", "purchase")} AS buyers,
       {sql.count_distinct_ids("user_session", "purchase")} AS purchase_sessions, {sql.GMV} AS gmv,
       buyers / nullif(viewers, 0) AS user_conversion, purchase_sessions / nullif(sessions, 0) AS session_conversion
FROM events
"""


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views, purchases, users, sessions and GMV by day, ISO week, month and hour of day."""
    return kpis.trends(read_detail_rows(spark, data_dir))


KPI_TRENDS_SQL = f"""{sql.LOG_CTES}
SELECT grain, period_label, {sql.count_events("view")} AS pv, {sql.count_events("purchase")} AS purchases,
       count(DISTINCT user_id) AS uv, count(DISTINCT user_session) AS sessions, {sql.GMV} AS gmv
FROM (SELECT *, unnest(['day', 'week', 'month', 'hour']) AS grain,
             unnest([dt::VARCHAR, strftime(ts, '%G-W%V'), strftime(ts, '%Y-%m'), strftime(ts, '%H')]) AS period_label
      FROM events WHERE ts IS NOT NULL)
GROUP BY grain, period_label
"""


def kpi_overview(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 11, 1),
    end: date = date(2019, 11, 30),
) -> DataFrame:
    """Compute the overview card KPIs globally, summed over all days, and summed over a date range."""
    funnel = build_funnel_table(
        read_dated_log(spark, data_dir).filter(is_funnel_stage())
    )
    return dashboard.overview_cards(funnel, start, end)


_CARDS = f"""{sql.count_distinct_ids("user_session", "view")} AS pv, {sql.count_distinct_ids("user_id", "view")} AS uv,
    {sql.count_distinct_ids("user_session", "cart")} AS carts, {sql.count_distinct_ids("user_session", "purchase")} AS orders"""
_SUMS = ", ".join(
    f"coalesce(sum({card}), 0)::BIGINT" for card in ("pv", "uv", "carts", "orders")
)
KPI_OVERVIEW_SQL = f"""{sql.LOG_CTES},
     days AS (SELECT dt, {_CARDS} FROM raw WHERE {sql.IS_STAGE} AND dt IS NOT NULL GROUP BY dt)
SELECT *, coalesce(100 * orders / nullif(pv, 0), 0) AS conversion_pct
FROM (SELECT 'global' AS scope, NULL::DATE AS start_date, NULL::DATE AS end_date, {_CARDS} FROM raw
      UNION ALL SELECT 'all_days', min(dt), max(dt), {_SUMS} FROM days
      UNION ALL SELECT 'range', DATE '2019-11-01', DATE '2019-11-30', {_SUMS} FROM days
                WHERE dt BETWEEN DATE '2019-11-01' AND DATE '2019-11-30')
"""


def approx_uniques_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per day, week, month and overall from stored daily sketches."""
    daily_sketches = refresh_summary(
        "daily_sketches",
        read_dated_log(spark, data_dir),
        run_folder(spark, "summaries"),
    )
    return sketches.uniques_by_period(daily_sketches)


def funnel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare global distinct counts with summed daily counts for each stage of the warehouse funnel."""
    stage_events = read_warehouse_rows(spark, data_dir).filter(is_funnel_stage())
    return dashboard.stage_totals(build_funnel_table(stage_events))


FUNNEL_DAILY_TOTALS_SQL = f"""{sql.WAREHOUSE_CTES}
SELECT event_type, overall.session_count, overall.user_count, sum(days.session_count)::BIGINT AS daily_session_count,
       sum(days.user_count)::BIGINT AS daily_user_count
FROM funnel AS overall JOIN funnel AS days USING (event_type)
WHERE overall.dimension = 'global' AND days.dimension = 'daily' GROUP BY ALL
"""


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date bounds and brands for the dashboard filters, derived from the warehouse funnel."""
    return dashboard.filter_options(funnel_stats_warehouse(spark, data_dir))


DASHBOARD_FILTER_OPTIONS_SQL = f"""{sql.LOG_CTES}
SELECT unnest(['first_date', 'last_date']) AS control, unnest([min(dt), max(dt)])::VARCHAR AS option FROM human_stages
UNION ALL SELECT 'brand', brand FROM {sql.top_brands("human_stages")}
"""
