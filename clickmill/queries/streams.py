"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.queries import sql_parts as sql
from clickmill.session import run_folder
from clickmill.sources.inputs import read_log, stream_input
from clickmill.streaming.bot_alerts import BotAlerts
from clickmill.streaming.detail_ingest import DetailIngest
from clickmill.streaming.live_totals import BuyerTotals, DailyFunnel, HourlyKpis

_TIMELY = f"""
WITH timely AS (
    SELECT DISTINCT {sql.EVENT_COLUMN_LIST}, ts, dt FROM {sql.with_event_date("behavior_feed")}
    WHERE epoch_us(received_at) <= epoch_us(ts + INTERVAL 24 HOUR))"""


def stream_dwd_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the detail table, dropping duplicates, late events and invalid timestamps."""
    return DetailIngest(spark, run_folder(spark, "live-detail")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_DWD_INGEST_SQL = f"""{_TIMELY}
SELECT {sql.EVENT_COLUMN_LIST}, ts AS event_timestamp, coalesce(price <= 0, false)::INT AS price_is_illegal, dt FROM timely
"""


def stream_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact session and user counts per day and funnel stage from the feed, including late events."""
    return DailyFunnel(spark, run_folder(spark, "live-funnel")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_DAILY_FUNNEL_SQL = f"""
SELECT dt, event_type, count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count
FROM {sql.with_event_date("behavior_feed")} WHERE {sql.IS_STAGE} AND dt IS NOT NULL GROUP BY dt, event_type
"""


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, views, carts, purchases and GMV per hour from the deduplicated feed."""
    return HourlyKpis(spark, run_folder(spark, "live-hours")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_HOURLY_KPIS_SQL = f"""{_TIMELY}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS event_count, {sql.count_events("view")} AS pv,
       {sql.count_events("cart")} AS carts, {sql.count_events("purchase")} AS purchases, {sql.GMV} AS gmv
FROM timely GROUP BY 1
"""


def stream_rfm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each buyer's last purchase date, purchase count and spend from the log, then upsert from the feed."""
    job = BuyerTotals(spark, run_folder(spark, "live-buyers"))
    job.backfill(read_log(spark, data_dir))
    return job.catch_up(_read_feed_stream(spark, data_dir))


STREAM_RFM_UPSERT_SQL = f"""
WITH together AS (SELECT {sql.EVENT_COLUMN_LIST} FROM user_behavior UNION SELECT {sql.EVENT_COLUMN_LIST} FROM behavior_feed)
SELECT user_id, max(dt) AS last_purchase_date, count(user_session)::INT AS frequency, {sql.sum_money()} AS monetary
FROM {sql.with_event_date("together")} WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
"""


def stream_bot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log to detect bot sessions, and return each with its alert count."""
    return BotAlerts(spark, run_folder(spark, "bot-alerts")).catch_up(
        stream_input(spark, data_dir, "user_behavior")
    )


STREAM_BOT_ALERTS_SQL = f"""{sql.LOG_CTES}
SELECT user_session, count(*) AS event_count, max(ts) AS last_time, 1::BIGINT AS alert_count
FROM raw WHERE user_session IS NOT NULL GROUP BY user_session HAVING count(*) > 500
"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "behavior_feed")
