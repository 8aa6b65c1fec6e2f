"""Conversion funnel queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import funnel, profiles, sketches
from clickmill.plans import metrics
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    read_dated_log,
    new_metric_folder,
    new_warehouse,
    read_warehouse_rows,
)
from clickmill.session import materialize, run_folder
from clickmill.sources import csv_files
from clickmill.sources.inputs import read_input, read_log


def funnel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cleaned log's funnel table: sessions and users per event type, overall, by day and by top brand."""
    return metrics.refresh_funnel(
        read_dated_log(spark, data_dir), new_metric_folder(spark), has_repeats=True
    )


FUNNEL_STATS_SQL = f"{sql.LOG_CTES} SELECT * FROM {sql.funnel('events')}"


def funnel_stats_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse funnel table from view, cart and purchase events, excluding bots."""
    return metrics.refresh_stage_funnel(
        read_warehouse_rows(spark, data_dir), new_warehouse(spark)
    )


FUNNEL_STATS_WAREHOUSE_SQL = f"{sql.WAREHOUSE_CTES} SELECT * FROM funnel"


def funnel_legal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse funnel table, excluding events with a null, zero or negative price."""
    return metrics.refresh_stage_funnel(
        read_warehouse_rows(spark, data_dir),
        new_warehouse(spark),
        legal_prices_only=True,
    )


FUNNEL_LEGAL_PRICE_SQL = f"""{sql.LOG_CTES}, legal AS (FROM human_stages WHERE price > 0 OR isnan(price))
SELECT * FROM {sql.funnel("legal")}
"""


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and users per stage and category, including null categories, and write the counts to CSV."""
    counts = materialize(funnel.funnel_by_category(read_log(spark, data_dir)))
    csv_files.write_parts(counts, run_folder(spark, "category-funnel"))
    return counts


FUNNEL_BY_CATEGORY_SQL = f"""
SELECT category_code, event_type, count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count,
       (category_code IS NULL)::INT AS category_is_null
FROM user_behavior WHERE {sql.IS_STAGE} GROUP BY category_code, event_type
"""


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart, order and overall conversion rates by session and user, globally and per day, brand and category."""
    return funnel.conversion_rates(read_dated_log(spark, data_dir))


FUNNEL_RATES_SQL = f"""{sql.LOG_CTES},
     grouped AS (
         SELECT unnest(['global', 'daily', 'brand', 'category']) AS dimension,
                unnest([NULL, dt::VARCHAR, brand, category_code]) AS member, event_type, user_session, user_id
         FROM raw WHERE {sql.IS_STAGE}),
     based AS (
         SELECT *, unnest(['session', 'user']) AS basis, unnest([user_session, user_id::VARCHAR]) AS id
         FROM grouped WHERE dimension = 'global' OR member IS NOT NULL)
SELECT dimension, member, basis, {sql.count_distinct_ids("id", "view")} AS views, {sql.count_distinct_ids("id", "cart")} AS carts,
       {sql.count_distinct_ids("id", "purchase")} AS purchases, carts / nullif(views, 0) AS cart_rate,
       purchases / nullif(carts, 0) AS order_rate, purchases / nullif(views, 0) AS conversion_rate
FROM based GROUP BY dimension, member, basis
"""


def funnel_ordered_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and users that reach view, cart and purchase in order, with per-step conversion rates."""
    return funnel.ordered_path(read_dated_log(spark, data_dir))


FUNNEL_ORDERED_PATH_SQL = f"""{sql.LOG_CTES},
     steps AS (
         SELECT unnest(['session', 'user']) AS basis, unnest([user_session, user_id::VARCHAR]) AS id, event_type, ts
         FROM raw WHERE ts IS NOT NULL),
     viewed AS (
         SELECT basis, id, min(ts) AS since FROM steps WHERE event_type = 'view' AND id IS NOT NULL GROUP BY ALL),
     carted AS (
         SELECT basis, id, min(ts) AS since FROM steps JOIN viewed USING (basis, id)
         WHERE event_type = 'cart' AND ts >= viewed.since GROUP BY ALL),
     bought AS (
         SELECT DISTINCT basis, id FROM steps JOIN carted USING (basis, id)
         WHERE event_type = 'purchase' AND ts >= since),
     counts AS (
         SELECT name AS basis, (SELECT count(*) FROM viewed WHERE viewed.basis = name) AS v,
                (SELECT count(*) FROM carted WHERE carted.basis = name) AS c,
                (SELECT count(*) FROM bought WHERE bought.basis = name) AS p
         FROM (VALUES ('session'), ('user')) AS bases (name))
SELECT basis, unnest(['view', 'cart', 'purchase']) AS stage, unnest([v, c, p]) AS reached,
       unnest([NULL, c / nullif(v, 0), p / nullif(c, 0)]) AS step_rate, unnest([v, c, p]) / nullif(v, 0) AS overall_rate
FROM counts
"""


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts, conversion rate and GMV for each segment in the profile store."""
    return profiles.segment_funnel(
        read_log(spark, data_dir), read_input(spark, data_dir, "profile_store")
    )


SEGMENT_FUNNEL_SQL = f"""{sql.LOG_CTES}
SELECT row_key IS NOT NULL AS has_profile, rfm.segment AS segment, count(DISTINCT user_id) AS user_count,
       {sql.count_distinct_ids("user_id", "view")} AS viewers, {sql.count_distinct_ids("user_id", "cart")} AS cart_users,
       {sql.count_distinct_ids("user_id", "purchase")} AS buyers, {sql.GMV} AS gmv, buyers / nullif(viewers, 0) AS conversion_rate
FROM events LEFT JOIN profile_store ON row_key = {sql.PROFILE_KEY} WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def approx_funnel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and approximate distinct sessions and users per month, brand and stage, for all brands."""
    return sketches.monthly_brand_funnel(read_dated_log(spark, data_dir))
