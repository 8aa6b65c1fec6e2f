"""Queries for brand traffic, brand revenue and the brand dashboard page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators import dashboard, kpis
from clickmill.operators.funnel import brand_sessions
from clickmill.operators.skew import salted_count
from clickmill.operators.top_brands import top_brands_deduplicated
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    read_detail_rows,
    read_purchases,
    read_distinct_events,
)
from clickmill.sources.inputs import read_input, read_log

_TOP_BRANDS = f"""{sql.LOG_CTES}, brands AS (
    SELECT brand, {sql.count_distinct_ids("user_session", "view")} AS views, {sql.count_distinct_ids("user_session", "cart")} AS carts,
           {sql.count_distinct_ids("user_session", "purchase")} AS orders, {sql.count_events("purchase")} > 0 AS sells
    FROM events WHERE brand IN {sql.top_brands("events")} GROUP BY brand)"""


def brand_counts_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events per brand, salting the key because the log is skewed toward null and a few brands."""
    return salted_count(
        read_distinct_events(spark, data_dir),
        "brand",
        F.struct("event_time", "product_id", "user_id"),
    )


BRAND_COUNTS_SKEWED_SQL = (
    f"{sql.LOG_CTES} SELECT brand, count(*) AS event_count FROM events GROUP BY brand"
)


def brand_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each top brand's conversion rate with the overall rate of the top brands."""
    return dashboard.brand_kpis(_brand_funnel(spark, data_dir))


BRAND_KPIS_SQL = f"""{_TOP_BRANDS}
SELECT * EXCLUDE (sells), coalesce(100 * orders / nullif(views, 0), 0) AS conversion_pct,
       coalesce(100 * sum(orders) OVER () / nullif(sum(views) OVER (), 0), 0) AS market_pct,
       conversion_pct - market_pct AS gap_pct, CASE WHEN gap_pct >= 0 THEN 'up' ELSE 'down' END AS direction,
       row_number() OVER (ORDER BY orders DESC, brand)::INT AS order_rank
FROM brands
"""


def brand_funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top brand's three funnel stages with their conversion and drop-off rates."""
    return dashboard.brand_steps(_brand_funnel(spark, data_dir))


BRAND_FUNNEL_STEPS_SQL = f"""{_TOP_BRANDS}
SELECT brand, event_type, stage_no, session_count, session_count / nullif(views, 0) AS share_of_views,
       session_count / nullif(earlier, 0) AS step_rate, (earlier - session_count) / nullif(earlier, 0) AS loss_rate
FROM (SELECT brand, views, unnest(['view', 'cart', 'purchase']) AS event_type, unnest([1, 2, 3]) AS stage_no,
             unnest([views, carts, orders]) AS session_count, unnest([NULL, views, carts]) AS earlier
      FROM brands)
"""


def brand_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a peer group for each top brand with sales: the brand itself and the five best-selling others."""
    return dashboard.brand_peers(_brand_funnel(spark, data_dir))


BRAND_PEER_COMPARISON_SQL = f"""{_TOP_BRANDS},
     sellers AS (SELECT brand, orders, row_number() OVER (ORDER BY orders DESC, brand)::INT AS order_rank
                 FROM brands WHERE sells)
SELECT own.brand AS selected_brand, peer.*, own.brand = peer.brand AS is_selected
FROM sellers AS own JOIN sellers AS peer
  ON peer.order_rank <= CASE WHEN own.order_rank <= 6 THEN 6 ELSE 5 END OR own.brand = peer.brand
"""


def brand_event_compare(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = ()
) -> DataFrame:
    """Compare session counts and shares per event type across the selected top brands (all by default)."""
    return dashboard.compare_brands(_brand_funnel(spark, data_dir), brands)


BRAND_EVENT_COMPARE_SQL = f"""{sql.LOG_CTES}
SELECT brand, event_type, session_count,
       session_count / nullif(sum(session_count) OVER (PARTITION BY event_type), 0) AS stage_share
FROM {sql.funnel("events")} WHERE dimension = 'brand'
"""


def brand_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase count, buyer count, GMV and GMV share per brand, flagging the null brand."""
    return kpis.brand_sales(read_purchases(spark, data_dir))


BRAND_SALES_SHARE_SQL = f"""{sql.LOG_CTES}
SELECT *, gmv / nullif(sum(gmv::DECIMAL(38, 2)) OVER (), 0)::DOUBLE AS gmv_share
FROM (SELECT coalesce(brand, 'unknown brand') AS brand_display, (brand IS NULL)::INT AS brand_is_null,
             count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count, {sql.GMV} AS gmv
      FROM events WHERE event_type = 'purchase' GROUP BY brand)
"""


def brand_group_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic and GMV per parent company, keeping and flagging unmatched events."""
    return kpis.brand_group_sales(
        read_detail_rows(spark, data_dir), read_input(spark, data_dir, "brand_dim")
    )


BRAND_GROUP_SALES_SQL = f"""{sql.LOG_CTES}
SELECT strftime(dt, '%Y-%m') AS year_month,
       CASE WHEN events.brand IS NULL THEN 'no_brand' WHEN brand_dim.brand IS NULL THEN 'unlisted' ELSE 'listed' END
           AS match_status,
       brand_group, count(*) AS event_count, count(DISTINCT events.brand) AS brand_count,
       {sql.count_distinct_ids("user_id", "purchase")} AS buyer_count, {sql.GMV} AS gmv
FROM events LEFT JOIN brand_dim ON events.brand = brand_dim.brand GROUP BY 1, 2, 3
"""


def _brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_events = read_log(spark, data_dir)
    return brand_sessions(raw_events, top_brands_deduplicated(raw_events))
