"""Queries for data profiling, audits and pre-publication quality gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import gates, prices, profiling
from clickmill.operators.bots import BOT_THRESHOLD, describe_bots
from clickmill.operators.sampling import sample_rows
from clickmill.plans import audits
from clickmill.plans.detail import flag_price_outliers
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    FIRST_DAY,
    LAST_DAY,
    read_dated_log,
    read_detail_rows,
    read_distinct_events,
)
from clickmill.schema import EVENT_COLUMNS
from clickmill.session import run_folder
from clickmill.sources.inputs import read_log


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log: size, event types, and approximate user counts, session counts and price percentiles."""
    return audits.profile_log(read_log(spark, data_dir), run_folder(spark, "profile"))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching each price rule and rank the top 30 brands and categories by row count."""
    return audits.audit_quality(read_log(spark, data_dir), run_folder(spark, "audit"))


DATA_QUALITY_AUDIT_SQL = f"""
WITH priced AS (FROM user_behavior WHERE isfinite(price)),
     extreme AS (SELECT {sql.exact_quantile("priced", "price", 999, 1000)} AS threshold),
     rules (rank_no, item, row_count, threshold) AS (
         SELECT 1, 'price < 0', count(*), NULL::DOUBLE FROM priced WHERE price < 0
         UNION ALL SELECT 2, 'price = 0', count(*), NULL FROM priced WHERE price = 0
         UNION ALL SELECT 3, 'price <= 0', count(*), NULL FROM priced WHERE price <= 0
         UNION ALL SELECT 4, 'price > P99.9', count(*), (FROM extreme) FROM priced WHERE price > (FROM extreme)),
     ranked AS (
         SELECT section,
                row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item NULLS FIRST)::INT AS rank_no,
                item, count(*) AS row_count, count(*) / (SELECT count(*) FROM user_behavior) AS share
         FROM (SELECT unnest(['brand', 'category_code']) AS section, unnest([brand, category_code]) AS item
               FROM user_behavior)
         GROUP BY section, item)
SELECT *, sum(share) OVER (PARTITION BY section ORDER BY rank_no) AS cum_share, NULL::DOUBLE AS threshold
FROM ranked WHERE rank_no <= 30
UNION ALL
SELECT 'price', rank_no, item, row_count, row_count / (SELECT nullif(count(*), 0) FROM user_behavior), NULL, threshold
FROM rules
"""


def missing_value_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event column's missing-value rate and the resulting usage policy."""
    return audits.audit_missing_values(
        read_log(spark, data_dir), f"{run_folder(spark, 'audit')}/missing_values.csv"
    )


_MISSING = " UNION ALL ".join(
    f"SELECT '{name}', count(*) FILTER (WHERE {name} IS NULL OR '{name}' = 'price' AND isnan(price)) FROM user_behavior"
    for name in EVENT_COLUMNS
)
MISSING_VALUE_POLICY_SQL = f"""
SELECT *, CASE WHEN missing_rate < 0.05 THEN 'usable' WHEN missing_rate <= 0.30 THEN 'use_with_caution'
               WHEN missing_rate <= 0.50 THEN 'auxiliary_only' ELSE 'review_scope' END AS policy
FROM (SELECT *, coalesce(missing_count / (SELECT nullif(count(*), 0) FROM user_behavior), 0) AS missing_rate
      FROM ({_MISSING}) AS counts (column_name, missing_count))
"""


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st, 50th, 99th and 99.9th price percentiles and the number of rows above each."""
    return prices.price_percentiles(read_log(spark, data_dir))


_PERCENTILES = " UNION ALL ".join(
    f"SELECT '{label}', {sql.exact_quantile('user_behavior', 'price', per_mille, 1000)}"
    for label, per_mille in (("p01", 10), ("p50", 500), ("p99", 990), ("p999", 999))
)
PRICE_QUANTILES_SQL = f"""
SELECT label, cut AS price,
       (SELECT count(*) FROM user_behavior AS b WHERE isfinite(b.price) AND b.price > cut) AS rows_above
FROM ({_PERCENTILES}) AS cuts (label, cut)
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of all positive prices with 120 equal-width bins."""
    return prices.price_histogram(read_log(spark, data_dir))


PRICE_HISTOGRAM_SQL = """
WITH priced AS (
         SELECT price, min(price) OVER () AS lo, (max(price) OVER () - lo) / 120 AS w
         FROM user_behavior WHERE isfinite(price) AND price > 0),
     counts AS (
         SELECT (CASE WHEN w = 0 THEN 0 ELSE least(floor((price - lo) / w), 119) END)::INT AS bin_no, count(*) AS n
         FROM priced GROUP BY 1)
SELECT bin_no, lo + bin_no * w AS lower_edge, lo + (bin_no + 1) * w AS upper_edge, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(120))::INT AS bin_no FROM (SELECT DISTINCT lo, w FROM priced))
LEFT JOIN counts USING (bin_no)
"""


def price_sample(
    spark: SparkSession, data_dir: str, size: int = prices.SAMPLE_SIZE
) -> DataFrame:
    """Return a reproducible uniform sample of positive prices for plotting."""
    return sample_rows(
        prices.positive_prices(read_log(spark, data_dir)).select("price", "dt_month"),
        size,
    )


def price_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events whose price is non-positive or above the 99.9th percentile."""
    return flag_price_outliers(
        read_distinct_events(spark, data_dir), run_folder(spark, "flagged")
    )


PRICE_OUTLIER_FLAGS_SQL = f"""{sql.LOG_CTES}
SELECT {sql.EVENT_COLUMN_LIST},
       CASE WHEN price < 0 THEN 'negative' WHEN price = 0 THEN 'zero' ELSE 'extreme' END AS reason, threshold
FROM (SELECT *, {sql.exact_quantile("events", "price", 999, 1000)} AS threshold FROM events)
WHERE isfinite(price) AND (price <= 0 OR price > threshold)
"""


def zero_price_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product with zero-price events as free or mispriced, based on its other prices."""
    return audits.triage_zero_prices(
        read_log(spark, data_dir), run_folder(spark, "zero-prices")
    )


ZERO_PRICE_TRIAGE_SQL = f"""{sql.LOG_CTES}, products AS (
    SELECT product_id, count(*) FILTER (WHERE price = 0) AS zero_rows,
           count(*) FILTER (WHERE price = 0 AND event_type = 'purchase') AS zero_purchases,
           coalesce(list(price ORDER BY price) FILTER (WHERE price > 0 AND isfinite(price)), []) AS prices
    FROM events GROUP BY product_id)
SELECT product_id, zero_rows, zero_purchases, len(prices) AS priced_rows,
       CASE WHEN product_id IS NOT NULL THEN prices[(priced_rows + 1) // 2] END AS usual_price,
       CASE WHEN product_id IS NULL THEN 'unknown' WHEN priced_rows > 0 THEN 'error' ELSE 'free' END AS verdict
FROM products WHERE zero_rows > 0
"""


def session_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median, upper percentiles, maximum and mean of events per session."""
    return profiling.describe_sessions(read_log(spark, data_dir))


SESSION_SIZE_STATS_SQL = f"""
WITH sizes AS (SELECT count(*) AS size FROM user_behavior WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT count(*) AS session_count, min(size) AS min_events,
       {", ".join(f"{sql.exact_quantile('sizes', 'size', percent, 100)} AS p{percent}" for percent in (50, 90, 99))},
       max(size) AS max_events, avg(size) AS avg_events
FROM sizes
"""


def bot_sessions(
    spark: SparkSession, data_dir: str, threshold: int = BOT_THRESHOLD
) -> DataFrame:
    """Summarize the bot sessions removed during cleaning, with the events, users and purchases affected."""
    return describe_bots(read_log(spark, data_dir), threshold)


BOT_SESSIONS_SQL = f"""{sql.LOG_CTES}
SELECT user_session, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       {sql.count_events("purchase")} AS purchase_count, min(ts) AS first_time, max(ts) AS last_time,
       count(*) / (SELECT count(*) FROM raw) AS log_share
FROM raw WHERE user_session IS NOT NULL GROUP BY user_session HAVING count(*) > 500
"""


def dwd_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detail table's quality gate and report how many cleaned rows violate each rule."""
    report_path = f"{run_folder(spark, 'audit')}/detail_gate.json"
    raw = read_log(spark, data_dir)
    detail = read_detail_rows(spark, data_dir)
    return audits.run_detail_gate(raw, detail, FIRST_DAY, LAST_DAY, report_path).checks


DWD_QUALITY_GATE_SQL = f"{sql.LOG_CTES} FROM {sql.DETAIL_CHECKS}"


def metric_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's KPIs and whether they pass the sanity checks required for publishing."""
    report_path = f"{run_folder(spark, 'audit')}/metric_gate.json"
    return audits.run_daily_metrics_gate(
        read_detail_rows(spark, data_dir), report_path
    ).checks


METRIC_QUALITY_GATE_SQL = f"{sql.LOG_CTES} FROM {sql.DAY_CHECKS}"


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a funnel stage has no events, so that a backfill can be requested."""
    return gates.missing_stage_days(read_dated_log(spark, data_dir))


MISSING_DATES_SQL = f"""{sql.LOG_CTES},
     calendar AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM raw)
SELECT *, dt NOT IN (SELECT dt FROM raw WHERE dt IS NOT NULL) AS whole_day
FROM (SELECT dt, unnest(['view', 'cart', 'purchase']) AS event_type FROM calendar EXCEPT SELECT dt, event_type FROM raw)
"""
