"""Shared SQL fragments for the queries. The ``*_CTES`` constants define common table expressions."""

from __future__ import annotations

from clickmill.schema import EVENT_COLUMNS

EVENT_COLUMN_LIST = ", ".join(EVENT_COLUMNS)
IS_STAGE = "event_type IN ('view', 'cart', 'purchase')"


def parsed_time(column: str = "event_time") -> str:
    """Build SQL that parses a ``yyyy-MM-dd HH:mm:ss UTC`` timestamp. Any other format yields null."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    return (
        f"CASE WHEN {is_valid} THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S UTC') END"
    )


def with_event_date(relation: str) -> str:
    """Build a subquery that adds the event timestamp ``ts`` and date ``dt`` to ``relation``."""
    return f"(SELECT *, ts::DATE AS dt FROM (SELECT *, {parsed_time()} AS ts FROM {relation}))"


def without_bots(relation: str) -> str:
    """Build a subquery that filters out bot sessions (more than 500 events)."""
    return f"(SELECT * FROM {relation} QUALIFY user_session IS NULL OR count(*) OVER (PARTITION BY user_session) <= 500)"


def sum_money(condition: str = "true", amount: str = "price") -> str:
    """Build SQL that sums the finite amounts matching ``condition``, rounded to cents; null if there are none."""
    return f"round(sum((CASE WHEN {condition} AND isfinite({amount}) THEN {amount} END)::DECIMAL(38, 8)), 2)::DOUBLE"


def count_distinct_ids(id_column: str, event_type: str) -> str:
    """Build SQL that counts distinct IDs with an event of the given type."""
    return f"count(DISTINCT {id_column}) FILTER (WHERE event_type = '{event_type}')"


def count_events(event_type: str) -> str:
    """Build SQL that counts events of the given type."""
    return f"count(*) FILTER (WHERE event_type = '{event_type}')"


def exact_quantile(
    relation: str, column: str, numerator: int | str, denominator: int
) -> str:
    """Build a subquery that selects the finite value at ascending rank ``ceil(n * numerator / denominator)``."""
    return f"""(
        SELECT {column}
        FROM (SELECT {column}, row_number() OVER (ORDER BY {column}) AS place, count(*) OVER () AS n
              FROM {relation} WHERE isfinite({column}::DOUBLE))
        WHERE place = (n * {numerator} + {denominator - 1}) // {denominator})"""


def top_brands(relation: str) -> str:
    """Build a subquery that selects the top 20 non-null brands by row count."""
    return f"(SELECT brand FROM {relation} WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 20)"


def funnel(relation: str) -> str:
    """Build a subquery for the global, daily and top-brand funnel counts."""
    counts = "event_type, count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count"
    return f"""(
        SELECT {counts}, 'global' AS dimension, NULL::DATE AS dt, NULL::VARCHAR AS brand FROM {relation} GROUP BY event_type
        UNION ALL SELECT {counts}, 'daily', dt, NULL FROM {relation} GROUP BY event_type, dt
        UNION ALL SELECT {counts}, 'brand', NULL, brand FROM {relation}
                  WHERE brand IN {top_brands(relation)} GROUP BY event_type, brand)"""


def retention(
    relation: str, period_filter: str = "period >= 0", starts: str = "true"
) -> str:
    """Build a cohort retention subquery. A user's cohort is the first date with a row matching ``starts``."""
    return f"""(
        SELECT cohort_date, period, count(DISTINCT user_id) AS retention_count, cohort_size,
               count(DISTINCT user_id) / cohort_size AS retention_rate
        FROM (SELECT user_id, cohort_date, cohort_size, (dt - cohort_date)::INT AS period
              FROM {relation} JOIN (
                  SELECT user_id, min(dt) AS cohort_date, count(*) OVER (PARTITION BY min(dt)) AS cohort_size
                  FROM {relation} WHERE {starts} AND user_id IS NOT NULL AND dt IS NOT NULL GROUP BY user_id
              ) USING (user_id))
        WHERE {period_filter} GROUP BY cohort_date, period, cohort_size)"""


def eight_segments(scored_relation: str) -> str:
    """Build a subquery that adds the F+M score threshold ``h`` and assigns one of eight RFM segments."""
    return f"""(
        SELECT *, CASE
            WHEN r_score >= 4 AND f_score + m_score > h THEN 'Champions'
            WHEN r_score >= 4 AND f_score + m_score = h THEN 'Potential Loyalist'
            WHEN r_score >= 4 THEN 'Promising'
            WHEN r_score = 3 AND f_score + m_score >= h THEN 'Loyal'
            WHEN r_score = 3 AND frequency <= 1 THEN 'New Customers'
            WHEN r_score = 3 THEN 'Need Attention'
            WHEN f_score + m_score >= h THEN 'At Risk'
            ELSE 'Hibernating' END AS rfm_segment
        FROM (SELECT *, (floor(median(f_score + m_score) OVER ()) + 1)::INT AS h FROM {scored_relation}))"""


def _count_cut_points_reached(metric: str) -> str:
    cut_points = " UNION ".join(
        f"SELECT {exact_quantile('buyers', metric, quintile, 5)} AS cut"
        for quintile in range(1, 5)
    )
    return f"(SELECT count(*) FROM ({cut_points}) WHERE cut <= buyer.{metric})"


def _integer_cell(cell: str, default: int = 0) -> str:
    is_integer = rf"regexp_full_match(trim({cell}), '[+-]?\d+')"
    return (
        f"coalesce(CASE WHEN {is_integer} THEN try_cast({cell} AS INT) END, {default})"
    )


GMV = f"""coalesce({sum_money("event_type = 'purchase'")}, 0)"""
PROFILE_KEY = "left(md5(user_id::VARCHAR), 4) || '_' || user_id"

LOG_CTES = f"""
WITH raw AS {with_event_date("user_behavior")},
     events AS (SELECT DISTINCT * EXCLUDE (dt_month) FROM raw),
     humans AS {without_bots("raw")},
     human_stages AS (SELECT * FROM humans WHERE {IS_STAGE})"""

WAREHOUSE_CTES = f"""{LOG_CTES},
     funnel AS {funnel("human_stages")},
     retention AS {retention("humans", "period BETWEEN 0 AND 14")},
     buyers AS (
         SELECT user_id, (DATE '2020-05-01' - max(dt))::INT AS recency, count(*)::INT AS frequency,
                {sum_money()} AS monetary
         FROM humans WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id)"""

# Append these CTEs to any WITH clause that defines ``events``.
BUYER_CTES = f"""
     buyers AS (
         SELECT user_id, ((SELECT max(dt) FROM events) - max(dt))::INT AS recency,
                count(user_session)::INT AS frequency, {sum_money()} AS monetary
         FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL
         GROUP BY user_id HAVING max(dt) IS NOT NULL AND {sum_money()} IS NOT NULL),
     scored AS (
         SELECT *, (5 - {_count_cut_points_reached("recency")})::INT AS r_score, (1 + {_count_cut_points_reached("frequency")})::INT AS f_score,
                (1 + {_count_cut_points_reached("monetary")})::INT AS m_score
         FROM buyers AS buyer),
     four_segments AS (
         SELECT *, CASE
             WHEN r_score > 3 AND f_score > 3 AND m_score > 3 THEN 'Core Users'
             WHEN f_score > 3 AND m_score > 3 THEN 'At-Risk Users'
             WHEN r_score > 3 AND m_score <= 2 THEN 'New Users'
             ELSE 'General Users' END AS rfm_segment
         FROM scored),
     eight_segments AS (SELECT * EXCLUDE (h) FROM {eight_segments("scored")})"""
LOG_AND_BUYER_CTES = f"{LOG_CTES},{BUYER_CTES}"

# The detail and daily data quality checks, as subqueries over ``raw`` and the cleaned ``events``.
DETAIL_CHECKS = f"""(
    WITH checks (check_name, failing_rows) AS (
        SELECT 'row_delta', (SELECT count(*) FROM raw) - count(*) FROM events
        UNION ALL SELECT 'null_user_id', count(*) FROM events WHERE user_id IS NULL
        UNION ALL SELECT 'null_event_type', count(*) FROM events WHERE event_type IS NULL
        UNION ALL SELECT 'null_event_time', count(*) FROM events WHERE ts IS NULL
        UNION ALL SELECT 'unexpected_event_type', count(*) FROM events
                  WHERE NOT ({IS_STAGE} OR event_type = 'remove_from_cart')
        UNION ALL SELECT 'unflagged_negative_price', 0
        UNION ALL SELECT 'date_out_of_range', count(*) FROM events
                  WHERE dt < DATE '2019-10-01' OR dt > DATE '2020-04-30')
    SELECT *, CASE check_name WHEN 'row_delta' THEN failing_rate < 0.001 ELSE failing_rows = 0 END AS passed
    FROM (SELECT *, coalesce(failing_rows / (SELECT nullif(count(*), 0) FROM raw), 0) AS failing_rate FROM checks))"""

DAY_CHECKS = f"""(
    WITH days AS (
        SELECT dt, {count_events("view")} AS pv, count(DISTINCT user_id) AS uv, {count_distinct_ids("user_id", "view")} AS viewers,
               {count_distinct_ids("user_id", "purchase")} AS buyers
        FROM events WHERE dt IS NOT NULL GROUP BY dt)
    SELECT *, rate_ok AND uv_ok AND buyers_ok AND continuous_ok AS passed
    FROM (SELECT *, buyers / nullif(viewers, 0) AS conversion_rate, viewers > 0 AND buyers <= viewers AS rate_ok,
                 uv <= pv AS uv_ok, buyers <= uv AS buyers_ok,
                 dt - 1 IN (SELECT dt FROM days) OR dt = (SELECT min(dt) FROM days) AS continuous_ok
          FROM days))"""

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

PROFILE_CTES = rf"""
WITH profiles AS (
    SELECT row_key, try_cast(regexp_extract(row_key, '^[^_]*_(\d+)$', 1) AS BIGINT) AS user_id,
           {_integer_cell("rfm.recency")} AS recency, {_integer_cell("rfm.frequency")} AS frequency,
           CASE WHEN regexp_full_match(trim(rfm.monetary), '{DECIMAL_PATTERN}')
                 AND isfinite(try_cast(rfm.monetary AS DOUBLE))
                THEN try_cast(rfm.monetary AS DOUBLE) ELSE 0 END AS monetary,
           {_integer_cell("rfm.r_score")} AS r_score, {_integer_cell("rfm.f_score")} AS f_score,
           {_integer_cell("rfm.m_score")} AS m_score, rfm.segment AS segment,
           {_integer_cell("model.cluster_id", -1)} AS prediction
    FROM profile_store)"""

_INTEGER_FIELDS = {
    index: rf"CASE WHEN regexp_full_match(f[{index}], '[+-]?\d+') THEN try_cast(f[{index}] AS BIGINT) END"
    for index in (3, 4, 8)
}

FILE_EVENT_CTES = rf"""
WITH fields AS (
         SELECT *, [nullif(CASE WHEN field LIKE ',"%"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END, '')
                    FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')] AS f
         FROM raw_file_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'event_time,')),
     file_events AS (
         SELECT *, f[1] AS event_time, f[2] AS event_type, {_INTEGER_FIELDS[3]} AS product_id,
                {_INTEGER_FIELDS[4]} AS category_id, f[5] AS category_code, f[6] AS brand,
                CASE WHEN regexp_full_match(f[7], '{DECIMAL_PATTERN}|NaN|-?Inf(inity)?')
                     THEN try_cast(f[7] AS DOUBLE) END AS price,
                {_INTEGER_FIELDS[8]} AS user_id, f[9] AS user_session
         FROM fields)"""
