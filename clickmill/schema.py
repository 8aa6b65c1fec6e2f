"""Explicit schemas for every table that is read or written. Schema inference is never used."""

from __future__ import annotations

VIEW, CART, PURCHASE = "view", "cart", "purchase"
STAGES = (VIEW, CART, PURCHASE)
KNOWN_EVENT_TYPES = (*STAGES, "remove_from_cart")

_NON_TIME_FIELDS = (
    "event_type string, product_id bigint, category_id bigint, category_code string, "
    "brand string, price double, user_id bigint, user_session string"
)

# Inputs
EVENT = f"event_time string, {_NON_TIME_FIELDS}"
RAW_LOG = f"{EVENT}, dt_month string"
FEED = f"message_id bigint, received_at timestamp, {EVENT}"
FILE_LINES = "file_name string, line_no bigint, line_text string"
BRAND_DIM = "brand string, display_name string, brand_group string"
PROFILE_STORE = (
    "row_key string, "
    "rfm struct<recency:string,frequency:string,monetary:string,"
    "r_score:string,f_score:string,m_score:string,segment:string>, "
    "model struct<cluster_id:string>"
)

# Detail layer
DETAIL = f"{EVENT}, event_timestamp timestamp, price_is_illegal int, dt date"
WAREHOUSE_DETAIL = (
    f"event_time timestamp, {_NON_TIME_FIELDS}, price_is_illegal int, dt date"
)

# Metric layer
FUNNEL = "event_type string, session_count bigint, user_count bigint, dimension string, dt date, brand string"
RETENTION = "cohort_date date, period int, retention_count bigint, cohort_size bigint, retention_rate double"
BUYERS = "user_id bigint, recency int, frequency int, monetary double"
SEGMENTED_BUYERS = (
    f"{BUYERS}, r_score int, f_score int, m_score int, rfm_segment string"
)
CLUSTERED_BUYERS = f"{BUYERS}, prediction int"

METRIC_TABLES = {
    "funnel_stats": FUNNEL,
    "user_retention": RETENTION,
    "user_rfm": BUYERS,
    "user_segments": SEGMENTED_BUYERS,
    "user_clusters": CLUSTERED_BUYERS,
}

# Key-value serving layer (see also PROFILE_STORE above)
FUNNEL_STORE = "row_key string, session_count string, user_count string"
RETENTION_STORE = (
    "row_key string, retention_count string, cohort_size string, retention_rate string"
)


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a schema defined in this module."""
    return [column.split()[0] for column in schema.split(", ")]


EVENT_COLUMNS = tuple(column_names(EVENT))
