"""Queries for the key-value serving layer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.events import is_funnel_stage
from clickmill.functions.reshape import union_all
from clickmill.operators import clustering, profiles
from clickmill.operators.funnel import build_funnel_table
from clickmill.operators.retention import RETENTION_WINDOW_DAYS, cohort_retention
from clickmill.operators.top_brands import top_brands
from clickmill.plans import key_value
from clickmill.plans.buyers import eight_segments
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    compute_log_rfm,
    new_metric_folder,
    read_warehouse_rows,
)
from clickmill.session import run_folder, run_concurrently
from clickmill.sources import stores
from clickmill.sources.inputs import read_input

# (store, key prefix) pairs: the full daily trend, one month of it, the global funnel, one cohort and 1/16 of profiles.
SCANS = (
    ("funnel", "daily#"),
    ("funnel", "daily#2019-11"),
    ("funnel", "global#"),
    ("retention", "2019-10-01#"),
    ("profile", "c"),
)


def funnel_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse funnel to the key-value store, keyed by dimension, date, stage and brand."""
    return _publish_funnel(
        read_warehouse_rows(spark, data_dir), run_folder(spark, "funnel-store")
    )


FUNNEL_STORE_ROWS_SQL = f"""{sql.WAREHOUSE_CTES}
SELECT concat(dimension, '#', dt, '#', event_type, '#', brand) AS row_key, session_count::VARCHAR AS session_count,
       user_count::VARCHAR AS user_count
FROM funnel
"""


def retention_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 14-day retention to the key-value store, with row keys that sort by cohort and period."""
    return _publish_retention(
        read_warehouse_rows(spark, data_dir), run_folder(spark, "retention-store")
    )


RETENTION_STORE_ROWS_SQL = f"""{sql.WAREHOUSE_CTES}
SELECT printf('%s#%03d', cohort_date::VARCHAR, period) AS row_key, retention_count::VARCHAR AS retention_count,
       cohort_size::VARCHAR AS cohort_size, printf('%d.%04d', units // 10000, units % 10000) AS retention_rate
FROM (SELECT *, (20000 * retention_count + cohort_size) // (2 * cohort_size) AS units FROM retention)
"""


def profile_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each buyer's RFM scores, segment and cluster under a hashed row key."""
    buyers = compute_log_rfm(spark, data_dir)
    segmented, model = run_concurrently(
        spark, [lambda: eight_segments(buyers), lambda: clustering.fit(buyers)]
    )
    stored_profiles = key_value.publish_profiles(
        segmented, model.assign(buyers), run_folder(spark, "profiles")
    )
    return profiles.flatten_cells(stored_profiles)


def profile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new RFM scores and return the profile store, preserving existing clusters and unmatched profiles."""
    updates = eight_segments(compute_log_rfm(spark, data_dir))
    existing = read_input(spark, data_dir, "profile_store")
    return profiles.flatten_cells(
        key_value.refresh_profiles(
            updates, run_folder(spark, "profiles"), inherited=existing
        )
    )


PROFILE_STORE_UPSERT_SQL = f"""{sql.LOG_AND_BUYER_CTES}, fresh AS (SELECT {sql.PROFILE_KEY} AS row_key, * FROM eight_segments)
SELECT row_key, rfm.*, model.cluster_id AS cluster_id, 'kept' AS change_kind
FROM profile_store ANTI JOIN fresh USING (row_key)
UNION ALL
SELECT fresh.row_key, recency::VARCHAR, frequency::VARCHAR, monetary::DECIMAL(38, 2)::VARCHAR, r_score::VARCHAR,
       f_score::VARCHAR, m_score::VARCHAR, rfm_segment, coalesce(model.cluster_id, '-1'),
       CASE WHEN profile_store.row_key IS NULL THEN 'inserted' ELSE 'updated' END
FROM fresh LEFT JOIN profile_store ON fresh.row_key = profile_store.row_key
"""


def profile_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored profiles as typed rows and restore the buyer and cluster tables from them."""
    store = new_metric_folder(spark)
    stored_profiles = read_input(spark, data_dir, "profile_store")
    return key_value.restore_buyer_tables(
        stored_profiles, store, f"{store.folder}/left_out"
    )


PROFILE_STORE_READ_SQL = f"""{sql.PROFILE_CTES}
SELECT * EXCLUDE (segment, prediction), coalesce(segment, '') AS rfm_segment, prediction
FROM profiles WHERE user_id IS NOT NULL
"""


def profile_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile of each user in the live feed by hashed row key, flagging users without one."""
    store = stores.PROFILES.at(spark, run_folder(spark, "profiles"))
    store.replace(read_input(spark, data_dir, "profile_store"))
    return key_value.look_up_profiles(
        store, read_input(spark, data_dir, "behavior_feed")
    )


PROFILE_STORE_LOOKUP_SQL = f"""{sql.PROFILE_CTES},
     asked AS (SELECT DISTINCT user_id, {sql.PROFILE_KEY} AS row_key FROM behavior_feed WHERE user_id IS NOT NULL)
SELECT asked.*, profiles.row_key IS NOT NULL AS has_profile, recency, frequency, monetary, r_score, f_score, m_score,
       CASE WHEN has_profile THEN coalesce(segment, '') END AS rfm_segment, prediction
FROM asked LEFT JOIN profiles ON asked.row_key = profiles.row_key
"""


def store_prefix_scan(
    spark: SparkSession, data_dir: str, scans: Sequence[tuple[str, str]] = SCANS
) -> DataFrame:
    """Populate the funnel, retention and profile stores, and return the cells matching each prefix in key order."""
    folder = run_folder(spark, "stores")
    detail = read_warehouse_rows(spark, data_dir)
    layouts = {
        "funnel": stores.FUNNEL,
        "retention": stores.RETENTION,
        "profile": stores.PROFILES,
    }
    tables = {
        name: layout.at(spark, f"{folder}/{name}") for name, layout in layouts.items()
    }
    run_concurrently(
        spark,
        [
            lambda: _publish_funnel(detail, tables["funnel"].path),
            lambda: _publish_retention(detail, tables["retention"].path),
            lambda: tables["profile"].replace(
                read_input(spark, data_dir, "profile_store")
            ),
        ],
    )

    def scan_store(name: str, prefix: str) -> DataFrame:
        cells = key_value.scan_prefix(tables[name], prefix)
        return cells.select(
            F.lit(name).alias("store_name"), F.lit(prefix).alias("key_prefix"), "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(scan_store, *scan_args) for scan_args in scans]
        )
    )


def _cells_sql(rows: str) -> str:
    return f"({rows}) UNPIVOT INCLUDE NULLS (cell_value FOR cell_name IN (COLUMNS(* EXCLUDE (row_key))))"


STORE_PREFIX_SCAN_SQL = f"""
WITH cells AS (
         SELECT 'funnel' AS store_name, * FROM {_cells_sql(FUNNEL_STORE_ROWS_SQL)}
         UNION ALL SELECT 'retention', * FROM {_cells_sql(RETENTION_STORE_ROWS_SQL)}
         UNION ALL SELECT 'profile', * FROM {_cells_sql("SELECT row_key, rfm.*, model.* FROM profile_store")}),
     scans (store_name, key_prefix) AS (VALUES {", ".join(map(str, SCANS))})
SELECT store_name, key_prefix, dense_rank() OVER (PARTITION BY store_name, key_prefix ORDER BY row_key) AS key_no,
       row_key, cell_name, cell_value
FROM cells JOIN scans USING (store_name) WHERE starts_with(row_key, key_prefix)
"""


def user_search(
    spark: SparkSession,
    data_dir: str,
    id_part: str = "7",
    segments: Sequence[str] = ("Core Users", "At-Risk Users", "New Users"),
) -> DataFrame:
    """Return the top 1,000 stored profiles by spend that match a user ID substring and one of the segments."""
    return profiles.search(
        profiles.typed_profiles(read_input(spark, data_dir, "profile_store")),
        id_part,
        segments,
    )


USER_SEARCH_SQL = f"""{sql.PROFILE_CTES}
SELECT row_number() OVER (ORDER BY monetary DESC, user_id, row_key)::INT AS rank_no,
       row_key, user_id, recency, frequency,
       monetary, segment AS rfm_segment
FROM profiles WHERE contains(user_id::VARCHAR, '7') AND segment IN ('Core Users', 'At-Risk Users', 'New Users')
QUALIFY rank_no <= 1000
"""


def _publish_funnel(detail: DataFrame, path: str) -> DataFrame:
    stage_events = detail.filter(is_funnel_stage())
    return key_value.publish_funnel(
        build_funnel_table(stage_events, top_brands(stage_events)), path
    ).rows


def _publish_retention(detail: DataFrame, path: str) -> DataFrame:
    return key_value.publish_retention(
        cohort_retention(detail, max_period=RETENTION_WINDOW_DAYS), path
    ).rows
