"""Key-value serving layer: write, look up and scan rows of string cells keyed by ``row_key``."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.reshape import (
    create_literal_df,
    create_empty_df,
    stack_records,
)
from clickmill.operators import metric_keys, profiles
from clickmill.operators.prefix_sums import with_prefix_sum
from clickmill.operators.profiles import INSERTED, KEPT, UPDATED
from clickmill.session import materialize, run_concurrently
from clickmill.sources import parquet, stores
from clickmill.sources.inputs import read_existing
from clickmill.sources.versioned import KeyedTable
from clickmill.sources.warehouse import MetricStore

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """A metric store's rows, both as stored and decoded into the metric table's typed columns."""

    rows: DataFrame
    typed: DataFrame


def publish_funnel(funnel_df: DataFrame, path: str) -> PublishResult:
    """Upsert funnel rows into the store at ``path``, leaving other keys unchanged."""
    stored_df = _upsert_and_read(
        stores.FUNNEL.at(funnel_df.sparkSession, path),
        metric_keys.encode_funnel(funnel_df),
    )
    typed_df = metric_keys.decode_funnel(stored_df)
    log.info(
        "The funnel store has %d rows, up to %s",
        *typed_df.agg(F.count("*"), F.max("dt")).first(),
    )
    return PublishResult(stored_df, typed_df)


def publish_retention(retention_df: DataFrame, path: str) -> PublishResult:
    """Upsert retention rows into the store at ``path``, leaving other keys unchanged."""
    stored_df = _upsert_and_read(
        stores.RETENTION.at(retention_df.sparkSession, path),
        metric_keys.encode_retention(retention_df),
    )
    typed_df = metric_keys.decode_retention(stored_df)
    log.info(
        "The retention store has %d rows, up to %s",
        *typed_df.agg(F.count("*"), F.max("cohort_date")).first(),
    )
    return PublishResult(stored_df, typed_df)


def publish_profiles(
    buyers_df: DataFrame, clusters_df: DataFrame, path: str
) -> DataFrame:
    """Upsert segmented buyers and their clusters into the profile store at ``path``, and return all its rows."""
    return _upsert_and_read(
        stores.PROFILES.at(buyers_df.sparkSession, path),
        profiles.to_profiles(buyers_df, clusters_df),
    )


def publish_all(store: MetricStore, folder: str) -> None:
    """Publish the existing metric tables to the ``funnel``, ``retention`` and ``profiles`` stores in ``folder``."""
    if store.has("funnel_stats"):
        publish_funnel(store.read("funnel_stats"), f"{folder}/funnel")
    if store.has("user_retention"):
        publish_retention(store.read("user_retention"), f"{folder}/retention")
    if store.has("user_segments"):
        has_clusters = store.has("user_clusters")
        clusters_df = (
            store.read("user_clusters")
            if has_clusters
            else create_empty_df(store.spark, schema.CLUSTERED_BUYERS)
        )
        publish_profiles(store.read("user_segments"), clusters_df, f"{folder}/profiles")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles from a store managed by this library, or from a plain Parquet export of an external store."""
    table = stores.PROFILES.at(spark, path)
    return (
        table.read()
        if table.version()
        else read_existing(spark, path, schema.PROFILE_STORE)
    )


def refresh_profiles(
    buyers_df: DataFrame, path: str, *, inherited: DataFrame | None = None
) -> DataFrame:
    """Upsert new RFM scores into the profile store, and return all its rows with their ``change_kind``.

    If the store doesn't exist yet, it is seeded with the ``inherited`` profiles.
    """
    table = stores.PROFILES.at(buyers_df.sparkSession, path)
    updates_df = materialize(profiles.to_rfm_rows(buyers_df))
    if inherited is not None and not table.version():
        table.replace(inherited)
    changes_df = materialize(
        profiles.with_stored_clusters(updates_df, table.candidates_for(updates_df))
    )
    table.upsert(changes_df)
    stored_df = table.read()
    counts = dict(changes_df.groupBy("change_kind").count().collect())
    log.info(
        "Profiles: %s",
        {
            INSERTED: 0,
            UPDATED: 0,
            **counts,
            KEPT: stored_df.count() - sum(counts.values()),
        },
    )
    return stored_df.join(
        changes_df.select("row_key", "change_kind"), "row_key", "left"
    ).fillna({"change_kind": KEPT})


def look_up_profiles(store: KeyedTable, users: DataFrame | Iterable[int]) -> DataFrame:
    """Return one row per requested user, with their profile if it exists.

    ``users`` is an iterable of IDs or a DataFrame with a ``user_id`` column. Only partitions that may
    contain their keys are read. For an iterable, the key filter is also pushed down to the scan, which
    skips most of each partition's sorted files.
    """
    if isinstance(users, DataFrame):
        keys_df = materialize(profiles.distinct_profile_keys(users))
        return profiles.with_profiles(keys_df, store.candidates_for(keys_df))
    keys_df = profiles.distinct_profile_keys(
        create_literal_df(store.spark, zip(users), "user_id bigint")
    )
    key_filter = F.col("row_key").isin([row.row_key for row in keys_df.collect()])
    return profiles.with_profiles(
        keys_df, store.candidates_for(keys_df).filter(key_filter)
    )


def scan_prefix(store: KeyedTable, prefix: str = "") -> DataFrame:
    """Return one row per cell for keys starting with ``prefix``. ``key_no`` is the key's 1-based rank in key order."""
    matched_df = profiles.flatten_cells(stores.rows_with_prefix(store, prefix))
    numbered_df = with_prefix_sum(matched_df, F.lit(1), ["row_key"], within=F.lit(0))
    cells = stack_records(
        {"cell_name": name, "cell_value": F.col(name)}
        for name in matched_df.columns[1:]
    )
    return numbered_df.select((F.col("before") + 1).alias("key_no"), "row_key", cells)


def restore_buyer_tables(
    profiles_df: DataFrame, store: MetricStore, rejects_path: str
) -> DataFrame:
    """Rebuild the buyer segment and cluster tables from profiles, and return the typed rows used for both.

    Keys without a user ID are excluded and written to ``rejects_path``.
    """
    typed_df = profiles.typed_profiles(profiles_df)
    valid_df = typed_df.filter(F.col("user_id").isNotNull())
    rejected_count, *_ = run_concurrently(
        store.spark,
        [
            lambda: parquet.store(
                typed_df.filter(F.col("user_id").isNull()).select("row_key"),
                rejects_path,
            ).count(),
            lambda: store.replace("user_segments", valid_df),
            lambda: store.replace("user_clusters", valid_df),
        ],
    )
    log.info(
        "%d keys hold no user id; they are listed in %s", rejected_count, rejects_path
    )
    return valid_df


def _upsert_and_read(table: KeyedTable, df: DataFrame) -> DataFrame:
    df = materialize(df)
    table.upsert(df)
    log.info("Wrote %d rows to %s", df.count(), table.path)
    return table.read()
