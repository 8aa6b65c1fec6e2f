"""Commands that export metrics for dashboards and maintain the key-value stores."""

from __future__ import annotations

import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clickmill.cli.arguments import command, load_detail, open_metric_store
from clickmill.plans import key_value
from clickmill.plans.buyers import compute_current_rfm, eight_segments
from clickmill.plans.serving import (
    CsvExports,
    export_audiences,
    export_resegmented,
    export_to_database,
    richest_exports,
)
from clickmill.sources import stores
from clickmill.sources.databases import Database
from clickmill.sources.versioned import KeyedTable


@command("metrics", "output", "--database", "--force")
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the metric tables as CSV for dashboards."""
    store = open_metric_store(spark, args)
    CsvExports(spark, args.output, richest_exports(store)).export(
        store, force=args.force
    )


@command("metrics", "url", "--database", "--login")
def export_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the metric tables in a relational database over JDBC."""
    store = open_metric_store(spark, args)
    properties = json.loads(args.login.read_text()) if args.login else {}
    export_to_database(
        store, Database(spark, args.url, properties), richest_exports(store)
    )


@command("metrics", "output", "--database")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the metric tables to the key-value serving stores."""
    key_value.publish_all(open_metric_store(spark, args), args.output)


@command("stores", "users")
def look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up stored profiles by user ID."""
    return key_value.look_up_profiles(
        _open_published_table(spark, args.stores, "profiles"), args.users
    )


@command("stores", "store", "--prefix")
def scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Scan a key-value store by row key prefix and list the matching cells."""
    return key_value.scan_prefix(
        _open_published_table(spark, args.stores, args.store), args.prefix
    ).orderBy("key_no", "cell_name")


@command("profiles", "output")
def audiences(spark: SparkSession, args: Namespace) -> None:
    """Label the stored clusters and export each cluster's members as a marketing audience."""
    export_audiences(key_value.read_profiles(spark, args.profiles), args.output)


@command("detail", "output", "--profiles")
def refresh_profiles(spark: SparkSession, args: Namespace) -> None:
    """Upsert recomputed buyer scores into a profile store, preserving its cluster assignments."""
    previous_profiles_df = (
        key_value.read_profiles(spark, args.profiles) if args.profiles else None
    )
    key_value.refresh_profiles(
        eight_segments(compute_current_rfm(load_detail(spark, args))),
        args.output,
        inherited=previous_profiles_df,
    )


@command("profiles", "metrics", "--database")
def restore_buyers(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the buyer score and cluster tables from a profile store."""
    profiles_df = key_value.read_profiles(spark, args.profiles)
    key_value.restore_buyer_tables(
        profiles_df, open_metric_store(spark, args), f"{args.metrics}/keys_left_out"
    )


@command("profiles", "output", "--force")
def resegment(spark: SparkSession, args: Namespace) -> None:
    """Export stored profiles as CSV, replacing their old segments with the eight RFM segments."""
    export_resegmented(
        key_value.read_profiles(spark, args.profiles),
        CsvExports(spark, args.output),
        force=args.force,
    )


def _open_published_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    store = stores.LAYOUTS[name].at(spark, f"{folder}/{name}")
    if not store.version():
        raise FileNotFoundError(f"Nothing has been published to {store.path}.")
    return store
