"""Commands that compute batch and streaming metrics."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clickmill import schema
from clickmill.cli.arguments import (
    STREAMS,
    command,
    load_detail,
    load_events,
    open_metric_store,
)
from clickmill.operators.cleaning import with_date
from clickmill.plans import buyers
from clickmill.plans.full_history import refresh_all_metrics
from clickmill.plans.key_value import read_profiles
from clickmill.plans.metrics import IncrementalRetention
from clickmill.plans.summaries import SUMMARIES, refresh_summary
from clickmill.plans.verification import verify_metrics
from clickmill.queries.catalogue import all_queries
from clickmill.sources import inputs, parquet
from clickmill.streaming.live_totals import BuyerTotals, DailyFunnel


@command("detail", "output")
def summarise(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily user and product summaries and the daily distinct-count sketches."""
    for name in SUMMARIES:
        refresh_summary(name, load_detail(spark, args), args.output)


@command("detail", "metrics", "--database")
def metrics(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the funnel, retention, buyer score and cluster tables from the file-based detail table."""
    refresh_all_metrics(load_detail(spark, args), open_metric_store(spark, args))


@command("events", "output")
def update_retention(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the 14-day retention table with new events, creating it if needed."""
    return IncrementalRetention(spark, args.output).update(
        with_date(load_events(spark, args))
    )


@command("detail", "model", "--profiles")
def fit_clusters(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the buyer cluster model, optionally warm-starting from profiles to keep cluster IDs stable."""
    previous_profiles_df = (
        read_profiles(spark, args.profiles) if args.profiles else None
    )
    buyers.fit_model(
        buyers.compute_current_rfm(load_detail(spark, args)),
        args.model,
        previous_profiles_df,
    )


@command("detail", "model", "metrics", "--database")
def assign_clusters(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cluster table using a saved model, without refitting."""
    model = buyers.load_model(spark, args.model)
    buyers.refresh_clusters(
        buyers.compute_current_rfm(load_detail(spark, args)),
        open_metric_store(spark, args),
        model,
    )


@command("metrics", "output", "--database")
def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate cluster counts from 2 to 6 on the stored buyer table."""
    return buyers.sweep_cluster_counts(
        open_metric_store(spark, args).read("user_segments"), args.output
    )


@command("metrics", "output", "--database")
def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a plain-text verification report for the stored metric tables."""
    return verify_metrics(open_metric_store(spark, args), args.output)


@command(
    "job",
    "data_dir",
    "output",
    "--history",
    "--compact",
    "--every",
    "--files-per-batch",
)
def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the live feed, resuming from its checkpoint."""
    job = STREAMS[args.job](spark, args.output)
    if args.history:
        if not isinstance(job, DailyFunnel | BuyerTotals):
            raise ValueError(f"The {args.job} job takes no history.")
        job.backfill(inputs.read_existing(spark, args.history, schema.EVENT))
    if args.compact:
        job.compact()
    stream_df = inputs.stream_input(
        spark, args.data_dir, "behavior_feed", args.files_per_batch
    )
    job.start(stream_df, args.every).awaitTermination()
    return job.table()


@command("query", "data_dir", "--save-to")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    result_df = all_queries()[args.query].run(spark, args.data_dir)
    return parquet.store(result_df, args.save_to) if args.save_to else result_df
