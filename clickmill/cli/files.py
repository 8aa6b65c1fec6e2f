"""Commands that ingest and validate source files and maintain the file-based detail table."""

from __future__ import annotations

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clickmill import schema
from clickmill.cli.arguments import command, load_detail, load_events
from clickmill.operators.raw_lines import line_counts
from clickmill.plans import audits, compaction, detail, ingest
from clickmill.plans.full_history import run_full_history
from clickmill.sources import deliveries
from clickmill.sources.inputs import read_existing
from clickmill.sources.parquet import DatedTable

log = logging.getLogger(__name__)

_CLEANING = ("--keep-repeats", "--drop-bots", "--bot-threshold")


@command("delivery", "output")
def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline on all source files, from ingestion to CSV export."""
    return run_full_history(spark, args.delivery, args.output)


@command("delivery")
def count_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the lines in each source file."""
    return line_counts(deliveries.read_lines(spark, args.delivery))


@command("delivery", "output")
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse source lines into typed rows and quarantine invalid lines."""
    return ingest.validate_lines(
        deliveries.read_numbered_lines(spark, args.delivery), args.output
    ).rejected


@command("delivery", "output", "month")
def extract_month(spark: SparkSession, args: Namespace) -> None:
    """Extract one month of source data to Parquet."""
    ingest.extract_month(spark, args.delivery, args.output, args.month)


@command("events", "output")
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a data profile and a data quality audit for raw events."""
    events_df = load_events(spark, args)
    audits.audit_quality(events_df, args.output)
    return audits.profile_log(events_df, args.output)


@command("events", "detail", *_CLEANING)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the file-based detail table with cleaned events."""
    detail.build_detail(
        load_events(spark, args), args.detail, **_cleaning_options(args)
    )


@command("raw_log", "output", *_CLEANING)
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile row counts before and after cleaning for each source month."""
    return audits.reconcile_cleaning(
        read_existing(spark, args.raw_log, schema.RAW_LOG),
        args.output,
        **_cleaning_options(args),
    )


@command("events", "detail")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Insert events that are not already in the file-based detail table."""
    inserted_df = detail.merge_events(
        DatedTable(spark, args.detail, schema.DETAIL), load_events(spark, args)
    )
    log.info("Inserted %d events", inserted_df.count())


@command("detail", "--rows-per-file")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files written to the file-based detail table by merges and streaming jobs."""
    compaction.compact(
        DatedTable(spark, args.detail, schema.DETAIL), args.rows_per_file
    )


@command("events", "output")
def triage_zero_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify products seen with a zero price as free items or pricing errors."""
    return audits.triage_zero_prices(load_events(spark, args), args.output)


@command("detail", "output")
def flag_outliers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the detail table with price outliers flagged."""
    return detail.flag_price_outliers(load_detail(spark, args), args.output)


@command("events", "detail", "output", "--first-day", "--last-day")
def gate(spark: SparkSession, args: Namespace) -> None:
    """Run quality gates on the detail table and its daily metrics, and fail if either blocks publishing."""
    detail_df = load_detail(spark, args)
    date_range = (args.first_day, args.last_day)
    detail_result = audits.run_detail_gate(
        load_events(spark, args),
        detail_df,
        *date_range,
        f"{args.output}/detail_gate.json",
    )
    metrics_result = audits.run_daily_metrics_gate(
        detail_df, f"{args.output}/metric_gate.json"
    )
    if not (detail_result.may_publish and metrics_result.may_publish):
        raise RuntimeError(
            f"Not fit to publish; the failed checks are listed in {args.output}."
        )


def _cleaning_options(args: Namespace) -> dict[str, object]:
    return {
        "deduplicate": not args.keep_repeats,
        "bot_threshold": args.bot_threshold if args.drop_bots else None,
    }
