"""Commands that load data into the catalog-backed warehouse."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clickmill.cli.arguments import RAW_LAYOUTS, command, load_events
from clickmill.plans import buyers
from clickmill.plans.daily_batch import DailyBatch
from clickmill.plans.detail import load_warehouse_detail
from clickmill.plans.gated_batch import GatedBatch
from clickmill.plans.ingest import land_files
from clickmill.plans.month_loads import load_months
from clickmill.sources.raw_tables import LandedRawTable, RawTable
from clickmill.sources.warehouse import Warehouse

_DEFAULT_DATABASE = "clickmill"
_LOADING = (
    "raw",
    "warehouse",
    "--database",
    "--layout",
    "--bot-threshold",
    "--deduplicate",
)


@command("delivery", "raw", "warehouse", "--database", "--month")
def land(spark: SparkSession, args: Namespace) -> None:
    """Land monthly source files in the raw table, optionally for selected months only."""
    land_files(
        args.delivery,
        LandedRawTable(_open_warehouse(spark, args), args.raw),
        args.months,
    )


@command(*_LOADING, "--month", "--force")
def load(spark: SparkSession, args: Namespace) -> None:
    """Load the raw table into the warehouse detail table, optionally for selected months only."""
    raw_table = _open_raw_table(spark, args)
    raw_table.register()
    load_months(
        raw_table,
        args.months,
        args.bot_threshold,
        deduplicate=args.deduplicate,
        force=args.force,
    )


@command("events", "warehouse", "--database", "--bot-threshold", "--deduplicate")
def replace_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse detail partitions for dates that the source has redelivered."""
    events_df = load_events(spark, args)
    load_warehouse_detail(
        events_df,
        _open_warehouse(spark, args),
        args.bot_threshold,
        deduplicate=args.deduplicate,
    )


@command(
    *_LOADING,
    "--as-of",
    "--since",
    "--eight-segments",
    "--metrics-only",
    "--run-id",
    "--totals",
)
def daily(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the daily warehouse batch."""
    batch = DailyBatch(
        _open_raw_table(spark, args),
        args.as_of,
        since=args.since,
        **_warehouse_options(args),
    )
    task_results = batch.run(args.run_id, metrics_only=args.metrics_only)
    return batch.summary(task_results) if args.totals else None


@command(
    *_LOADING, "output", "--first-day", "--last-day", "--eight-segments", "--waive"
)
def gated(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse and its CSV exports from the raw table if both quality gates pass or are waived."""
    raw_table = _open_raw_table(spark, args)
    raw_table.register()
    batch = GatedBatch(
        raw_table.warehouse,
        args.output,
        args.first_day,
        args.last_day,
        **_warehouse_options(args),
    )
    batch.run(raw_table.read(), waive=args.waive)
    return batch.summary()


@command("warehouse", "--database")
def segment(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse's eight-segment buyer table and its cluster table."""
    warehouse = _open_warehouse(spark, args)
    segmented_df = buyers.refresh_eight_segments(
        buyers.compute_current_rfm(warehouse.detail()), warehouse
    )
    buyers.refresh_clusters(segmented_df, warehouse)


def _warehouse_options(args: Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in ("bot_threshold", "deduplicate", "eight_segments")
    }


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.open(spark, args.database or _DEFAULT_DATABASE, args.warehouse)


def _open_raw_table(spark: SparkSession, args: Namespace) -> RawTable:
    return RAW_LAYOUTS[args.layout](_open_warehouse(spark, args), args.raw)
