"""Shared CLI argument definitions and helpers that load the tables they refer to."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickmill import schema
from clickmill.operators.bots import BOT_THRESHOLD
from clickmill.plans.compaction import ROWS_PER_FILE
from clickmill.queries.catalogue import all_queries
from clickmill.sources import stores
from clickmill.sources.inputs import read_existing
from clickmill.sources.raw_tables import CsvRawTable, LandedRawTable
from clickmill.sources.warehouse import MetricFolder, MetricStore, Warehouse
from clickmill.streaming.bot_alerts import BotAlerts
from clickmill.streaming.detail_ingest import DetailIngest
from clickmill.streaming.live_totals import BuyerTotals, DailyFunnel, HourlyKpis

Job = Callable[[SparkSession, Namespace], DataFrame | None]

RAW_LAYOUTS = {"landed": LandedRawTable, "csv": CsvRawTable}
STREAMS = {
    "detail": DetailIngest,
    "funnel": DailyFunnel,
    "hourly": HourlyKpis,
    "buyers": BuyerTotals,
    "bots": BotAlerts,
}

ARGUMENTS = {
    "delivery": {"help": "folder of delivered CSV files"},
    "events": {"help": "Parquet with the nine event columns"},
    "raw_log": {"help": "Parquet with the nine event columns and dt_month"},
    "detail": {"help": "folder of the file-based detail table"},
    "metrics": {
        "help": "folder of the metric tables, or of the warehouse if --database is given"
    },
    "warehouse": {"help": "folder of the warehouse"},
    "raw": {"help": "folder of the raw table's months"},
    "profiles": {"help": "a profile store"},
    "model": {"help": "JSON file of the cluster model"},
    "data_dir": {"help": "folder of the input tables"},
    "output": {"help": "where the job writes"},
    "month": {"help": "as yyyy-MM"},
    "url": {"help": "JDBC address"},
    "query": {
        "choices": list(all_queries()),
        "metavar": "query",
        "help": "a name that 'queries' lists",
    },
    "job": {"choices": list(STREAMS)},
    "stores": {"help": "folder of the key-value stores"},
    "store": {"choices": list(stores.LAYOUTS)},
    "users": {"type": int, "nargs": "+", "help": "user ids"},
    "--prefix": {"default": "", "help": "what the keys start with"},
    "--deduplicate": {"action": "store_true", "help": "keep each event once"},
    "--eight-segments": {
        "action": "store_true",
        "help": "also score and segment the buyers",
    },
    "--waive": {
        "action": "store_true",
        "help": "publish although a gate fails; the audit record says so",
    },
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the most rows of a compacted file",
    },
    "--database": {"help": "the warehouse's database in the catalog"},
    "--layout": {
        "choices": list(RAW_LAYOUTS),
        "default": "landed",
        "help": "what the raw folder holds",
    },
    "--month": {
        "action": "append",
        "default": [],
        "dest": "months",
        "help": "as yyyy-MM; may be repeated",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day from which recency is counted",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "reload only the dates from this one on",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first date expected",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last date expected",
    },
    "--bot-threshold": {
        "type": int,
        "default": BOT_THRESHOLD,
        "help": "the most events of a human session",
    },
    "--drop-bots": {
        "action": "store_true",
        "help": "remove sessions above the bot threshold",
    },
    "--keep-repeats": {"action": "store_true", "help": "don't deduplicate"},
    "--metrics-only": {
        "action": "store_true",
        "help": "start from the stored detail table",
    },
    "--run-id": {"help": "a second attempt with the same id skips finished tasks"},
    "--totals": {
        "action": "store_true",
        "help": "read all tables back and show their control totals",
    },
    "--profiles": {"help": "an earlier profile store to start from"},
    "--history": {
        "help": "Parquet of earlier events, which the funnel or buyer job counts first"
    },
    "--login": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "--force": {
        "action": "store_true",
        "help": "replace what the job would otherwise leave alone",
    },
    "--compact": {
        "action": "store_true",
        "help": "first merge the small files of earlier batches",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files at a time",
    },
    "--save-to": {"help": "store the whole result as Parquet"},
}


class Command(NamedTuple):
    """A job function and the names of the :data:`ARGUMENTS` it accepts."""

    run: Job
    arguments: Sequence[str]


def command(*arguments: str) -> Callable[[Job], Command]:
    """Expose the decorated function as a subcommand of the same name, using its docstring as help text."""
    return lambda job: Command(job, arguments)


def load_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read raw events from the ``events`` path."""
    return read_existing(spark, args.events, schema.EVENT)


def load_detail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the detail table from the ``detail`` path."""
    return read_existing(spark, args.detail, schema.DETAIL)


def open_metric_store(spark: SparkSession, args: Namespace) -> MetricStore:
    """Open the ``metrics`` path as a warehouse if ``--database`` is set, otherwise as a directory of tables."""
    return (
        Warehouse.open(spark, args.database, args.metrics)
        if args.database
        else MetricFolder(spark, args.metrics)
    )
