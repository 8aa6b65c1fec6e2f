"""Ingest raw CSV deliveries: extract a month, validate lines, and land files in the raw table."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.reshape import union_all
from clickmill.operators.raw_lines import judge_lines, parse_month_events
from clickmill.schema import EVENT_COLUMNS
from clickmill.sources import csv_files, deliveries, filesystem, parquet
from clickmill.sources.raw_tables import LandedRawTable

log = logging.getLogger(__name__)

# Month abbreviations used in file names, e.g. "2019-Oct.csv".
_MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# A redelivered file is treated as changed if its size differs by at least this many bytes.
SIZE_TOLERANCE = 1024


class ValidationResult(NamedTuple):
    """The accepted and rejected rows written by line validation."""

    accepted: DataFrame
    rejected: DataFrame


class LandingResult(NamedTuple):
    """Each delivered month's outcome (``added``, ``replaced`` or ``skipped``) and the names of ignored files."""

    outcomes: dict[str, str]
    passed_over: list[str]


def extract_month(
    spark: SparkSession, delivery_path: str, output_path: str, month: str
) -> DataFrame:
    """Write the events of one ``yyyy-MM`` month to Parquet, regardless of which file contains them."""
    stored_df = parquet.store(
        parse_month_events(deliveries.read_lines(spark, delivery_path), month),
        output_path,
    )
    log.info("Wrote %d rows of %s to %s", stored_df.count(), month, output_path)
    return stored_df


def validate_lines(lines_df: DataFrame, folder: str) -> ValidationResult:
    """Split numbered lines, in a single pass, into typed rows and quarantined lines with a rejection reason.

    Output goes to ``lines/verdict=accepted`` and ``lines/verdict=rejected``, with per-file totals in ``counts``.
    """
    spark = lines_df.sparkSession
    is_accepted = F.col("verdict") == "accepted"
    validated_df = judge_lines(lines_df).withColumn(
        "verdict", F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    )
    parquet.overwrite_writer(validated_df).parquet(
        f"{folder}/lines", partitionBy="verdict"
    )

    stored_df = spark.read.schema(validated_df.schema).parquet(f"{folder}/lines")
    counts_df = stored_df.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
    )
    csv_files.write_parts(counts_df, f"{folder}/counts")
    log.info(
        "The accepted and rejected lines of each file are counted in %s/counts", folder
    )
    return ValidationResult(
        accepted=stored_df.filter(is_accepted).select(*EVENT_COLUMNS),
        rejected=stored_df.filter(~is_accepted).select(
            "file_name", "line_no", "reason", "line_text"
        ),
    )


def parse_file_month(file_name: str) -> str | None:
    """Parse a file name like ``2019-Oct.csv`` into a ``yyyy-MM`` month. Return None unless the whole name matches."""
    match = re.fullmatch(rf"([0-9]{{4}})-({'|'.join(_MONTH_NAMES)})\.csv", file_name)
    return match and f"{match[1]}-{_MONTH_NAMES.index(match[2]) + 1:02d}"


def land_files(
    delivery_path: str,
    raw_table: LandedRawTable,
    months: Sequence[str] = (),
    tolerance_bytes: int = SIZE_TOLERANCE,
) -> LandingResult:
    """Copy new or changed monthly files into the raw table, optionally limited to ``months``.

    Changes are detected by file size, so unchanged files are never read. The others are copied block
    by block across all executors, without a shuffle.
    """
    spark = raw_table.spark
    files = deliveries.list_files(spark, delivery_path)
    month_by_file = {
        name: month
        for name in files
        if (month := parse_file_month(name)) and (not months or month in months)
    }
    paths = {month: files[name] for name, month in month_by_file.items()}
    landed_sizes = raw_table.sizes()

    def get_outcome(month: str) -> str:
        if month not in landed_sizes:
            return "added"
        return (
            "replaced"
            if abs(filesystem.size_bytes(spark, paths[month]) - landed_sizes[month])
            >= tolerance_bytes
            else "skipped"
        )

    result = LandingResult(
        {month: get_outcome(month) for month in paths},
        [name for name in files if name not in month_by_file],
    )
    month_dfs = [
        spark.read.text(path, lineSep=deliveries.LINE_END)
        .select("value", F.lit(month))
        .toDF("line_text", "dt_month")
        for month, path in paths.items()
        if result.outcomes[month] != "skipped"
    ]
    filesystem.make_folder(spark, raw_table.folder)
    if month_dfs:
        raw_table.store(union_all(month_dfs))
    log.info(
        "Landed %s and passed over %s; the raw table has %s",
        *result,
        raw_table.register(),
    )
    return result
