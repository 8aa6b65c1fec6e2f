"""Compact the small files created by appends to a date-partitioned table, leaving the data unchanged."""

from __future__ import annotations

import logging
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.reshape import create_literal_df, create_empty_df
from clickmill.session import materialize
from clickmill.sources import filesystem, parquet
from clickmill.sources.parquet import DatedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

_SWAPPING, _IDLE = "swapping", "idle"


def file_counts(table: DatedTable) -> DataFrame:
    """Return ``dt``, ``file_count`` and ``row_count`` for each partition."""
    return _summarize_partitions(_files(table))


def compact(table: DatedTable, rows_per_file: int = ROWS_PER_FILE) -> list[date | None]:
    """Rewrite partitions with excess files into the fewest that ``rows_per_file`` allows, and return their dates.

    Partition overwrite is not atomic: Spark deletes the old directory, then renames the new one. Rows are
    staged first so that the next compaction can restore them after a failure between those steps. Nothing
    else may write to the table until a compaction has completed successfully.
    """
    spark = table.spark
    staging = _staging_table(table)
    if filesystem.read_text(spark, _state_path(table)) == _SWAPPING:
        existing_counts = dict(file_counts(table).select("dt", "row_count").collect())
        _swap_in(
            table,
            [
                day
                for day, staged_count in staging.read().groupBy("dt").count().collect()
                if existing_counts.get(day, 0) < staged_count
            ],
        )

    file_stats = materialize(_files(table))
    target_file_count = F.ceil(F.col("row_count") / rows_per_file)
    partitions_to_compact = (
        _summarize_partitions(file_stats)
        .filter(F.col("file_count") > target_file_count)
        .select("dt", target_file_count)
        .collect()
    )
    days = [day for day, _ in partitions_to_compact]
    target_counts = [count for _, count in partitions_to_compact]
    log.info("Compacting %d dates into %d files", len(days), sum(target_counts))
    if days:
        first_file_numbers = create_literal_df(
            spark,
            zip(days, accumulate(target_counts, initial=0)),
            "day date, first int",
        )
        parquet.overwrite_writer(
            _with_file_no(
                table.read_days(days), file_stats, first_file_numbers, rows_per_file
            )
        ).parquet(staging.path)
        filesystem.write_text(spark, _state_path(table), _SWAPPING)
        _swap_in(table, days)
    return days


def _files(table: DatedTable) -> DataFrame:
    if not table.exists():
        return create_empty_df(table.spark, "dt date, file string, count bigint")
    return (
        table.read().groupBy("dt", F.col("_metadata.file_path").alias("file")).count()
    )


def _summarize_partitions(file_stats: DataFrame) -> DataFrame:
    return file_stats.groupBy("dt").agg(
        F.count("*").alias("file_count"), F.sum("count").alias("row_count")
    )


def _with_file_no(
    rows: DataFrame,
    file_stats: DataFrame,
    first_file_numbers: DataFrame,
    rows_per_file: int,
) -> DataFrame:
    """Assign each row an output ``file_no`` from its source file offset and row index, without sorting the rows."""
    offset = F.sum("count").over(Window.partitionBy("dt").orderBy("file")) - F.col(
        "count"
    )
    offsets = file_stats.join(
        first_file_numbers, F.col("dt").eqNullSafe(F.col("day"))
    ).select("file", "first", offset.alias("offset"))
    indexed_df = rows.select(
        F.struct("*").alias("row"),
        F.col("_metadata.file_path").alias("file"),
        "_metadata.row_index",
    )
    file_no = F.col("first") + F.floor(
        (F.col("offset") + F.col("row_index")) / rows_per_file
    )
    return indexed_df.join(offsets, "file").select(
        "row.*", file_no.cast("int").alias("file_no")
    )


def _swap_in(table: DatedTable, days: list[date | None]) -> None:
    """Overwrite the given date partitions from staging, with one task per output file, then clear staging."""
    staging = _staging_table(table)
    if days:
        staged_df = staging.read().filter(parquet.date_filter(days))
        repartitioned_df = staged_df.repartitionById(
            staged_df.agg(F.max("file_no")).first()[0] + 1, "file_no"
        ).drop("file_no")
        parquet.replacing_partitions(repartitioned_df, "dt").option(
            "maxRecordsPerFile", 0
        ).parquet(table.path)
    filesystem.write_text(table.spark, _state_path(table), _IDLE)
    parquet.overwrite_writer(create_empty_df(table.spark, staging.schema)).parquet(
        staging.path
    )


def _staging_table(table: DatedTable) -> DatedTable:
    return DatedTable(
        table.spark, f"{table.path}/_compaction/rows", f"file_no int, {table.schema}"
    )


def _state_path(table: DatedTable) -> str:
    return f"{table.path}/_compaction/state"
