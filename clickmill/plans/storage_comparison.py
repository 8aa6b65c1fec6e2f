"""Run the same three benchmark queries against raw CSV and the partitioned Parquet detail table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.money import amount_or_zero, to_cents
from clickmill.functions.reshape import union_all
from clickmill.plans.detail import build_detail
from clickmill.session import materialize, run_concurrently
from clickmill.sources import csv_files, reports
from clickmill.sources.parquet import DatedTable


def write_both_formats(
    raw_df: DataFrame, folder: str, *, plain_csv: bool = False
) -> tuple[DataFrame, DatedTable]:
    """Write all events to CSV and the deduplicated events to a Parquet detail table, and return both.

    Large CSV output is gzipped unless ``plain_csv`` is set.
    """
    spark = raw_df.sparkSession
    events_df = raw_df.select(*schema.EVENT_COLUMNS)
    _, detail_table = run_concurrently(
        spark,
        [
            lambda: csv_files.write_single_line_csv(
                events_df, f"{folder}/csv", schema.EVENT, plain=plain_csv
            ),
            lambda: build_detail(events_df, f"{folder}/parquet"),
        ],
    )
    return (
        csv_files.read_single_line_csv(spark, f"{folder}/csv", schema.EVENT),
        detail_table,
    )


def build_benchmark_queries(
    csv_df: DataFrame, detail_table: DatedTable, day: date
) -> dict[tuple[str, str], DataFrame]:
    """Build a scalar query for each scenario and file format.

    The Parquet queries use footer metadata, column pruning and partition pruning respectively;
    every CSV query requires a full scan.
    """
    parquet_df = detail_table.read()
    row_count = F.count("*")
    price_sum = amount_or_zero(F.sum(to_cents(F.col("price"))))
    return {
        ("full_count", "csv"): csv_df.agg(row_count),
        ("full_count", "parquet"): parquet_df.agg(row_count),
        ("sum_price", "csv"): csv_df.agg(price_sum),
        ("sum_price", "parquet"): parquet_df.agg(price_sum),
        ("one_day", "csv"): csv_df.filter(
            F.col("event_time").contains(day.isoformat())
        ).agg(row_count),
        ("one_day", "parquet"): detail_table.read_days([day]).agg(row_count),
    }


def compare_formats(raw_df: DataFrame, folder: str, day: date) -> DataFrame:
    """Write the events in both formats, run the benchmark queries on each, and save the results as CSV and JSON."""
    query_dfs = [
        query.toDF("answer").select(
            F.lit(scenario), F.lit(file_format), F.col("answer").cast("double")
        )
        for (scenario, file_format), query in build_benchmark_queries(
            *write_both_formats(raw_df, folder), day
        ).items()
    ]
    results_df = materialize(
        union_all(query_dfs).toDF("scenario", "file_format", "answer")
    )
    csv_files.write_file(
        results_df, f"{folder}/answers.csv", ["scenario", "file_format"]
    )
    reports.write_json(
        raw_df.sparkSession,
        f"{folder}/summary.json",
        {"day": day, "answers": reports.records(results_df)},
    )
    return results_df
