"""Data profiling, audit and quality gate jobs. Each persists its results to files."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators import cleaning, gates, prices, profiling
from clickmill.operators.bots import BOT_THRESHOLD
from clickmill.session import materialize, run_concurrently
from clickmill.sources import csv_files, reports

log = logging.getLogger(__name__)

_SKEW_REPORTS = {"brand": "top_brands", "category_code": "top_categories"}
_LISTED_IN_SUMMARY = 10


class GateResult(NamedTuple):
    """Check results and failure count for a quality gate."""

    checks: DataFrame
    failures: int

    @property
    def may_publish(self) -> bool:
        """Whether all checks passed."""
        return not self.failures


def profile_log(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write an exploratory profile of an event log, and return its size, event types and price percentiles.

    Writes ``summary.json``, ``event_types``, ``missing_values.csv``, ``session_sizes.json``
    and ``price_histogram.csv`` to ``output_dir``. Each report reads only the columns it needs.
    """
    spark = raw.sparkSession

    def write_summary() -> DataFrame:
        summary = materialize(profiling.log_summary(raw))
        metrics = {
            row.item: row.estimate if row.exact_count is None else row.exact_count
            for row in summary.collect()
        }
        reports.write_json(spark, f"{output_dir}/summary.json", metrics)
        return summary

    def write_event_types() -> DataFrame:
        counts = materialize(profiling.value_counts(raw, "event_type"))
        csv_files.write_parts(
            counts.sortWithinPartitions(F.desc("row_count")),
            f"{output_dir}/event_types",
        )
        return counts.select(
            F.lit("event_type"), "event_type", "row_count", F.lit(None)
        )

    def write_session_sizes() -> None:
        reports.write_json(
            spark,
            f"{output_dir}/session_sizes.json",
            profiling.describe_sessions(raw).first().asDict(),
        )

    def write_histogram() -> None:
        csv_files.write_file(
            prices.price_histogram(raw), f"{output_dir}/price_histogram.csv", ["bin_no"]
        )

    write_missing_values = partial(
        audit_missing_values, raw, f"{output_dir}/missing_values.csv"
    )
    tasks = [
        write_summary,
        write_event_types,
        write_session_sizes,
        write_histogram,
        write_missing_values,
    ]
    summary, event_types, *_ = run_concurrently(spark, tasks)
    return summary.union(event_types)


def audit_missing_values(raw: DataFrame, path: str) -> DataFrame:
    """Write each column's missing rate and policy as CSV, highest rate first, and return them."""
    missing_stats = materialize(profiling.missing_values(raw))
    csv_files.write_file(missing_stats, path, [F.desc("missing_rate"), "column_name"])
    return missing_stats


def audit_quality(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write price rule counts and the most frequent brands and categories as CSV files and one JSON report."""
    spark = raw.sparkSession

    def write_section(section_df: DataFrame, name: str) -> DataFrame:
        section_df = materialize(section_df)
        csv_files.write_file(section_df, f"{output_dir}/{name}.csv", ["rank_no"])
        return section_df

    def write_price_section() -> DataFrame:
        return write_section(prices.price_rules(raw), "price_rules")

    def write_skew_section(column: str) -> DataFrame:
        return write_section(profiling.top_values(raw, column), _SKEW_REPORTS[column])

    report_names = {"price": "price_rules", **_SKEW_REPORTS}
    sections = run_concurrently(
        spark,
        [
            write_price_section,
            *[partial(write_skew_section, column) for column in _SKEW_REPORTS],
        ],
    )
    audit = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            df.withColumn("section", F.lit(section))
            for section, df in zip(report_names, sections)
        ],
    ).select(
        "section", "rank_no", "item", "row_count", "share", "cum_share", "threshold"
    )

    top_records = reports.records(audit.filter(F.col("rank_no") <= _LISTED_IN_SUMMARY))
    summary = {
        name: [row for row in top_records if row["section"] == section]
        for section, name in report_names.items()
    }
    reports.write_json(spark, f"{output_dir}/quality_report.json", summary)
    return audit


def triage_zero_prices(raw: DataFrame, output_dir: str) -> DataFrame:
    """Classify products with zero-price rows, and write the results and each class's share of those rows as CSV."""
    classified_df = materialize(prices.classify_zero_price_products(raw))
    csv_files.write_parts(classified_df, f"{output_dir}/verdicts")
    counts = classified_df.groupBy("verdict").agg(F.sum("zero_rows").alias("zero_rows"))
    shares = counts.withColumn(
        "share", F.col("zero_rows") / classified_df.agg(F.sum("zero_rows")).scalar()
    )
    csv_files.write_file(shares, f"{output_dir}/shares.csv", ["verdict"])
    log.info("Zero prices: %s", reports.records(shares))
    return classified_df


def reconcile_cleaning(
    raw: DataFrame,
    path: str,
    *,
    deduplicate: bool = True,
    bot_threshold: int | None = BOT_THRESHOLD,
) -> DataFrame:
    """Write and return a row count reconciliation per source month. The report includes the cleaning options."""
    options = {"deduplicate": deduplicate, "bot_threshold": bot_threshold}
    monthly_counts = materialize(cleaning.reconcile(raw, **options))
    records = sorted(
        reports.records(monthly_counts), key=lambda record: record["dt_month"]
    )
    reports.write_json(raw.sparkSession, path, {**options, "months": records})
    return monthly_counts


def run_detail_gate(
    raw: DataFrame, detail: DataFrame, start_date: date, end_date: date, path: str
) -> GateResult:
    """Run the detail quality checks on cleaned rows, and write all results and the gate status as an audit record."""
    checks = materialize(gates.detail_checks(raw, detail, start_date, end_date))
    results = reports.records(checks)
    failed_checks = [result["check_name"] for result in results if not result["passed"]]
    reports.write_json(
        raw.sparkSession, path, {"may_publish": not failed_checks, "checks": results}
    )
    log.info(
        "Detail rows may be published: %s; failed checks: %s",
        not failed_checks,
        failed_checks,
    )
    return GateResult(checks, len(failed_checks))


def run_daily_metrics_gate(detail: DataFrame, path: str) -> GateResult:
    """Validate the key daily metrics, and write the failed days and the gate status as an audit record."""
    checks = materialize(gates.daily_metric_checks(detail))
    failed_days = reports.records(checks.filter(~F.col("passed")))
    reports.write_json(
        detail.sparkSession,
        path,
        {"may_publish": not failed_days, "failed_days": failed_days},
    )
    log.info(
        "Daily metrics may be published: %s; %d days failed",
        not failed_days,
        len(failed_days),
    )
    return GateResult(checks, len(failed_days))
