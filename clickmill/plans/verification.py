"""Verify that the stored metric tables exist, pass sanity checks and are mutually consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type
from clickmill.functions.reshape import create_literal_df, create_empty_df, union_all
from clickmill.schema import PURCHASE
from clickmill.session import materialize
from clickmill.sources import filesystem, reports
from clickmill.sources.warehouse import MetricStore

_TABLES = ("funnel_stats", "user_retention", "user_segments")
_FINDINGS_SCHEMA = "section string, item string, metric_value double"
_RETENTION_ROWS_SHOWN = 10


def verify_metrics(store: MetricStore, report_path: str) -> DataFrame:
    """Summarize and cross-check the funnel, retention and buyer segment tables, and write a text report.

    Missing tables are listed in the report, and only the findings that depend on them are skipped.
    """
    tables = {name: store.read(name) if store.has(name) else None for name in _TABLES}
    funnel, retention, buyers = tables.values()
    finding_dfs = [create_empty_df(store.spark, _FINDINGS_SCHEMA)]
    if funnel is not None:
        finding_dfs += _funnel_findings(funnel)
    if retention is not None:
        finding_dfs += _retention_findings(retention)
    if buyers is not None:
        finding_dfs.append(
            _finding(
                buyers.groupBy("rfm_segment").count(),
                "segment",
                "rfm_segment",
                F.col("count"),
            )
        )
    if funnel is not None and buyers is not None:
        finding_dfs.append(_unscored_buyers(funnel, buyers))
    findings = materialize(union_all(finding_dfs))

    header = [f"Verification of the metric tables, {reports.now()}"]
    header += [
        f"MISSING: the table {name} was not found"
        for name, table in tables.items()
        if table is None
    ]
    _write_report("\n".join(header), findings, report_path)
    return findings


def _write_report(header: str, findings: DataFrame, path: str) -> None:
    """Write the report from a single Spark task, since free-text event types make the findings unbounded."""
    spark = findings.sparkSession
    line = F.format_string(
        "%-16s %-30s %22s", "section", F.quote("item"), "metric_value"
    )
    lines = create_literal_df(spark, [(0, header)], "place int, line string").union(
        findings.select(F.lit(1), line)
    )
    with filesystem.single_part(spark, path) as staging_path:
        sorted_lines = (
            lines.repartition(1).sortWithinPartitions("place", "line").select("line")
        )
        sorted_lines.write.option("maxRecordsPerFile", 0).text(
            staging_path, compression="none"
        )


def _funnel_findings(funnel: DataFrame) -> list[DataFrame]:
    global_funnel = funnel.filter(F.col("dimension") == "global")
    return [
        _finding(
            global_funnel, "funnel_sessions", "event_type", F.col("session_count")
        ),
        _finding(global_funnel, "funnel_users", "event_type", F.col("user_count")),
    ]


def _retention_findings(retention: DataFrame) -> list[DataFrame]:
    first_rows = (
        retention.filter(F.col("period") <= 1)
        .orderBy("cohort_date", "period")
        .limit(_RETENTION_ROWS_SHOWN)
    )
    is_invalid_period_zero = (F.col("period") == 0) & ~F.col(
        "retention_rate"
    ).eqNullSafe(1.0)
    return [
        _finding(
            first_rows,
            "retention",
            F.concat_ws("#", "cohort_date", "period"),
            F.col("retention_rate"),
        ),
        _finding(
            retention,
            "check",
            F.lit("period_zero_not_one"),
            F.count_if(is_invalid_period_zero),
        ),
    ]


def _unscored_buyers(funnel: DataFrame, buyers: DataFrame) -> DataFrame:
    funnel_buyers = funnel.filter(
        (F.col("dimension") == "global") & is_event_type(PURCHASE)
    ).select("user_count")
    signed_counts = funnel_buyers.union(buyers.agg(-F.count("*")))
    return _finding(
        signed_counts, "check", F.lit("buyers_not_scored"), F.sum("user_count")
    )


def _finding(
    df: DataFrame, section: str, item: Column | str, value: Column
) -> DataFrame:
    return df.select(F.lit(section), item, value.cast("double"))
