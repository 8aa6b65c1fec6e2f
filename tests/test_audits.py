"""Tests for the report files written by data profiling, audits and quality gates."""

from __future__ import annotations

import csv
import json
from datetime import date, datetime
from pathlib import Path

from clickmill import schema
from clickmill.operators.cleaning import clean
from clickmill.plans import audits
from clickmill.plans.verification import verify_metrics
from clickmill.sources.warehouse import MetricFolder
from tests.comparing import assert_same_rows
from tests.made_up import make_event, generate_random_events, table

OCTOBER_DATE_RANGE = date(2019, 10, 1), date(2019, 10, 31)


def read_csv(path: Path) -> list[dict[str, str]]:
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def read_json(path: Path) -> dict:
    document = json.loads(path.read_text(encoding="utf-8"))
    assert datetime.fromisoformat(document.pop("generated_at")).tzinfo
    return document


def test_profile_log_writes_five_reports(spark, tmp_path):
    rows = [
        make_event(price=1.0),
        make_event(price=2.0, brand=None),
        make_event(price=121.0, event_type="cart", user_session="s2"),
    ]
    audits.profile_log(table(spark, rows), str(tmp_path))

    price_percentiles = {"p01": 1, "p50": 2, "p99": 121, "p999": 121}
    assert read_json(tmp_path / "summary.json") == {
        "rows": 3,
        "users": 1,
        "sessions": 2,
        **price_percentiles,
    }
    session_sizes = read_json(tmp_path / "session_sizes.json")
    assert (
        session_sizes["session_count"],
        session_sizes["max_events"],
        session_sizes["avg_events"],
    ) == (2, 2, 1.5)
    event_types = [
        tuple(row.values())
        for part_file in tmp_path.glob("event_types/part-*")
        for row in read_csv(part_file)
    ]
    assert event_types == [("view", "2"), ("cart", "1")]
    assert read_csv(tmp_path / "missing_values.csv")[0]["column_name"] == "brand"
    assert [row["row_count"] for row in read_csv(tmp_path / "price_histogram.csv")] == [
        "1",
        "1",
        *["0"] * 117,
        "1",
    ]


def test_quality_report_contains_price_rules_and_top_ten_brands_and_categories(
    spark, tmp_path
):
    audits.audit_quality(table(spark, generate_random_events(0, 600)), str(tmp_path))

    report = read_json(tmp_path / "quality_report.json")
    ranks = {name: [row["rank_no"] for row in rows] for name, rows in report.items()}
    assert ranks == {
        "price_rules": [1, 2, 3, 4],
        "top_brands": [*range(1, 11)],
        "top_categories": [*range(1, 11)],
    }
    assert [len(read_csv(tmp_path / f"{name}.csv")) for name in report] == [4, 30, 30]


def test_detail_gate_passes_valid_rows_and_fails_on_unflagged_negative_price(
    spark, tmp_path
):
    raw_df = table(spark, [make_event(), make_event(price=-1.0)])
    report_path = tmp_path / "gate.json"
    assert audits.run_detail_gate(
        raw_df, clean(raw_df), *OCTOBER_DATE_RANGE, str(report_path)
    ).may_publish
    assert read_json(report_path)["may_publish"]

    unflagged_df = clean(raw_df).replace(1, 0, "price_is_illegal")
    assert not audits.run_detail_gate(
        raw_df, unflagged_df, *OCTOBER_DATE_RANGE, str(report_path)
    ).may_publish
    failed_checks = [
        check["check_name"]
        for check in read_json(report_path)["checks"]
        if not check["passed"]
    ]
    assert failed_checks == ["unflagged_negative_price"]


def test_daily_metrics_gate_reports_day_after_date_gap(spark, tmp_path):
    rows = [make_event(), make_event(day="2019-10-02"), make_event(day="2019-10-04")]
    report_path = tmp_path / "gate.json"
    assert audits.run_daily_metrics_gate(
        clean(table(spark, rows[:2])), str(report_path)
    ).may_publish
    assert not audits.run_daily_metrics_gate(
        clean(table(spark, rows)), str(report_path)
    ).may_publish
    assert [day["dt"] for day in read_json(report_path)["failed_days"]] == [
        "2019-10-04"
    ]


def test_verification_reports_missing_tables_and_checks_existing_ones(spark, tmp_path):
    store = MetricFolder(spark, str(tmp_path))
    store.replace(
        "user_retention",
        table(spark, [(OCTOBER_DATE_RANGE[0], 0, 1, 2, 0.5)], schema.RETENTION),
    )

    findings = verify_metrics(store, f"{tmp_path}/report.txt")
    assert_same_rows(
        findings,
        [("retention", "2019-10-01#0", 0.5), ("check", "period_zero_not_one", 1.0)],
    )
    report = (tmp_path / "report.txt").read_text()
    assert all(
        text in report
        for text in (
            "funnel_stats was not found",
            "user_segments was not found",
            "2019-10-01#0",
        )
    )
