"""Tests that failed quality gates block publishing unless waived."""

from __future__ import annotations

import json
from datetime import date

import pytest

from clickmill.plans.gated_batch import GatedBatch, GateFailed
from tests.comparing import assert_same_rows
from tests.faults import get_file_mtimes
from tests.made_up import make_event, table

VALID_EVENTS = [
    make_event(),
    make_event(event_type="purchase"),
    make_event(day="2019-10-02"),
]


def test_failed_gate_leaves_tables_and_exports_unchanged_unless_waived(
    spark, warehouse, tmp_path
):
    batch = GatedBatch(
        warehouse, f"{tmp_path}/serving", date(2019, 10, 1), date(2019, 10, 31)
    )

    def get_published_mtimes() -> list[dict]:
        patterns = ("warehouse/dwd_*", "warehouse/ads_*", "serving")
        return [
            get_file_mtimes(folder)
            for pattern in patterns
            for folder in sorted(tmp_path.glob(pattern))
        ]

    assert batch.run(table(spark, VALID_EVENTS)) == (0, 0, False, True)
    initial_mtimes = get_published_mtimes()
    for invalid_event, expected_failures in (
        (make_event(user_id=None), (1, None)),
        (make_event(day="2019-10-09"), (0, 1)),
    ):
        with pytest.raises(GateFailed) as exc_info:
            batch.run(table(spark, [*VALID_EVENTS, invalid_event]), run_id="flawed")
        assert exc_info.value.record == (*expected_failures, False, False)
        assert len(initial_mtimes) == 5 and get_published_mtimes() == initial_mtimes
    assert (
        json.loads((tmp_path / "warehouse/audits/flawed/run.json").read_text())[
            "failed_days"
        ]
        == 1
    )

    purchase_only_df = table(spark, [make_event(event_type="purchase", user_id=2)])
    assert batch.run(purchase_only_df, waive=True, run_id="waived") == (
        0,
        1,
        True,
        True,
    )
    assert json.loads((tmp_path / "warehouse/audits/waived/run.json").read_text())[
        "waived"
    ]
    assert_same_rows(warehouse.detail().select("user_id"), [(2,)])
    assert_same_rows(batch.exports.read("user_rfm"), [(2, 31, 1, 10.0)])
