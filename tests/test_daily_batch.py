"""Tests for daily batch failure handling and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from clickmill.plans import daily_batch
from clickmill.plans.daily_batch import BatchFailed, DailyBatch
from clickmill.sources.raw_tables import CsvRawTable
from clickmill.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.faults import failing_at, get_file_mtimes
from tests.made_up import make_event, table

EXPECTED_TOTALS = [
    ("ods", 3, 1),
    ("dwd", 3, 1),
    ("rfm", 1, 1),
    ("funnel", 7, 7),
    ("retention", 2, 2),
]


@pytest.fixture
def batch(spark, warehouse, tmp_path) -> DailyBatch:
    raw_df = table(
        spark,
        [
            make_event(),
            make_event(event_type="purchase"),
            make_event(day="2019-10-02", price=0.0),
        ],
    )
    return DailyBatch(
        CsvRawTable(warehouse, f"{tmp_path}/raw"), date(2019, 10, 3), arrivals=raw_df
    )


def totals(batch: DailyBatch, outcomes: dict):
    return batch.summary(outcomes).select("task_name", "row_count", "control_total")


def recreate_batch_in_new_database(batch: DailyBatch, suffix: str) -> DailyBatch:
    """Return a copy of the batch that uses the same folders in a new database with no registered tables."""
    old_warehouse = batch.warehouse
    new_warehouse = Warehouse.open(
        old_warehouse.spark, f"{old_warehouse.database}_{suffix}", old_warehouse.folder
    )
    return replace(batch, raw=replace(batch.raw, warehouse=new_warehouse))


def test_batch_is_idempotent_and_supports_metrics_only_runs(batch, tmp_path):
    for _ in range(2):
        assert_same_rows(totals(batch, batch.run()), EXPECTED_TOTALS)

    detail_mtimes = get_file_mtimes(tmp_path / "warehouse/dwd_user_behavior")
    outcomes = batch.run(metrics_only=True)
    assert [outcome.status for outcome in outcomes.values()] == [
        "not_run",
        "not_run",
        "ok",
        "ok",
        "ok",
    ]
    assert_same_rows(totals(batch, outcomes), EXPECTED_TOTALS)
    assert get_file_mtimes(tmp_path / "warehouse/dwd_user_behavior") == detail_mtimes


def test_failed_raw_task_skips_downstream_tasks(batch):
    expected_message = (
        "ods: failed, dwd: not_run, rfm: not_run, funnel: not_run, retention: not_run"
    )
    with pytest.raises(BatchFailed, match=expected_message):
        replace(batch, arrivals=None).run()


def test_restart_reruns_only_unfinished_tasks(batch, tmp_path):
    with (
        failing_at(Warehouse, "replace_days", afterwards=True),
        pytest.raises(BatchFailed, match="dwd: failed, rfm: not_run"),
    ):
        batch.run("today")
    raw_mtimes = get_file_mtimes(tmp_path / "raw")
    with pytest.raises(RuntimeError, match="did not finish"):
        batch.run(metrics_only=True)

    with (
        failing_at(daily_batch, "refresh_stage_funnel"),
        pytest.raises(BatchFailed, match="rfm: ok, funnel: failed, retention: ok"),
    ):
        recreate_batch_in_new_database(batch, "second").run("today")
    rfm_mtimes = get_file_mtimes(tmp_path / "warehouse/ads_user_rfm")

    third_batch = recreate_batch_in_new_database(batch, "third")
    outcomes = third_batch.run("today")
    assert [outcome.attempt for outcome in outcomes.values()] == [1, 2, 2, 3, 2]
    assert_same_rows(totals(third_batch, outcomes), EXPECTED_TOTALS)
    assert (
        get_file_mtimes(tmp_path / "raw"),
        get_file_mtimes(tmp_path / "warehouse/ads_user_rfm"),
    ) == (raw_mtimes, rfm_mtimes)
