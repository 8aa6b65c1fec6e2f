"""Tests comparing incremental loads of single months and recent days with a full load."""

from __future__ import annotations

from datetime import date

import pytest

from clickmill.operators.bots import drop_bots
from clickmill.operators.cleaning import to_warehouse_detail
from clickmill.plans.detail import load_warehouse_detail
from clickmill.plans.month_loads import DayChange, load_days_since, load_months
from clickmill.sources.raw_tables import CsvRawTable
from clickmill.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.faults import Fault, failing_at, get_file_mtimes
from tests.made_up import make_event, table

BOT_THRESHOLD = 3
FIRST, SECOND, THIRD = (date(2019, 10, day) for day in (1, 2, 3))
OCTOBER_EVENTS = [
    make_event(user_session=None),
    make_event(day="2019-10-03"),
    make_event(event_time=None, user_session="undated"),
]
OCTOBER_EVENTS += [make_event(day="2019-10-02", user_session="slow bot")] * 2
NOVEMBER_EVENTS = [
    {**row, "dt_month": "2019-11"}
    for row in (OCTOBER_EVENTS[0], OCTOBER_EVENTS[0], OCTOBER_EVENTS[2])
]
NOVEMBER_EVENTS += [
    make_event(day="2019-11-01"),
    *[make_event(day="2019-11-01", user_session="slow bot")] * 2,
]


@pytest.fixture
def raw(spark, warehouse, tmp_path) -> CsvRawTable:
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    raw.store(table(spark, OCTOBER_EVENTS + NOVEMBER_EVENTS))
    return raw


def assert_equals_full_load(raw: CsvRawTable, rows: list[dict]) -> None:
    assert_same_rows(
        raw.warehouse.detail(),
        to_warehouse_detail(drop_bots(table(raw.spark, rows), BOT_THRESHOLD)),
    )


def test_monthly_loads_match_full_load_and_backfill_is_idempotent(raw, tmp_path):
    load_months(raw, ["2019-10"], BOT_THRESHOLD)
    assert_equals_full_load(raw, OCTOBER_EVENTS)
    original_mtimes = get_file_mtimes(
        tmp_path / "warehouse/dwd_user_behavior/dt=2019-10-03"
    )

    changes = load_months(raw, ["2019-11"], BOT_THRESHOLD)
    assert set(changes) == {
        (FIRST, 2, 0),
        (SECOND, 0, 2),
        (None, 1, 0),
        (date(2019, 11, 1), 1, 0),
    }
    assert_equals_full_load(raw, OCTOBER_EVENTS + NOVEMBER_EVENTS)
    assert load_months(raw, ["2019-10", "2019-11"], BOT_THRESHOLD) == []
    assert (
        original_mtimes
        and get_file_mtimes(tmp_path / "warehouse/dwd_user_behavior/dt=2019-10-03")
        == original_mtimes
    )

    assert DayChange(THIRD, 0, 0) in load_months(
        raw, ["2019-11"], BOT_THRESHOLD, force=True
    )
    assert_equals_full_load(raw, OCTOBER_EVENTS + NOVEMBER_EVENTS)


def test_reloading_corrected_month_updates_rows_and_restores_former_bot_session(
    spark, raw
):
    load_months(raw, bot_threshold=BOT_THRESHOLD)
    corrected_events = [{**row, "price": 9.0} for row in NOVEMBER_EVENTS[:-1]]
    raw.store(table(spark, corrected_events))
    raw.register()
    load_months(raw, ["2019-11"], BOT_THRESHOLD)
    assert_equals_full_load(raw, OCTOBER_EVENTS + corrected_events)


@pytest.mark.parametrize("afterwards", [False, True])
def test_retry_completes_failed_load(raw, afterwards):
    load_months(raw, ["2019-10"], BOT_THRESHOLD)
    with failing_at(Warehouse, "replace_days", afterwards=afterwards), pytest.raises(
        Fault
    ):
        load_months(raw, ["2019-11"], BOT_THRESHOLD)
    load_months(raw, ["2019-11"], BOT_THRESHOLD)
    assert_equals_full_load(raw, OCTOBER_EVENTS + NOVEMBER_EVENTS)


def test_load_days_since_detects_bots_across_months_and_defers_older_days(raw):
    load_months(raw, ["2019-10"], BOT_THRESHOLD)
    load_days_since(raw, date(2019, 11, 1), BOT_THRESHOLD)
    expected_counts = [
        (FIRST, 1),
        (SECOND, 2),
        (THIRD, 1),
        (None, 1),
        (date(2019, 11, 1), 1),
    ]
    assert_same_rows(raw.warehouse.detail().groupBy("dt").count(), expected_counts)

    load_months(raw, bot_threshold=BOT_THRESHOLD)
    assert load_days_since(raw, date(2019, 11, 1), BOT_THRESHOLD) == []
    assert_equals_full_load(raw, OCTOBER_EVENTS + NOVEMBER_EVENTS)


def test_duplicates_count_towards_bot_threshold_when_deduplicating(spark, raw):
    load_months(raw, bot_threshold=BOT_THRESHOLD, deduplicate=True)
    expected_counts = [(FIRST, 1), (THIRD, 1), (None, 1), (date(2019, 11, 1), 1)]
    assert_same_rows(raw.warehouse.detail().groupBy("dt").count(), expected_counts)
    full_load_df = load_warehouse_detail(
        raw.read(), raw.warehouse, BOT_THRESHOLD, deduplicate=True
    )
    assert_same_rows(full_load_df.groupBy("dt").count(), expected_counts)


@pytest.mark.parametrize("foreign", [make_event(), make_event(event_time=None)])
def test_late_rows_do_not_overwrite_partition_loaded_by_another_job(
    spark, raw, foreign
):
    load_warehouse_detail(table(spark, [foreign]), raw.warehouse)
    with pytest.raises(ValueError, match="would replace"):
        load_months(raw, ["2019-11"])
    assert raw.warehouse.detail().count() == 1
