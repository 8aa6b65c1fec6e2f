"""Tests for detail table maintenance: overwrites, merges and idempotent reruns."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from clickmill.operators.cleaning import clean, reconcile, to_warehouse_detail
from clickmill.operators.funnel import ordered_path
from clickmill.operators.kpis import trends
from clickmill.plans import detail
from tests.comparing import assert_same_rows
from tests.faults import get_file_mtimes
from tests.made_up import NAN, make_event, generate_random_events, table

FIRST, SECOND, THIRD = (date(2019, 10, day) for day in (1, 2, 3))


def test_build_detail_overwrites_previous_output_and_logs_counts(
    spark, tmp_path, caplog
):
    detail.build_detail(table(spark, [make_event(day="2019-10-02")]), str(tmp_path))
    with caplog.at_level(logging.INFO, "clickmill"):
        prices = [-1.0, 0.0, None, NAN, NAN, 5.0]
        detail_table = detail.build_detail(
            table(spark, [make_event(price=price) for price in prices]), str(tmp_path)
        )

    assert_same_rows(
        detail_table.read().select("dt", "price", "price_is_illegal"),
        [
            (FIRST, -1.0, 1),
            (FIRST, 0.0, 1),
            (FIRST, None, 0),
            (FIRST, NAN, 0),
            (FIRST, 5.0, 0),
        ],
    )
    assert "5 rows, 2 with an illegal price" in caplog.text


@pytest.mark.parametrize(
    ("deduplicate", "bot_threshold", "counts"),
    [
        (True, 2, (3, 1, 1)),
        (True, None, (0, 3, 2)),
        (False, 2, (3, 0, 2)),
        (False, None, (0, 0, 5)),
    ],
)
def test_bot_filter_and_deduplication_toggle_independently_and_reconcile(
    spark, deduplicate, bot_threshold, counts
):
    raw_df = table(spark, [*[make_event(user_session="bot")] * 3, *[make_event()] * 2])
    options = {"deduplicate": deduplicate, "bot_threshold": bot_threshold}
    assert_same_rows(
        reconcile(raw_df, **options).select("bot_rows", "repeat_rows", "kept_rows"),
        [counts],
    )
    assert clean(raw_df, **options).count() == counts[-1]


def test_load_overwrites_only_partitions_in_input(spark, warehouse, tmp_path):
    detail.load_warehouse_detail(
        table(
            spark,
            [make_event(), make_event(day="2019-10-02"), make_event(event_time=None)],
        ),
        warehouse,
    )
    partition_mtimes = get_file_mtimes(
        tmp_path / "warehouse/dwd_user_behavior/dt=2019-10-01"
    )

    resent_events = [
        make_event(day="2019-10-02", user_id=2),
        make_event(day="2019-10-03", user_id=2),
        make_event(event_time="", user_id=2),
    ]
    for _ in range(2):
        detail.load_warehouse_detail(table(spark, resent_events), warehouse)
        assert_same_rows(
            warehouse.detail().select("dt", "user_id"),
            [(FIRST, 1), (SECOND, 2), (THIRD, 2), (None, 2)],
        )
    assert (
        partition_mtimes
        and get_file_mtimes(tmp_path / "warehouse/dwd_user_behavior/dt=2019-10-01")
        == partition_mtimes
    )


@pytest.mark.parametrize("report", [trends, ordered_path])
def test_time_based_reports_match_on_both_detail_schemas(spark, report):
    raw_df = table(spark, generate_random_events(0, 200))
    assert_same_rows(
        report(to_warehouse_detail(raw_df)), report(clean(raw_df, deduplicate=False))
    )


def test_merge_completes_partial_write_and_is_idempotent(spark, tmp_path):
    existing_events = [make_event(brand=None, price=NAN), make_event(day="2019-10-02")]
    new_events = [
        make_event(day="2019-10-02", brand="ACME"),
        make_event(day="2019-10-03"),
        make_event(event_time=None),
    ]
    detail_table = detail.build_detail(table(spark, existing_events), str(tmp_path))
    feed_df = table(spark, (existing_events + new_events) * 2)
    partition_mtimes = get_file_mtimes(tmp_path / "dt=2019-10-01")

    detail_table.append(clean(table(spark, new_events[:1])))
    assert detail.merge_events(detail_table, feed_df).count() == 2
    assert detail.merge_events(detail_table, feed_df).count() == 0
    assert_same_rows(detail_table.read(), clean(feed_df))
    assert (
        partition_mtimes
        and get_file_mtimes(tmp_path / "dt=2019-10-01") == partition_mtimes
    )


def test_uncommitted_files_from_killed_merge_are_excluded(spark, tmp_path):
    detail_table = detail.build_detail(table(spark, []), str(tmp_path))
    feed_df = table(spark, [make_event()])
    clean(feed_df).write.parquet(
        f"{tmp_path}/_temporary/0/task_201910010000_0001_m_000000", partitionBy="dt"
    )
    detail.merge_events(detail_table, feed_df)
    assert_same_rows(detail_table.read(), clean(feed_df))


def test_flagging_outliers_preserves_all_rows(spark, tmp_path):
    prices = [-1.0, 0.0, None, NAN, 900.0, *[5.0] * 1200]
    outliers_df = detail.flag_price_outliers(
        table(spark, [(price,) for price in prices], "price double"), str(tmp_path)
    )
    assert_same_rows(
        outliers_df,
        [(-1.0, "negative", 5.0), (0.0, "zero", 5.0), (900.0, "extreme", 5.0)],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).groupBy("price_is_outlier").count(),
        [(0, 1202), (1, 3)],
    )
