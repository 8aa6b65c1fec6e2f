"""Tests for cohort retention and its row key encoding, using hand-written rows."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from clickmill import schema
from clickmill.operators import metric_keys
from clickmill.operators.cleaning import with_date
from clickmill.operators.retention import cohort_retention
from tests.comparing import assert_same_rows
from tests.made_up import make_event, table

START_DATE = date(2019, 10, 1)


def days(start: int, stop: int) -> list[str]:
    return [str(START_DATE + timedelta(days=offset)) for offset in range(start, stop)]


def test_retention_counts_users_once_per_day_and_respects_max_period(spark):
    rows = [
        make_event(),
        make_event(product_id=2),
        make_event(day="2019-10-15"),
        make_event(day="2019-10-16"),
        make_event(user_id=2),
    ]
    events_df = with_date(table(spark, rows))
    expected_through_day_14 = [(START_DATE, 0, 2, 2, 1.0), (START_DATE, 14, 1, 2, 0.5)]
    assert_same_rows(
        cohort_retention(events_df, max_period=14), expected_through_day_14
    )
    assert_same_rows(
        cohort_retention(events_df),
        [*expected_through_day_14, (START_DATE, 15, 1, 2, 0.5)],
    )


def test_retention_keys_sort_by_period_and_rates_round_half_up(spark):
    rows = [
        (START_DATE, 2, 1, 32, 1 / 32),
        (START_DATE, 10, 3, 20_000, 3 / 20_000),
        (START_DATE, 0, 5, 5, 1.0),
    ]
    encoded_df = metric_keys.encode_retention(table(spark, rows, schema.RETENTION))
    assert [
        (row.row_key, row.retention_rate)
        for row in encoded_df.orderBy("row_key").collect()
    ] == [
        ("2019-10-01#000", "1.0000"),
        ("2019-10-01#002", "0.0313"),
        ("2019-10-01#010", "0.0002"),
    ]
    assert_same_rows(
        metric_keys.decode_retention(encoded_df).drop("retention_rate"),
        [row[:4] for row in rows],
    )
