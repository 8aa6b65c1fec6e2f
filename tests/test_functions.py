"""Tests that compare column expressions with plain Python reference implementations."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from clickmill.functions import cells, money, times
from clickmill.operators.cleaning import with_date
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import INFINITY, NAN, table


def parse_timestamp_strict(text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d) UTC", text, re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def test_event_time_parsing_accepts_only_exact_format(spark):
    # Synthetic inputs: a valid timestamp mutated at every position or adjacent pair of positions, and at random.
    valid_text = "2020-02-29 23:59:59 UTC"
    mutation_chars = "0169 -+:.TZ\t\n٣"
    rng = random.Random(0)
    texts = {
        valid_text,
        "0000-01-01 00:00:00 UTC",
        "0001-01-01 00:00:00 UTC",
        "1969-12-31 23:59:59 UTC",
        "",
    }
    for index, (first_char, second_char) in product(
        range(len(valid_text) + 1), product(["", *mutation_chars], repeat=2)
    ):
        texts |= {
            valid_text[:index]
            + first_char
            + second_char
            + valid_text[index + num_removed :]
            for num_removed in (0, 1, 2)
        }
    texts |= {
        "".join(
            rng.choice(mutation_chars) if rng.random() < 0.12 else char
            for char in valid_text
        )
        for _ in range(20_000)
    }

    parsed_df = with_date(
        table(spark, [(text,) for text in texts], "event_time string")
    )
    expected_timestamps = {text: parse_timestamp_strict(text) for text in texts}
    epoch = datetime(1970, 1, 1)
    assert_same_rows(
        parsed_df.select(
            "event_time",
            F.unix_seconds("event_timestamp"),
            "dt",
            times.hour_of_day("event_timestamp"),
        ),
        [
            (
                (text, (ts - epoch) // timedelta(seconds=1), ts.date(), ts.hour)
                if ts
                else (text, None, None, None)
            )
            for text, ts in expected_timestamps.items()
        ],
    )


def test_iso_week_uses_week_based_year(spark):
    days = [date(2015, 12, 20) + timedelta(days=offset) for offset in range(2000)]
    dates_df = table(spark, [(day,) for day in days], "dt date")
    labels_df = dates_df.select("dt", times.iso_week("dt"), times.year_month("dt"))
    assert_same_rows(
        labels_df,
        [(day, day.strftime("%G-W%V"), day.strftime("%Y-%m")) for day in days],
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [
        rng.choice([1, 10, 10**6, 10**10]) * rng.randrange(-50, 1000) + 7
        for _ in range(3000)
    ]
    amounts = [*(value / 100 for value in cents), None, NAN, INFINITY]
    prices_df = table(spark, [(amount,) for amount in amounts], "price double")
    for num_partitions in (1, 7):
        total = (
            prices_df.repartition(num_partitions)
            .agg(money.from_cents(F.sum(money.to_cents(F.col("price")))))
            .first()[0]
        )
        assert total == float(Decimal(sum(cents)) / 100)


def test_format_money_uses_two_decimals_and_no_exponent(spark):
    amounts_df = table(
        spark,
        [(0.0,), (-0.0,), (-0.001,), (12345678.9,), (-3.5,), (None,)],
        "amount double",
    )
    formatted = [
        text
        for (text,) in collect_rows(
            amounts_df.select(money.format_money(F.col("amount")))
        )
    ]
    assert formatted == ["0.00", "0.00", "0.00", "12345678.90", "-3.50", None]


def test_profile_key_round_trips_to_user_id(spark):
    user_ids = [0, 7, 4_000_000_007, 2**63 - 1]
    key_col = cells.profile_key(F.col("user_id"))
    keys_df = table(
        spark, [(user_id,) for user_id in user_ids], "user_id bigint"
    ).select(key_col, cells.user_id_from_key(key_col))
    assert_same_rows(
        keys_df, [(made_up.profile_key(user_id), user_id) for user_id in user_ids]
    )
