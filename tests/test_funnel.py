"""Tests for funnels on hand-built rows, including a brute-force check of the ordered path."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest

from clickmill.operators import dashboard, funnel, metric_keys
from clickmill.operators.cleaning import with_date
from clickmill.schema import STAGES
from tests.comparing import assert_same_rows
from tests.made_up import make_event, generate_random_events, table


def test_funnel_ignores_stage_order_and_counts_sessions_on_each_active_day(spark):
    rows = [
        make_event(),
        make_event(day="2019-10-02", brand="other"),
        make_event(event_type="purchase", user_session=None, user_id=2),
    ]
    first_day = date(2019, 10, 1)
    second_day = date(2019, 10, 2)
    assert_same_rows(
        funnel.build_funnel_table(with_date(table(spark, rows)), ["acme", "no events"]),
        [
            ("view", 1, 1, "global", None, None),
            ("view", 1, 1, "daily", first_day, None),
            ("view", 1, 1, "daily", second_day, None),
            ("view", 1, 1, "brand", None, "acme"),
            ("purchase", 0, 1, "global", None, None),
            ("purchase", 0, 1, "daily", first_day, None),
            ("purchase", 0, 1, "brand", None, "acme"),
        ],
    )


@pytest.mark.parametrize("count", [63, 64, 100, 130])
def test_funnel_distinct_counts_are_correct_for_any_number_of_brands(spark, count):
    brands = [f"brand{n}" for n in range(count + 1)]
    rows = [
        make_event(brand=brand, user_session=f"s{n}")
        for index, brand in enumerate(brands)
        for n in range(index + 1)
    ]
    events_df = with_date(table(spark, rows))

    session_counts_df = funnel.build_funnel_table(events_df, brands[:count]).select(
        "brand", "session_count"
    )
    assert_same_rows(
        session_counts_df,
        [*zip(brands, range(1, count + 1)), (None, count + 1), (None, count + 1)],
    )


def test_ordered_path_matches_brute_force_for_all_short_sequences(spark):
    sequences = [
        sequence
        for length in range(1, 6)
        for sequence in product(STAGES, repeat=length)
    ]
    rows = [
        make_event(
            event_time=f"2019-10-01 10:00:0{index // events_per_second} UTC",
            event_type=stage,
            user_session=f"{events_per_second}-{n}",
            user_id=n // 3,
        )
        for events_per_second in (1, 2)
        for n, sequence in enumerate(sequences)
        for index, stage in enumerate(sequence)
    ]

    def count_conversions(key_column: str, stages: tuple[str, ...]) -> int:
        times_by_key = {}
        for row in rows:
            times_by_key.setdefault(row[key_column], {stage: [] for stage in STAGES})[
                row["event_type"]
            ].append(row["event_time"])
        return sum(
            any(
                list(path) == sorted(path)
                for path in product(*[stage_times[stage] for stage in stages])
            )
            for stage_times in times_by_key.values()
        )

    assert_same_rows(
        funnel.ordered_path(with_date(table(spark, rows))).select(
            "basis", "stage", "reached"
        ),
        [
            (basis, stage, count_conversions(key_column, STAGES[: index + 1]))
            for basis, key_column in (("session", "user_session"), ("user", "user_id"))
            for index, stage in enumerate(STAGES)
        ],
    )


def test_funnel_key_encoding_round_trips(spark):
    events_df = with_date(table(spark, generate_random_events(0, 400)))
    funnel_df = funnel.build_funnel_table(
        events_df.filter(events_df.event_type.isin(*STAGES)), ["a#b", "", "žluť"]
    )
    assert_same_rows(
        metric_keys.decode_funnel(metric_keys.encode_funnel(funnel_df)), funnel_df
    )


def test_compare_brands_computes_shares_within_selected_brands(spark):
    session_counts = {"a": 3, "b": 1, "c": 9}
    rows = [
        make_event(brand=brand, user_session=f"s{n}")
        for brand, count in session_counts.items()
        for n in range(count)
    ]
    sessions_df = funnel.brand_sessions(table(spark, rows), ["a", "b", "c"])
    assert_same_rows(
        dashboard.compare_brands(sessions_df, ["a", "b"]),
        [("a", "view", 3, 0.75), ("b", "view", 1, 0.25)],
    )
