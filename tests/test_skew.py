"""Tests that operators return the same rows when they switch strategy for large or skewed data."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickmill.operators.bots import session_sizes
from clickmill.operators.skew import exclude_keys, salted_count, split_by_possible_match
from clickmill.operators.top_brands import top_brands, top_brands_deduplicated
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import make_event, table


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 150, 10**6], ids=["none_fit", "some_fit", "all_fit"]
)
def test_exclude_keys_result_is_independent_of_broadcast_limit(spark, broadcast_bytes):
    event_counts = {
        "hot": 60,
        "warm": 9,
        "": 5,
        "over": 4,
        "at": 3,
        "small": 1,
        None: 30,
    }
    events_df = table(
        spark,
        [
            make_event(user_session=session_id)
            for session_id, count in event_counts.items()
            for _ in range(count)
        ],
    )

    filtered_df = exclude_keys(
        events_df,
        session_sizes(events_df).filter("event_count > 3"),
        "user_session",
        broadcast_bytes,
    )
    assert filtered_df.columns == events_df.columns
    assert Counter(row.user_session for row in filtered_df.collect()) == {
        "at": 3,
        "small": 1,
        None: 30,
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["one_word", "many_words"])
def test_split_by_possible_match_preserves_rows_and_finds_all_matches(
    spark, broadcast_bytes
):
    existing_rows = [(1, "a"), (2, None), (3, "c"), (None, None)]
    incoming_df = table(
        spark, [(2, None), (None, None), (9, "z")], "n int, text string"
    )

    existing_df = table(spark, existing_rows, "n int, text string")
    candidates_df, unmatched_df = split_by_possible_match(
        existing_df, incoming_df, ["n", "text"], broadcast_bytes
    )
    assert_same_rows(candidates_df.union(unmatched_df), existing_rows)
    assert set(collect_rows(candidates_df)) == {(2, None), (None, None)}


@pytest.mark.parametrize(
    ("words", "most_in_vain"), [(2000, 40), (200, 1600), (1, 18_000)]
)
def test_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, words, most_in_vain
):
    candidates_df, unmatched_df = split_by_possible_match(
        spark.range(20_000), spark.range(2000), ["id"], broadcast_bytes=64 * words
    )
    candidate_ids, unmatched_ids = (
        {row_id for (row_id,) in collect_rows(df)}
        for df in (candidates_df, unmatched_df)
    )
    assert candidate_ids >= set(range(2000)) and candidate_ids ^ unmatched_ids == set(
        range(20_000)
    )
    assert len(candidate_ids) - 2000 <= most_in_vain


@pytest.mark.parametrize("salts", [1, 10])
def test_salting_preserves_keys_and_counts(spark, salts):
    brands = [None] * 40 + ["a_b"] * 25 + ["a", "", "A", "a "]
    events_df = table(
        spark, [make_event(brand=brand, product_id=n) for n, brand in enumerate(brands)]
    )
    assert_same_rows(
        salted_count(events_df, "brand", F.col("product_id"), salts),
        Counter(brands).items(),
    )


def build_brand_events(
    brand: str,
    num_distinct: int,
    num_copies: int = 1,
    varying_column: str = "product_id",
) -> list[dict]:
    return [
        make_event(brand=brand, **{varying_column: n}) for n in range(num_distinct)
    ] * num_copies


TOP_BRAND_CASES = {
    "clear_lead": (
        [
            *build_brand_events("a", 9),
            *build_brand_events("b", 8),
            *build_brand_events("c", 2),
            *build_brand_events("d", 1),
        ],
        {"a", "b"},
    ),
    "few_brands": (
        [*build_brand_events("a", 1, 5), *build_brand_events(None, 9)],
        {"a"},
    ),
    "tie_at_the_edge": (
        [
            *build_brand_events("a", 9),
            *build_brand_events("z", 4, 2),
            *build_brand_events("m", 4),
            *build_brand_events("d", 1),
        ],
        {"a", "m"},
    ),
    "differing_in_price_only": (
        [
            *build_brand_events("a", 9, 1, "price"),
            *build_brand_events("b", 5),
            *build_brand_events("c", 4),
        ],
        {"a", "b"},
    ),
    "leaders_are_all_copies": (
        [
            *[row for brand in "abcde" for row in build_brand_events(brand, 1, 50)],
            *build_brand_events("y", 3),
            *build_brand_events("z", 2),
        ],
        {"y", "z"},
    ),
}


@pytest.mark.parametrize(
    ("events", "expected"), TOP_BRAND_CASES.values(), ids=TOP_BRAND_CASES
)
def test_top_brands_count_duplicates_once(spark, events, expected):
    actual = top_brands_deduplicated(table(spark, events), limit=2)
    assert sorted(actual) == sorted(expected)


def test_tied_brands_rank_in_code_point_order(spark):
    events_df = table(
        spark, [make_event(brand=brand) for brand in ("😀", "ｚ", "a", "Z", "")]
    )
    assert top_brands(events_df, limit=4) == ["", "Z", "a", "ｚ"]
