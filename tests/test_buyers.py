"""Tests for RFM scoring and segmentation on hand-built buyer rows."""

from __future__ import annotations

from clickmill import schema
from clickmill.operators import rfm
from clickmill.plans.buyers import score
from tests.comparing import assert_same_rows
from tests.made_up import table

RFM_SCORES_SCHEMA = (
    "r_score int, f_score int, m_score int, frequency int, expected string"
)


def test_duplicate_cut_points_are_merged_leaving_scores_unused(spark):
    buyers_df = table(
        spark, [(n, n, 1 if n < 80 else n, 5.0) for n in range(100)], schema.BUYERS
    )
    assert rfm.exact_cut_points(buyers_df) == {
        "recency": [19, 39, 59, 79],
        "frequency": [1],
        "monetary": [5],
    }
    assert_same_rows(
        score(buyers_df).groupBy(*rfm.SCORES).count(),
        [(5, 2, 2, 19), (4, 2, 2, 20), (3, 2, 2, 20), (2, 2, 2, 20), (1, 2, 2, 21)],
    )


def test_assigns_four_segments(spark):
    cases = [
        (4, 4, 4, 1, "Core Users"),
        (3, 5, 5, 1, "At-Risk Users"),
        (4, 5, 2, 1, "New Users"),
        (4, 1, 3, 1, "General Users"),
        (3, 1, 1, 1, "General Users"),
    ]
    segmented_df = rfm.with_four_segments(table(spark, cases, RFM_SCORES_SCHEMA))
    assert_same_rows(segmented_df.drop("expected"), cases)


def test_assigns_eight_segments_around_value_threshold(spark):
    cases = [
        (4, 3, 4, 2, "Champions"),
        (5, 3, 3, 2, "Potential Loyalist"),
        (4, 2, 3, 2, "Promising"),
        (3, 3, 3, 1, "Loyal"),
        (3, 2, 3, 1, "New Customers"),
        (3, 2, 3, None, "New Customers"),
        (3, 2, 3, 2, "Need Attention"),
        (2, 3, 3, 2, "At Risk"),
        (1, 2, 3, 1, "Hibernating"),
    ]
    scored_df = table(spark, cases, RFM_SCORES_SCHEMA)
    assert rfm.value_threshold(scored_df) == 6
    assert_same_rows(rfm.with_eight_segments(scored_df, 6).drop("expected"), cases)
