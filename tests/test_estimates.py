"""Tests that compare approximate aggregates with exact results, and samples with their populations."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from clickmill.operators.sampling import sample_by_key, sample_rows
from clickmill.queries import buyers, clusters, funnels, kpis, quality
from clickmill.queries import sql_parts as sql
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import table

PRICES_SQL = (
    "SELECT price, dt_month FROM user_behavior WHERE isfinite(price) AND price > 0"
)


@pytest.fixture(params=["larger_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing nonzero values in the last two columns to differ by the larger of 5% or 2."""
    expected_by_key = {row[:-2]: row[-2:] for row in expected}
    assert Counter(row[:-2] for row in actual) == Counter(list(expected_by_key))
    for row in actual:
        for estimate, exact in zip(row[-2:], expected_by_key[row[:-2]]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact) and (
                estimate == 0
            ) == (exact == 0), row


def get_values_near_rank(
    sorted_values: list[float], rank: float, tolerance: float
) -> set[float]:
    return {
        value
        for position, value in enumerate(sorted_values, start=1)
        if abs(position - rank) <= tolerance
    }


def test_approx_uniques_are_deduplicated_across_days_in_each_period(spark, data_dir):
    expected_sql = f"""{sql.LOG_CTES}
        SELECT grain, CASE grain WHEN 'day' THEN dt WHEN 'week' THEN date_trunc('week', dt)
                                 WHEN 'month' THEN date_trunc('month', dt) END::DATE,
               count(DISTINCT dt), count(DISTINCT user_id), count(DISTINCT user_session)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM raw WHERE dt IS NOT NULL) GROUP BY 1, 2"""
    assert_rows_approx_equal(
        collect_rows(kpis.approx_uniques_by_period(spark, data_dir)),
        run_sql(data_dir, expected_sql)[1],
    )


def test_approx_funnel_covers_every_brand_and_month(spark, data_dir):
    expected_sql = f"""{sql.LOG_CTES}
        SELECT strftime(dt, '%Y-%m'), brand, event_type, count(*), count(DISTINCT user_session), count(DISTINCT user_id)
        FROM raw WHERE dt IS NOT NULL AND {sql.IS_STAGE} GROUP BY 1, 2, 3"""
    assert_rows_approx_equal(
        collect_rows(funnels.approx_funnel_stats(spark, data_dir)),
        run_sql(data_dir, expected_sql)[1],
    )


def test_profile_counts_are_exact_and_estimates_are_within_tolerance(spark, data_dir):
    actual = collect_rows(quality.eda_profile(spark, data_dir))
    expected_sql = """SELECT 'event_type', event_type, count(*), NULL FROM user_behavior GROUP BY 2
               UNION ALL SELECT 'size', 'rows', count(*), NULL FROM user_behavior"""
    assert_same_rows(
        [row for row in actual if row[2] is not None],
        run_sql(data_dir, expected_sql)[1],
    )

    estimates = {
        (section, item): estimate
        for section, item, count, estimate in actual
        if count is None
    }
    (distinct_counts,) = run_sql(
        data_dir,
        "SELECT count(DISTINCT user_id), count(DISTINCT user_session) FROM user_behavior",
    )[1]
    assert (
        estimates.pop(("size", "users")),
        estimates.pop(("size", "sessions")),
    ) == pytest.approx(distinct_counts, rel=0.05)
    prices = sorted(
        price
        for (price,) in run_sql(
            data_dir, "SELECT price FROM user_behavior WHERE isfinite(price)"
        )[1]
    )
    for label, quantile in {
        "p01": 0.01,
        "p50": 0.5,
        "p99": 0.99,
        "p999": 0.999,
    }.items():
        assert estimates.pop(("price", label)) in get_values_near_rank(
            prices, quantile * len(prices), 0.0005 * len(prices) + 1
        )
    assert not estimates


def test_approx_rfm_scores_use_cut_points_near_quintiles(spark, data_dir):
    actual = collect_rows(buyers.approx_rfm_scores(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in actual],
        run_sql(data_dir, f"{sql.LOG_AND_BUYER_CTES} SELECT * FROM buyers")[1],
    )

    bucket_getters = {
        1: lambda row: 5 - row[4],
        2: lambda row: row[5] - 1,
        3: lambda row: row[6] - 1,
    }
    for measure_index, get_bucket in bucket_getters.items():
        sorted_values = sorted(row[measure_index] for row in actual)
        buckets = set(map(get_bucket, actual)) - {0}
        cut_points = sorted(
            min(row[measure_index] for row in actual if get_bucket(row) == bucket)
            for bucket in buckets
        )
        assert all(
            get_bucket(row) == bisect_right(cut_points, row[measure_index])
            for row in actual
        )
        tolerance = 0.01 * len(actual) + 1
        allowed_cuts = [
            get_values_near_rank(sorted_values, quintile * len(actual) / 5, tolerance)
            & set(cut_points)
            for quintile in range(1, 5)
        ]
        assert any(sorted(set(cuts)) == cut_points for cuts in product(*allowed_cuts))


def test_price_sample_returns_all_rows_when_within_sample_size(spark, data_dir):
    assert_same_rows(
        quality.price_sample(spark, data_dir), run_sql(data_dir, PRICES_SQL)[1]
    )


def test_price_sample_preserves_price_and_month_distributions(spark, data_dir):
    population = run_sql(data_dir, PRICES_SQL)[1]
    sample_size = len(population) // 2
    sample = collect_rows(quality.price_sample(spark, data_dir, sample_size))
    assert len(sample) == sample_size and Counter(sample) <= Counter(population)
    for column_index in (0, 1):
        sample_values, population_values = (
            sorted(row[column_index] for row in rows) for rows in (sample, population)
        )
        cdf_diffs = [
            bisect_left(sample_values, value) / len(sample_values)
            - bisect_left(population_values, value) / len(population_values)
            for value in set(population_values)
        ]
        assert max(map(abs, cdf_diffs)) < 1.4 / sample_size**0.5


def test_cluster_sample_preserves_cluster_proportions(spark, larger_data):
    clustered_sql = f"""{sql.PROFILE_CTES}
        SELECT row_key, recency, frequency, monetary, prediction FROM profiles WHERE prediction >= 0"""
    population = run_sql(larger_data, clustered_sql)[1]
    sample = collect_rows(clusters.cluster_sample(spark, larger_data))
    assert len(sample) == 1000 and Counter(sample) <= Counter(population)
    for cluster_id, cluster_size in Counter(row[4] for row in population).items():
        assert sum(row[4] == cluster_id for row in sample) / 1000 == pytest.approx(
            cluster_size / len(population), abs=0.04
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sample_rows(df, 50, seed),
        lambda df, seed: sample_by_key(df, "n", 50, seed),
    ],
)
def test_sample_depends_on_seed_but_not_row_order(spark, draw):
    rows = [(n,) for n in range(500)]
    baseline = sorted(collect_rows(draw(table(spark, rows, "n int"), 1)))
    assert baseline == sorted(
        collect_rows(draw(table(spark, rows[::-1], "n int").repartition(7), 1))
    )
    assert baseline != sorted(collect_rows(draw(table(spark, rows, "n int"), 2)))
