"""Tests that check clustering results against a brute-force k-means reference and validate silhouette scores."""

from __future__ import annotations

import numpy as np
import pytest

from clickmill import schema
from clickmill.plans.buyers import fit_model, load_model
from clickmill.queries import clusters
from clickmill.queries import sql_parts as sql
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import table

BUYERS_SQL = f"{sql.LOG_AND_BUYER_CTES} SELECT * FROM buyers ORDER BY user_id"


@pytest.fixture(params=["larger_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def log_transform_features(buyers: list[tuple]) -> np.ndarray:
    return np.log1p(
        np.maximum(np.array([buyer[1:4] for buyer in buyers], dtype=float), 0)
    )


def features(
    buyers: list[tuple], training_buyers: list[tuple] | None = None
) -> np.ndarray:
    return log_transform_features(buyers) / log_transform_features(
        training_buyers or buyers
    ).std(axis=0, ddof=1)


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def run_kmeans(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations):
        labels = compute_squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == label].mean(axis=0) if label in labels else centroid
                for label, centroid in enumerate(centroids)
            ]
        )
    return compute_squared_distances(points, centroids).argmin(axis=1)


def compute_inertia(points: np.ndarray, labels: np.ndarray | None = None) -> float:
    if labels is None:
        return float(((points - points.mean(axis=0)) ** 2).sum())
    return sum(compute_inertia(points[labels == label]) for label in set(labels))


def compute_best_inertia(points: np.ndarray, k: int) -> float:
    initializations = (
        np.random.default_rng(seed).choice(np.unique(points, axis=0), k, replace=False)
        for seed in range(10)
    )
    return min(
        compute_inertia(points, run_kmeans(points, centroids, 60))
        for centroids in initializations
    )


def test_four_cluster_inertia_is_close_to_best_of_ten_fits(spark, data_dir):
    actual = sorted(collect_rows(clusters.user_clusters(spark, data_dir)))
    assert_same_rows([row[:4] for row in actual], run_sql(data_dir, BUYERS_SQL)[1])

    points = features(actual)
    labels = np.array([row[4] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        compute_squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert compute_inertia(points, labels) <= 1.5 * compute_best_inertia(points, 4)


def test_sweep_scores_every_cluster_count(spark, data_dir):
    points = features(run_sql(data_dir, BUYERS_SQL)[1])
    scores = clusters.cluster_count_sweep(spark, data_dir).collect()
    assert sorted(score.k for score in scores) == [2, 3, 4, 5, 6]
    for score in scores:
        assert (score.buyer_count, score.total_ss) == (
            len(points),
            pytest.approx(compute_inertia(points)),
        )
        assert score.within_ss < min(
            score.total_ss, 1.5 * compute_best_inertia(points, score.k)
        )
        assert 0 < score.silhouette <= 1


def test_refit_runs_twenty_iterations_from_stored_cluster_centroids(spark, data_dir):
    profiles_sql = """
        SELECT * FROM (
            SELECT model.cluster_id AS id, try_cast(rfm.recency AS DOUBLE) AS r, try_cast(rfm.frequency AS DOUBLE) AS f,
                   try_cast(rfm.monetary AS DOUBLE) AS m FROM profile_store)
        WHERE isfinite(r) AND isfinite(f) AND isfinite(m)"""
    buyers = run_sql(data_dir, BUYERS_SQL)[1]
    profiles = run_sql(data_dir, profiles_sql)[1]
    initial_centroids = np.array(
        [
            features([row for row in profiles if row[0] == cluster_id], buyers).mean(
                axis=0
            )
            for cluster_id in "0123"
        ]
    )

    labels = run_kmeans(features(buyers), initial_centroids, 20)
    expected = [(*buyer, int(label)) for buyer, label in zip(buyers, labels)]
    assert_same_rows(clusters.cluster_refit(spark, data_dir), expected)


def test_new_and_updated_buyers_are_scored_with_saved_scaler(spark, data_dir):
    union_sql = f"(SELECT {sql.EVENT_COLUMN_LIST} FROM user_behavior UNION SELECT {sql.EVENT_COLUMN_LIST} FROM behavior_feed)"
    updated_buyers = run_sql(
        data_dir,
        f"WITH events AS {sql.with_event_date(union_sql)}, {sql.BUYER_CTES} SELECT * FROM buyers",
    )[1]
    training_buyers = run_sql(data_dir, BUYERS_SQL)[1]
    training_user_ids = {buyer[0] for buyer in training_buyers}

    actual = collect_rows(clusters.cluster_scoring(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in actual],
        [(*buyer, buyer[0] not in training_user_ids) for buyer in updated_buyers],
    )
    points = features(actual, training_buyers)
    assert compute_inertia(
        points, np.array([row[5] for row in actual])
    ) < 0.6 * compute_inertia(points)
