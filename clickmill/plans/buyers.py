"""Jobs that refresh the buyer tables: RFM measures, scores, segments and clusters."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import clustering, profiles, rfm
from clickmill.operators.cluster_reports import cluster_means
from clickmill.operators.clustering import ClusterModel, Scaling
from clickmill.session import materialize, run_concurrently
from clickmill.sources import parquet, reports
from clickmill.sources.warehouse import MetricStore

log = logging.getLogger(__name__)


def compute_current_rfm(
    detail: DataFrame, *, dated_by: DataFrame | None = None
) -> DataFrame:
    """Compute RFM measures as of the latest date in ``dated_by``, which defaults to ``detail``.

    Buyers with a null measure are dropped. Scoring and clustering scan the buyers several times, so the
    totals are materialized to aggregate the events only once.
    """
    totals, as_of = run_concurrently(
        detail.sparkSession,
        [
            lambda: materialize(rfm.buyer_totals(detail).dropna()),
            lambda: rfm.latest_date(detail if dated_by is None else dated_by),
        ],
    )
    log.info("Recency is counted back from %s", as_of)
    return rfm.buyer_measures(totals, as_of)


def refresh_buyer_rfm(detail: DataFrame, store: MetricStore, as_of: date) -> DataFrame:
    """Overwrite the RFM table with every buyer's recency relative to ``as_of``, purchase count and spend."""
    buyers = store.replace(
        "user_rfm",
        rfm.buyer_measures(rfm.buyer_totals(detail, count_sessionless=True), as_of),
    )
    log.info("The buyer table has %d buyers as of %s", buyers.count(), as_of)
    return buyers


def refresh_warehouse_buyers(
    detail: DataFrame, store: MetricStore, as_of: date, *, with_segments: bool
) -> None:
    """Refresh the RFM table, and the eight segments if requested or if an existing segment table would go stale."""
    refresh_buyer_rfm(detail, store, as_of)
    if with_segments or store.has("user_segments"):
        refresh_eight_segments(compute_current_rfm(detail), store)


def score(buyers: DataFrame, *, exact: bool = True) -> DataFrame:
    """Add the RFM quintile scores, using exact cut points or a single-pass approximation."""
    cut_points = (
        rfm.exact_cut_points(buyers) if exact else rfm.approximate_cut_points(buyers)
    )
    log.info("Cut points: %s", cut_points)
    return rfm.with_scores(buyers, cut_points)


def eight_segments(buyers: DataFrame) -> DataFrame:
    """Score the buyers and assign the eight segments."""
    scored_df = score(buyers)
    threshold = rfm.value_threshold(scored_df)
    log.info("A buyer is valuable from a frequency and money score of %s", threshold)
    return rfm.with_eight_segments(scored_df, threshold)


def refresh_four_segments(buyers: DataFrame, store: MetricStore) -> DataFrame:
    """Overwrite the scored buyer table using the four-segment scheme."""
    return log_segment_sizes(
        store.replace("user_segments", rfm.with_four_segments(score(buyers)))
    )


def refresh_eight_segments(buyers: DataFrame, store: MetricStore) -> DataFrame:
    """Overwrite the scored buyer table using the eight-segment scheme."""
    return log_segment_sizes(store.replace("user_segments", eight_segments(buyers)))


def log_segment_sizes(segmented_df: DataFrame) -> DataFrame:
    """Log the size of each segment and return the input unchanged."""
    log.info(
        "Segment sizes: %s", dict(segmented_df.groupBy("rfm_segment").count().collect())
    )
    return segmented_df


def refresh_clusters(
    buyers: DataFrame, store: MetricStore, model: ClusterModel | None = None
) -> DataFrame:
    """Overwrite the cluster table with assignments from ``model``, fitting one on ``buyers`` if none is given."""
    clustered_df = store.replace(
        "user_clusters", (model or clustering.fit(buyers)).assign(buyers)
    )
    for cluster in cluster_means(clustered_df).collect():
        log.info(
            "Cluster %s: %d buyers; mean recency %.1f, frequency %.2f, money %.2f",
            *cluster,
        )
    return clustered_df


def sweep_cluster_counts(
    buyers: DataFrame, path: str, cluster_counts: range = range(2, 7)
) -> DataFrame:
    """Write the cost and silhouette score for each cluster count, for use in an elbow plot."""
    return parquet.store(clustering.sweep(buyers, cluster_counts), path)


def fit_model(
    buyers: DataFrame, path: str, profile_store: DataFrame | None = None
) -> ClusterModel:
    """Fit the cluster model, and save its scaling parameters and centroids as one JSON file.

    If ``profile_store`` is given, warm-start from its clusters so that cluster IDs remain stable.
    """
    if profile_store is None:
        model = clustering.fit(buyers)
    else:
        model = clustering.refit(
            buyers, profiles.stored_clusters(profile_store, clustering.CLUSTERS)
        )
    reports.write_json(buyers.sparkSession, path, asdict(model))
    return model


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load a model saved by :func:`fit_model` with no loss of precision."""
    model_data = reports.read_json(spark, path)
    if model_data is None:
        raise FileNotFoundError(f"The cluster model {path} does not exist.")
    centroids = {
        int(cluster_id): centroid
        for cluster_id, centroid in model_data["centres"].items()
    }
    return ClusterModel(Scaling(**model_data["scaling"]), centroids)
