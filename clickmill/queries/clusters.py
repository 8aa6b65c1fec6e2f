"""Queries for buyer clustering: fitting, refitting, scoring and profiling the stored clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators import cluster_reports, clustering
from clickmill.operators.cleaning import clean, with_date
from clickmill.operators.profiles import typed_profiles
from clickmill.operators.rfm import MEASURES, buyer_purchases
from clickmill.operators.sampling import sample_by_key
from clickmill.plans import buyers
from clickmill.plans.serving import export_audiences
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import compute_log_rfm, new_metric_folder
from clickmill.schema import EVENT_COLUMNS
from clickmill.session import run_folder
from clickmill.sources.inputs import read_input, read_log


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's log-transformed RFM features, before and after scaling to unit standard deviation."""
    buyer_rfm = compute_log_rfm(spark, data_dir)
    features = clustering.Scaling.fit(buyer_rfm).with_features(buyer_rfm)
    return features.select("user_id", *clustering.LOGS, *clustering.FEATURES)


_SCALED = ", ".join(
    f"CASE WHEN min({x}_log) OVER () < max({x}_log) OVER () THEN {x}_log / stddev_samp({x}_log) OVER () ELSE 0 END"
    f" AS {x}_scaled"
    for x in "rfm"
)
CLUSTER_FEATURES_SQL = f"""{sql.LOG_AND_BUYER_CTES}
SELECT *, {_SCALED}
FROM (SELECT user_id, ln(1 + greatest(recency, 0)) AS r_log, ln(1 + greatest(frequency, 0)) AS f_log,
             ln(1 + greatest(monetary, 0)) AS m_log FROM buyers)
"""


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of four k-means clusters and return the stored table."""
    return buyers.refresh_clusters(
        compute_log_rfm(spark, data_dir), new_metric_folder(spark)
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost and silhouette score for two to six clusters, to help choose k."""
    return buyers.sweep_cluster_counts(
        compute_log_rfm(spark, data_dir), run_folder(spark, "sweep")
    )


def cluster_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the buyer clusters, warm-starting from the stored ones to keep cluster IDs stable."""
    store = new_metric_folder(spark)
    buyer_rfm = compute_log_rfm(spark, data_dir)
    model = buyers.fit_model(
        buyer_rfm,
        f"{store.folder}/model.json",
        read_input(spark, data_dir, "profile_store"),
    )
    return buyers.refresh_clusters(buyer_rfm, store, model)


def cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the log, then reload it and score the buyers in the combined log and feed."""
    store = new_metric_folder(spark)
    training_rfm = compute_log_rfm(spark, data_dir)
    model_path = f"{store.folder}/model.json"
    buyers.fit_model(training_rfm, model_path)

    feed = read_input(spark, data_dir, "behavior_feed")
    events = (
        read_log(spark, data_dir)
        .select(*EVENT_COLUMNS)
        .union(feed.select(*EVENT_COLUMNS))
    )
    updated_rfm = buyers.compute_current_rfm(
        clean(buyer_purchases(events)), dated_by=with_date(events)
    )
    predictions = buyers.refresh_clusters(
        updated_rfm, store, buyers.load_model(spark, model_path)
    )
    return (
        predictions.join(
            training_rfm.select("user_id", F.lit(False).alias("is_new")),
            "user_id",
            "left",
        )
        .fillna({"is_new": True})
        .select("user_id", *MEASURES, "is_new", "prediction")
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's size, share and mean RFM metrics; cluster -1 holds unassigned profiles."""
    return cluster_reports.cluster_profiles(_stored_profiles(spark, data_dir))


_MEANS = "avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary"
CLUSTER_PROFILES_SQL = f"""{sql.PROFILE_CTES}
SELECT prediction, count(*) AS profile_count, count(*) / sum(count(*)) OVER () AS profile_share, {_MEANS}
FROM profiles GROUP BY prediction
"""


def best_cluster_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored clusters on five radar chart axes and flag the most valuable one."""
    return cluster_reports.radar(_stored_profiles(spark, data_dir))


_R, _F, _M = (
    f"coalesce(({mean} - min({mean}) OVER ()) / nullif(max({mean}) OVER () - min({mean}) OVER (), 0) * 100, 50)"
    for mean in ("avg_recency", "avg_frequency", "avg_monetary")
)
BEST_CLUSTER_RADAR_SQL = f"""{sql.PROFILE_CTES},
     means AS (SELECT prediction, {_MEANS} FROM profiles WHERE prediction >= 0 GROUP BY prediction),
     axes AS (SELECT prediction, 100 - {_R} AS r, {_F} AS f, {_M} AS m, 0.30 * r + 0.35 * f + 0.35 * m AS score
              FROM means)
SELECT prediction, score, row_number() OVER (ORDER BY score DESC, prediction) = 1 AS is_best, round(r, 1) AS activity,
       round(f, 1) AS purchase_rate, round(m, 1) AS spending, round((r + f) / 2, 1) AS loyalty,
       round((f + m) / 2, 1) AS potential
FROM axes
"""


def cluster_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marketing audiences and return each clustered profile with its cluster's business label."""
    return export_audiences(
        read_input(spark, data_dir, "profile_store"), run_folder(spark, "audiences")
    )


CLUSTER_AUDIENCES_SQL = f"""{sql.PROFILE_CTES}, members AS (FROM profiles WHERE user_id IS NOT NULL AND prediction >= 0),
     means AS (SELECT prediction, {_MEANS} FROM members GROUP BY prediction),
     best AS (SELECT prediction FROM means ORDER BY avg_monetary DESC, prediction LIMIT 1),
     newest AS (SELECT prediction FROM means WHERE prediction NOT IN (FROM best) ORDER BY avg_recency, 1 LIMIT 1),
     drifting AS (SELECT prediction FROM means WHERE prediction NOT IN (FROM best UNION FROM newest)
                  ORDER BY avg_monetary DESC, prediction LIMIT 1)
SELECT row_key, user_id, coalesce(segment, '') AS rfm_segment, prediction,
       CASE WHEN prediction IN (FROM best) THEN 'SVIP' WHEN prediction IN (FROM newest) THEN 'New Active'
            WHEN prediction IN (FROM drifting) THEN 'Potential Lost' ELSE 'Lost Cheap' END AS cluster_label
FROM members
"""


def cluster_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return a deterministic uniform sample of the clustered profiles for a scatter plot."""
    clustered_profiles = _stored_profiles(spark, data_dir).filter(
        F.col("prediction") >= 0
    )
    return sample_by_key(
        clustered_profiles.select("row_key", *MEASURES, "prediction"), "row_key", size
    )


def _stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_profiles(read_input(spark, data_dir, "profile_store"))
