"""Buyer profiles as key-value rows: a hashed ``row_key`` and string cells in the ``rfm`` and ``model`` column families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.cells import (
    parse_integer_cell,
    user_id_from_key,
    parse_number_cell,
    profile_key,
)
from clickmill.functions.events import is_event_type
from clickmill.functions.money import amount_or_zero, format_money
from clickmill.operators.cleaning import deduplicate_events, with_date
from clickmill.operators.rfm import MEASURES, SCORES, buyer_purchases, buyer_totals
from clickmill.operators.skew import rank_top_n
from clickmill.schema import CART, VIEW

# Sentinel cluster id for unclustered profiles, maximum number of search results, and upsert change types.
NO_CLUSTER = -1
SEARCH_LIMIT = 1000
UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"


def to_profiles(buyers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one profile per segmented buyer. A buyer without a cluster gets :data:`NO_CLUSTER`."""
    cluster_id = (
        F.coalesce("prediction", F.lit(NO_CLUSTER)).cast("string").alias("cluster_id")
    )
    clustered = buyers.join(clusters.select("user_id", "prediction"), "user_id", "left")
    return _with_rfm_cells(clustered).select(
        "row_key", "rfm", F.struct(cluster_id).alias("model")
    )


def to_rfm_rows(buyers: DataFrame) -> DataFrame:
    """Return the ``row_key`` and ``rfm`` cells for each segmented buyer."""
    return _with_rfm_cells(buyers).select("row_key", "rfm")


def with_stored_clusters(updates: DataFrame, store: DataFrame) -> DataFrame:
    """Build full profiles from new scores, preserving stored clusters. ``change_kind`` marks inserts and updates."""
    existing = store.select(
        "row_key", "model.cluster_id", F.lit(UPDATED).alias("change_kind")
    )
    model = F.struct(
        F.coalesce("cluster_id", F.lit(str(NO_CLUSTER))).alias("cluster_id")
    ).alias("model")
    change_kind = F.coalesce("change_kind", F.lit(INSERTED)).alias("change_kind")
    return updates.join(existing, "row_key", "left").select(
        "row_key", "rfm", model, change_kind
    )


def distinct_profile_keys(users: DataFrame) -> DataFrame:
    """Return each distinct non-null ``user_id`` with its ``row_key``."""
    return (
        users.select("user_id")
        .dropna()
        .distinct()
        .withColumn("row_key", profile_key(F.col("user_id")))
    )


def with_profiles(keys: DataFrame, store: DataFrame) -> DataFrame:
    """Look up profiles by exact ``row_key``, adding ``has_profile`` and the typed columns (null if unmatched)."""
    profiles = typed_profiles(store).drop("user_id")
    joined = keys.join(
        profiles.select(F.lit(True).alias("has_profile"), "*"), "row_key", "left"
    )
    return joined.fillna({"has_profile": False}).select(
        *keys.columns, "has_profile", *profiles.columns[1:]
    )


def flatten_cells(store: DataFrame) -> DataFrame:
    """Flatten the column families into one string column per cell."""
    return store.select(
        *[f"{name}.*" if name in ("rfm", "model") else name for name in store.columns]
    )


def typed_profiles(store: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse cells into typed columns and append ``extra_cols``. Invalid RFM numbers become 0; malformed keys give null ids."""
    return store.select(
        "row_key",
        user_id_from_key(F.col("row_key")).alias("user_id"),
        *[
            parse_integer_cell(F.col(f"rfm.{name}")).alias(name)
            for name in ("recency", "frequency")
        ],
        F.zeroifnull(parse_number_cell(F.col("rfm.monetary"))).alias("monetary"),
        *[parse_integer_cell(F.col(f"rfm.{name}")).alias(name) for name in SCORES],
        F.coalesce("rfm.segment", F.lit("")).alias("rfm_segment"),
        parse_integer_cell(F.col("model.cluster_id"), NO_CLUSTER).alias("prediction"),
        *extra_cols,
    )


def stored_clusters(store: DataFrame, num_clusters: int) -> DataFrame:
    """Return the RFM measures and ``prediction`` of complete profiles in the first ``num_clusters`` clusters."""
    cluster_id = F.col("model.cluster_id")
    measures = [
        parse_number_cell(F.col(f"rfm.{name}")).alias(name) for name in MEASURES
    ]
    clustered = store.filter(
        cluster_id.isin([str(index) for index in range(num_clusters)])
    )
    return clustered.select(
        *measures, cluster_id.try_cast("int").alias("prediction")
    ).dropna()


def search(
    profiles: DataFrame,
    id_substring: str = "",
    segments: Sequence[str] = (),
    limit: int = SEARCH_LIMIT,
) -> DataFrame:
    """Return the top spenders among typed profiles, filtered by user id substring and segment.

    An empty ``id_substring`` or ``segments`` disables that filter.
    """
    matches = profiles.filter(F.col("user_id").cast("string").contains(id_substring))
    if segments:
        matches = matches.filter(F.col("rfm_segment").isin(*segments))
    results = matches.select("row_key", "user_id", *MEASURES, "rfm_segment")
    return rank_top_n(
        results, limit, F.desc("monetary"), F.asc("user_id"), F.asc("row_key")
    )


def segment_funnel(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Compute users at each stage and GMV per stored segment. Users without a profile form a separate group.

    Events are pre-aggregated to one row per user before the join, so very active users cause no skew.
    Only purchases are deduplicated, as duplicates of other events do not affect the result.
    """
    visitors = (
        raw.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.bool_or(is_event_type(VIEW)).alias("viewed"),
            F.bool_or(is_event_type(CART)).alias("carted"),
        )
    )
    purchases = with_date(deduplicate_events(buyer_purchases(raw)))
    spend = buyer_totals(purchases).select(
        "user_id", "cents", F.lit(True).alias("bought")
    )
    segments = store.select("row_key", "rfm.segment")
    return (
        visitors.join(spend, "user_id", "left")
        .join(segments, F.col("row_key") == profile_key(F.col("user_id")), "left")
        .groupBy(F.col("row_key").isNotNull().alias("has_profile"), "segment")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("viewed").alias("viewers"),
            F.count_if("carted").alias("cart_users"),
            F.count_if("bought").alias("buyers"),
            amount_or_zero(F.sum("cents")).alias("gmv"),
        )
        .withColumn("conversion_rate", F.try_divide("buyers", "viewers"))
    )


def _with_rfm_cells(buyers: DataFrame) -> DataFrame:
    cells = F.struct(
        *[F.col(name).cast("string").alias(name) for name in ("recency", "frequency")],
        format_money(F.col("monetary")).alias("monetary"),
        *[F.col(name).cast("string").alias(name) for name in SCORES],
        F.col("rfm_segment").alias("segment"),
    )
    return buyers.withColumns({"row_key": profile_key(F.col("user_id")), "rfm": cells})
