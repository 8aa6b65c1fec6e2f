"""Bot detection based on the number of events per session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type
from clickmill.functions.times import event_timestamp
from clickmill.operators.skew import exclude_keys, split_by_possible_match
from clickmill.schema import PURCHASE
from clickmill.session import materialize

# Sessions with more events than this are classified as bots.
BOT_THRESHOLD = 500


def session_sizes(events: DataFrame) -> DataFrame:
    """Return ``event_count`` per session, as identified by the source's session token. Null tokens are excluded."""
    session_events = events.filter(F.col("user_session").isNotNull())
    return session_events.groupBy("user_session").agg(F.count("*").alias("event_count"))


def sessions_over_threshold(counts: DataFrame, threshold: int) -> DataFrame:
    """Return the sessions whose total ``event_count`` exceeds ``threshold``, with that total.

    Counts are first aggregated by a short hash of the token. The total per hash is an upper bound for
    its sessions, so only tokens in the few buckets over the threshold are shuffled and counted exactly.
    """
    hashed = counts.dropna(subset="user_session").withColumn(
        "session_hash", F.hash("user_session")
    )
    total = F.sum("event_count").alias("event_count")
    exceeds_threshold = F.col("event_count") > threshold
    large_buckets = materialize(
        hashed.groupBy("session_hash").agg(total).filter(exceeds_threshold)
    )
    candidates, _ = split_by_possible_match(hashed, large_buckets, ["session_hash"])
    return candidates.groupBy("user_session").agg(total).filter(exceeds_threshold)


def drop_bots(events: DataFrame, threshold: int = BOT_THRESHOLD) -> DataFrame:
    """Drop events from sessions with more than ``threshold`` rows. Events with a null session are kept."""
    return exclude_keys(
        events,
        session_sizes(events).filter(F.col("event_count") > threshold),
        "user_session",
    )


def describe_bots(raw: DataFrame, threshold: int = BOT_THRESHOLD) -> DataFrame:
    """Return one summary row per bot session, including its user count, purchase count and share of all events."""
    timestamp = event_timestamp()
    return (
        raw.filter(F.col("user_session").isNotNull())
        .select(
            "user_session",
            "user_id",
            is_event_type(PURCHASE).alias("is_purchase"),
            timestamp.alias("time"),
        )
        .groupBy("user_session")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if("is_purchase").alias("purchase_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .filter(F.col("event_count") > threshold)
        .withColumn("log_share", F.col("event_count") / raw.agg(F.count("*")).scalar())
    )
