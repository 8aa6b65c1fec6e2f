"""Aggregation, ranking and join helpers for skewed, high-cardinality keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.session import materialize

BROADCAST_THRESHOLD_BYTES = 64 << 20
_BYTES_PER_HASH_ENTRY = 64


def salted_count(
    df: DataFrame, key: str, salt_source: Column, num_salts: int = 10
) -> DataFrame:
    """Compute ``event_count`` per key, spreading each key's partial counts across ``num_salts`` salt buckets.

    The salt is a separate grouping column, so null keys are also split and key values are unchanged. It
    is a hash of ``salt_source``, so partitioning is deterministic across task retries.
    """
    salt = F.pmod(F.xxhash64(salt_source), F.lit(num_salts)).alias("salt")
    return (
        df.groupBy(key, salt)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("event_count"))
    )


def rank_top_n(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return the top ``limit`` rows with their rank in ``rank_no``. ``order_by`` must define a total order.

    Each task computes a local top N, so the ranking window receives at most ``limit`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )


def exclude_keys(
    df: DataFrame,
    excluded_keys: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Anti-join ``df`` on a string ``key`` against ``excluded_keys``, a table of ``key`` and ``event_count``.

    The keys are first materialized to estimate their size. If they fit in ``broadcast_bytes``, they are
    broadcast and ``df`` is not shuffled. Otherwise only hot keys are broadcast: those whose share of the
    excluded rows exceeds their share of the budget, which guarantees they fit. The remaining keys are
    removed by a sort-merge join that sees no hot keys and only rows that pass a Bloom filter.
    Rows with a null key are kept.
    """
    excluded_keys = materialize(excluded_keys)
    entry_bytes = F.octet_length(key) + _BYTES_PER_HASH_ENTRY
    total_bytes, total_rows = excluded_keys.agg(
        F.zeroifnull(F.sum(entry_bytes)), F.sum("event_count")
    ).first()
    if total_bytes <= broadcast_bytes:
        return df.join(F.broadcast(excluded_keys.select(key)), key, "left_anti").select(
            *df.columns
        )

    hot_keys = excluded_keys.filter(
        F.col("event_count") * (broadcast_bytes / total_rows) > entry_bytes
    )
    remaining_df = df.join(F.broadcast(hot_keys.select(key)), key, "left_anti")
    flagged_df = _add_bloom_filter_flag(
        remaining_df, excluded_keys, [key], broadcast_bytes
    )
    is_candidate = F.col("may_match") & F.col(key).isNotNull()
    false_positives = flagged_df.filter(is_candidate).join(
        excluded_keys.select(key).hint("merge"), key, "left_anti"
    )
    return (
        flagged_df.filter(~is_candidate)
        .unionByName(false_positives)
        .select(*df.columns)
    )


def split_by_possible_match(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into rows that may match a key in ``incoming_df`` and rows that definitely do not.

    Only the possible matches need a shuffle when merging an update into a large table. Matching is null-safe.
    """
    flagged_df = _add_bloom_filter_flag(
        existing_df, incoming_df, key_columns, broadcast_bytes
    )
    return flagged_df.filter("may_match").drop("may_match"), flagged_df.filter(
        "NOT may_match"
    ).drop("may_match")


def _add_bloom_filter_flag(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_columns: Sequence[str],
    broadcast_bytes: int,
) -> DataFrame:
    """Add ``may_match`` to ``probe_df``. It is false only if the row's key is absent from ``build_df``.

    The Bloom filter is a broadcast table of 64-bit words, where each key sets three bits in one word.
    ``broadcast_bytes`` fixes the number of words regardless of key count. At the default size, the
    false positive rate is about 1 in 1,000 for a million keys and 1 in 15 for ten million.
    """
    word_index = F.pmod(
        "key_hash", F.lit(max(broadcast_bytes // _BYTES_PER_HASH_ENTRY, 1))
    )
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    key_hash = F.xxhash64(*key_columns).alias("key_hash")
    bloom_filter = (
        build_df.select(key_hash)
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("word_bits"))
    )
    return (
        probe_df.select("*", key_hash)
        .join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
        .select(
            *probe_df.columns,
            F.col("word_bits")
            .bitwiseAND(bit_mask)
            .eqNullSafe(bit_mask)
            .alias("may_match"),
        )
    )
