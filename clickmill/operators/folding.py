"""High-cardinality aggregations, where there are nearly as many groups as rows.

Spark runs a partial aggregation in every scan task before the shuffle. At high cardinality this saves
little, while the task's hash table grows with its input split and spills. These helpers repartition
first, sizing the partition count from the row count. Sampling affects only partitioning, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.reshape import create_literal_df
from clickmill.operators.skew import split_by_possible_match
from clickmill.session import materialize

ROWS_PER_TASK = 500_000
# Inputs up to this size fit in a single task, so they are aggregated without repartitioning.
FEW_ROWS = 1_500_000

_SAMPLED_PER_TASK = 100
# Maximum number of keys in the Bloom filter, and its false positive rate at that size.
_FILTER_KEYS, _FILTER_ERROR = 10_000_000, 1 / 15
# Above this fraction of duplicate rows, isolating them costs more than a full shuffle.
_REPEATED_SHARE = 1 / 4

Aggregator = Callable[[DataFrame], DataFrame]


class _LoadEstimate(NamedTuple):
    """Estimated row count and hashes of hot keys, which each exceed half of ``ROWS_PER_TASK``."""

    rows: float
    heavy: list[int]

    @property
    def tasks(self) -> int:
        return int(self.rows // ROWS_PER_TASK) + 1


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Compute ``aggregator(rows)``. The aggregator must never combine rows with different ``key`` values.

    All its groupings that include the key share one shuffle. Hot keys are handled separately, so
    partial aggregation reduces them before the shuffle. ``rows`` is scanned more than once.
    """
    load = _estimate_load(rows, key)
    return (
        aggregator(rows)
        if load.rows <= FEW_ROWS
        else _aggregate_with_skew_handling(rows, key, aggregator, load)
    )


def merge_repeats(rows: DataFrame, key: Sequence[str], merge: Aggregator) -> DataFrame:
    """Compute ``merge(rows)``. ``merge`` must return one row per ``key`` and leave unique rows unchanged.

    For most rows only the key hash is shuffled, and rows with a unique hash pass through. The rest
    are merged by value, so hash collisions lose no data. ``rows`` is scanned more than once.
    """
    load = _estimate_load(rows, key)
    if load.rows <= FEW_ROWS:
        return merge(rows)

    hashed = rows.withColumn("row_hash", F.xxhash64(*key))
    non_hot_hashes = hashed.select("row_hash").filter(
        ~F.col("row_hash").isin(load.heavy)
    )
    duplicate_hashes = materialize(
        non_hot_hashes.repartition(load.tasks, "row_hash")
        .groupBy("row_hash")
        .count()
        .filter("count > 1")
    )
    hash_count, duplicate_count = duplicate_hashes.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    if hash_count > _FILTER_KEYS or duplicate_count > load.rows * _REPEATED_SHARE:
        return _aggregate_with_skew_handling(rows, key, merge, load)

    hot_hashes = create_literal_df(
        rows.sparkSession, zip(load.heavy), "row_hash bigint"
    )
    candidates, unique_rows = split_by_possible_match(
        hashed, duplicate_hashes.select("row_hash").union(hot_hashes), ["row_hash"]
    )
    merged = _aggregate_with_skew_handling(
        candidates.drop("row_hash"),
        key,
        merge,
        load._replace(rows=duplicate_count + load.rows * _FILTER_ERROR),
    )
    # Grouping normalises -0.0 keys to 0.0. Adding zero does the same for rows that skip the merge.
    normalised_keys = {
        name: F.col(name) + 0.0
        for name, dtype in rows.dtypes
        if name in key and dtype == "double"
    }
    return (
        unique_rows.drop("row_hash")
        .withColumns(normalised_keys)
        .unionByName(materialize(merged))
    )


def _estimate_load(rows: DataFrame, key: Sequence[str]) -> _LoadEstimate:
    scale_factor = max(ROWS_PER_TASK / _SAMPLED_PER_TASK, 1)
    sample_counts = (
        rows.sample(1 / scale_factor, seed=0)
        .groupBy(F.xxhash64(*key).alias("key_hash"))
        .count()
    )
    estimated_rows = F.col("count") * scale_factor
    hot_hashes = F.collect_list(
        F.when(estimated_rows > ROWS_PER_TASK / 2, F.col("key_hash"))
    )
    return _LoadEstimate(
        *sample_counts.agg(F.zeroifnull(F.sum(estimated_rows)), hot_hashes).first()
    )


def _aggregate_with_skew_handling(
    rows: DataFrame, key: Sequence[str], aggregator: Aggregator, load: _LoadEstimate
) -> DataFrame:
    is_hot_key = F.xxhash64(*key).isin(load.heavy)
    non_hot_result = aggregator(rows.filter(~is_hot_key).repartition(load.tasks, *key))
    return (
        non_hot_result.union(aggregator(rows.filter(is_hot_key)))
        if load.heavy
        else non_hot_result
    )
