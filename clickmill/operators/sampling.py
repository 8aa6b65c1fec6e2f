"""Deterministic uniform sampling with an exact sample size.

Both samplers hash row content, so a sample depends only on the data and the seed, not
on row order, partitioning or task retries.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
_NUM_BUCKETS = 4096


def sample_by_key(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes. Intended for small samples; ``key`` must be unique."""
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(size)


def sample_rows(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows, or all if there are fewer, from data with no key and possibly many duplicates.

    Uses systematic sampling: identical rows are counted, the counts are accumulated in hash order, and
    rows are selected at fixed intervals from a random offset. Every duplicate is equally likely.
    Running totals are computed within a fixed number of hash buckets to avoid a global sort of the rows.
    """
    row_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("draw", F.xxhash64(F.lit(seed), *df.columns))
        .withColumn("lot", F.col("draw").bitwiseAND(_NUM_BUCKETS - 1))
    )
    running_window = Window.orderBy("lot")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        row_counts.groupBy("lot")
        .agg(F.sum("copies").alias("lot_rows"))
        .select(
            "lot",
            (F.sum("lot_rows").over(running_window) - F.col("lot_rows")).alias(
                "lot_start"
            ),
            F.sum("lot_rows").over(total_window).alias("total"),
        )
    )

    total = F.col("total")
    random_offset = F.floor(total * random.Random(seed).random())
    end_position = F.col("lot_start") + F.sum("copies").over(
        Window.partitionBy("lot").orderBy("draw", *df.columns)
    )
    samples_at_start, samples_at_end = (
        F.call_function(
            "div",
            position.cast("decimal(19)") * F.least(total, F.lit(size)) + random_offset,
            total,
        )
        for position in (end_position - F.col("copies"), end_position)
    )
    return (
        row_counts.join(F.broadcast(bucket_offsets), "lot")
        .withColumn("picks", (samples_at_end - samples_at_start).cast("int"))
        .select(
            *df.columns, F.explode(F.array_repeat(F.lit(True), "picks")).alias("picked")
        )
        .drop("picked")
    )
