"""Bounded, deterministic samples of labelled texts for training the classifiers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.frames import sanitize_text, uniform
from clickmill.session import cached

_BINS_PER_DOUBLING = 64
_MIN_TEXTS_PER_LABEL = 8


class SampleBound(NamedTuple):
    """Upper limits on a sample's number of distinct texts and total text bytes."""

    rows: int
    bytes: int


class Sample(NamedTuple):
    """Untruncated texts and their labels, ordered deterministically by content."""

    texts: pa.Array
    labels: np.ndarray


def sample_by_column(
    docs: DataFrame, label_column: str, text_column: str, bound: SampleBound
) -> Sample:
    """Sample documents labelled by ``label_column``, skipping rows with a null label."""
    labelled = docs.select(
        sanitize_text(text_column).alias("text"),
        F.col(label_column).cast("string").alias("label"),
    )
    return _draw_stratified_sample(labelled, _to_text_metadata(labelled), bound)


def sample_by_table(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    bound: SampleBound,
) -> Sample:
    """Sample documents labelled 0 or 1 in ``labels``. The join uses only metadata to avoid shuffling texts."""
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    int_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).try_cast("int").alias("label")
    )
    return _draw_stratified_sample(
        texts,
        _to_text_metadata(texts).join(
            int_labels.filter(F.col("label").isin(0, 1)).distinct(), "id"
        ),
        bound,
    )


def _to_text_metadata(texts: DataFrame) -> DataFrame:
    return texts.withColumns(
        {"digest": F.xxhash64("text"), "bytes": F.octet_length("text")}
    ).drop("text")


def _draw_stratified_sample(
    texts: DataFrame, metadata: DataFrame, bound: SampleBound
) -> Sample:
    """Split ``bound`` equally across labels and fill each quota with the distinct texts that have the lowest hashes.

    Each label's cutoff comes from a histogram of the hashes, which avoids sorting or collecting all its rows.
    Texts larger than one eighth of a label's byte quota are excluded.
    """
    hash_bin = F.floor(F.log2(uniform("digest")) * _BINS_PER_DOUBLING).alias("bin")
    deduplicated = (
        metadata.filter(F.col("label").isNotNull())
        .select("label", "digest", "bytes", hash_bin)
        .distinct()
    )
    with cached(deduplicated):
        n_labels = max(deduplicated.select("label").distinct().count(), 1)
        candidates = deduplicated.filter(
            F.col("bytes") <= bound.bytes / n_labels / _MIN_TEXTS_PER_LABEL
        )
        cumulative_window = Window.partitionBy("label").orderBy("bin")
        within_quota = (
            F.sum(F.count("*")).over(cumulative_window) <= bound.rows / n_labels
        ) & (F.sum(F.sum("bytes")).over(cumulative_window) <= bound.bytes / n_labels)
        # Each selected bin contains at least one sampled text, so both broadcasts are bounded by the sample size.
        selected_bins = (
            candidates.groupBy("label", "bin")
            .agg(within_quota.alias("fits"))
            .filter("fits")
        )
        selected = candidates.join(
            F.broadcast(selected_bins), ["label", "bin"], "left_semi"
        )
        join_condition = (F.xxhash64("text") == F.col("digest")) & (
            F.octet_length("text") == F.col("bytes")
        )
        sampled = (
            texts.select("text")
            .join(F.broadcast(selected), join_condition)
            .select("digest", "label", "text")
            .distinct()
        )
        table = sampled.toArrow().sort_by(
            [("digest", "ascending"), ("label", "ascending")]
        )
    return Sample(table["text"].combine_chunks(), table["label"].to_numpy())
