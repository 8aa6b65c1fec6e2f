"""Verify candidate pairs in buckets of any size by exact Jaccard similarity, using tasks of bounded size.

Each bucket is split into blocks, and each pair of blocks (a *tile*) is compared with one matrix product.
A tile returns one row per document, never per pair. Members of the same group (``kin``) need not be compared
with each other, so the blocks of a bucket's largest group are only paired with blocks of its other members.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.frames import BROADCAST_BYTES, HOT_KEY_BYTES, with_looked_up
from clickmill.llm.text_batches import sorted_distinct, word_ngrams
from clickmill.operators.skew import split_by_possible_match
from clickmill.session import materialize

# Each text is shuffled once per paired block. To limit that, blocks grow beyond this block count, by at most this factor.
_ENOUGH_BLOCKS, _MOST_GROWTH = 16, 4
_MATMUL_CHUNK_COLUMNS = 2048


def verify_buckets(
    members: DataFrame,
    texts: DataFrame,
    ngram_words: int,
    threshold: float,
    block_seats: int,
) -> DataFrame:
    """Return ``id``, link count (``links``) and minimum connected id (``relative``) per tile and linked document.

    ``members`` has ``id``, ``seats``, ``copies``, ``bands`` and ``places``, an array of (``band``, ``bucket``,
    ``kin``) memberships. A link is counted once per copy of the matching document, and only in the first band
    the pair shares. Only the ``texts`` that need a comparison are shuffled.
    """
    assigned = materialize(
        members.select("id", "copies", "bands").join(
            _assign_blocks(members, block_seats), "id"
        )
    )
    candidate_texts, _ = split_by_possible_match(
        texts, assigned, ["id"], BROADCAST_BYTES
    )
    deduped_texts = candidate_texts.groupBy("id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text")
    )
    block_members = assigned.join(deduped_texts, "id").select(
        "id", "copies", "bands", "text", F.inline("places")
    )
    replicated = block_members.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("faces") - 1)).alias("facing")
    )
    tiles = replicated.withColumns(
        {"left": F.least("block", "facing"), "right": F.greatest("block", "facing")}
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(
            tile.sort_by("id"), ngram_words, Fraction(threshold).limit_denominator()
        )

    grouped = tiles.groupBy("band", "bucket", "left", "right")
    return materialize(
        grouped.applyInArrow(verify, "id long, links long, relative long")
    )


def _assign_blocks(members: DataFrame, block_seats: int) -> DataFrame:
    """Assign each id a ``block`` and a paired-block count (``faces``) in each of its multi-group buckets."""

    def count_blocks(size: Column, slots: Column) -> Column:
        capped_count = F.least(F.ceil(slots / block_seats), F.lit(_ENOUGH_BLOCKS))
        return F.least(
            size, F.greatest(capped_count, F.ceil(slots / block_seats / _MOST_GROWTH))
        )

    memberships = members.select("id", "seats", F.inline("places"))
    group_stats = memberships.groupBy("bucket", "kin").agg(
        F.count("*").alias("size"), F.sum("seats").alias("seats")
    )
    largest_group = F.max(
        F.when(F.col("seats") > block_seats, F.struct("seats", "size", "kin"))
    ).alias("apart")
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.count("*").alias("kinds"),
        F.sum("size").alias("size"),
        F.sum("seats").alias("seats"),
        largest_group,
    )
    isolated_size = F.zeroifnull("apart.size")
    isolated_slots = F.zeroifnull("apart.seats")
    layouts = bucket_stats.filter("kinds > 1").select(
        "bucket",
        "size",
        F.col("apart.kin").alias("kin_apart"),
        count_blocks(isolated_size, isolated_slots).alias("blocks_apart"),
        count_blocks(
            F.col("size") - isolated_size, F.col("seats") - isolated_slots
        ).alias("mixed_blocks"),
    )
    is_isolated = F.col("kin") == F.col("kin_apart")
    id_hash = F.xxhash64("id")
    n_mixed = F.col("mixed_blocks")
    block = (
        F.when(is_isolated, n_mixed + F.pmod(id_hash, "blocks_apart"))
        .otherwise(F.pmod(id_hash, n_mixed))
        .alias("block")
    )
    n_paired = (
        F.when(is_isolated, n_mixed)
        .otherwise(n_mixed + F.col("blocks_apart"))
        .alias("faces")
    )
    joined = with_looked_up(
        memberships, materialize(layouts), "bucket", "size", HOT_KEY_BYTES
    ).filter("size > 1")
    return joined.groupBy("id").agg(
        F.collect_list(F.struct("band", "bucket", "kin", block, n_paired)).alias(
            "places"
        )
    )


def _verify_tile(tile: pa.Table, ngram_words: int, threshold: Fraction) -> pa.Table:
    ids, copies, groups, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "kin", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    sizes, overlaps = _count_ngram_overlaps(
        tile["text"].combine_chunks(), left, right, ngram_words
    )
    is_match = (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    src, dst = left[left_idx], right[right_idx]

    is_new = groups[src] != groups[dst]
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    for earlier_band in bands.T[: tile["band"][0].as_py()]:
        is_new &= earlier_band[src] != earlier_band[dst]
    links = np.bincount(src, copies[dst] * is_new, len(ids)) + np.bincount(
        dst, copies[src] * is_new, len(ids)
    )
    has_links = links > 0
    component_ids = ids[_min_connected_nodes(len(ids), src, dst)]
    return pa.table(
        {
            "id": ids[has_links],
            "links": links[has_links].astype(np.int64),
            "relative": component_ids[has_links],
        }
    )


def _count_ngram_overlaps(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count and the intersection size of every (``left``, ``right``) pair."""
    text_idx, ngrams = word_ngrams(texts, ngram_words)
    ngram_ids = np.unique(ngrams, return_inverse=True)[1]
    ngram_ids, text_idx = np.divmod(
        sorted_distinct(ngram_ids * len(texts) + text_idx), len(texts)
    )
    sizes = np.bincount(text_idx, minlength=len(texts))
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    text_idx = text_idx[is_shared]
    columns = np.cumsum(np.diff(ngram_ids[is_shared], prepend=-1) != 0) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _MATMUL_CHUNK_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATMUL_CHUNK_COLUMNS]))
        incidence = np.zeros(
            (len(texts), min(n_columns - start, _MATMUL_CHUNK_COLUMNS)), np.float32
        )
        incidence[text_idx[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes, overlaps


def _min_connected_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node of its connected component, given the edges (``src``, ``dst``)."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        for _ in range(math.ceil(math.log2(n_nodes))):
            labels = labels[labels]
    return labels
