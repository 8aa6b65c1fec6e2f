"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Each text is sketched before any shuffle, and exact duplicates collapse into one *representative*.
2. Representatives are shuffled by band hash. Those that share a bucket are candidates.
3. Very similar documents collide in many bands. To avoid comparing them in each, those that share many buckets
   with one leader (``head``) form a group (``family``) that is verified once; buckets verify only the other pairs.
4. Connected components over the verified links give the clusters.

Exact duplicates cost one row each, however many there are. Counting every link in a group of m distinct texts
takes O(m^2) work, distributed across executors. Deduplication needs no counts, so within a group it compares
each member only with the leader.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.bucket_tiles import verify_buckets
from clickmill.llm.components import connected_components
from clickmill.llm.frames import (
    BROADCAST_BYTES,
    HOT_KEY_BYTES,
    sanitize_text,
    with_looked_up,
)
from clickmill.llm.text_batches import HASH_MULTIPLIER, text_udf, word_ngrams
from clickmill.operators.skew import split_by_possible_match
from clickmill.session import materialize

_NGRAMS_PER_SLOT = 512
_SKETCH_SCHEMA = "fingerprint binary, seats int, bands array<long>"


class LshBanding(NamedTuple):
    """LSH parameters: two texts are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class JoinSettings(NamedTuple):
    """Match criteria, target recall and block size for the similarity join.

    ``recall`` applies to a pair exactly at the threshold and rises steeply above it. A block has
    ``block_seats`` slots, and a document uses one slot per 512 n-grams. Block size does not affect results.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 192
    block_seats: int = 256

    def banding(self) -> LshBanding:
        """Choose the most rows per band (fewest false positives) that meet the target recall within ``max_hashes``."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if LshBanding(bands, rows).recall(self.threshold) >= self.recall:
                    return LshBanding(bands, rows)
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall} at {self.threshold}."
        )


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning one row per integer id with ``class_id``, ``n_links`` and ``n_rows``.

    Two documents are linked if the Jaccard similarity of their n-gram sets is at least ``settings.threshold``.
    ``n_links`` counts a document's matches, including exact duplicates, and ``class_id`` is the minimum id in
    its connected component. Words are matched exactly, and a text shorter than n words is a single n-gram.
    Null or blank texts match nothing. Rows with a null id are dropped. The ``n_rows`` rows that share an id
    are treated as one document; if their texts differ, the one with the lowest hash is used.
    Other columns are ignored.
    """
    return _build_clusters(
        docs, settings, id_column, text_column, every_link=True
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the minimum id in each :func:`cluster_near_duplicates` cluster.

    Rows with a null id are kept. A fixed-size Bloom filter lets most other rows skip the shuffle.
    """
    clusters = _build_clusters(docs, settings, id_column, text_column, every_link=False)
    duplicate_ids = materialize(
        clusters.filter("class_id != id OR n_rows > 1").select("id", "class_id")
    )
    digest = F.xxhash64(sanitize_text(text_column)).alias("digest")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), digest, F.struct("*").alias("row")
    )
    candidates, unaffected = split_by_possible_match(
        rows.filter("id IS NOT NULL"), duplicate_ids, ["id"], BROADCAST_BYTES
    )
    unique_by_id = candidates.groupBy("id").agg(F.min_by("row", "digest").alias("row"))
    deduped = unique_by_id.join(
        duplicate_ids.filter("class_id != id"), "id", "left_anti"
    )
    return (
        unaffected.select("row.*")
        .union(deduped.select("row.*"))
        .union(docs.filter(F.col(id_column).isNull()))
    )


def _build_clusters(
    docs: DataFrame,
    settings: JoinSettings,
    id_column: str,
    text_column: str,
    every_link: bool,
) -> DataFrame:
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.filter(F.col("id").isNotNull())
    sketch = text_udf(
        partial(_compute_sketches, settings.ngram_words, settings.banding()),
        _SKETCH_SCHEMA,
        "text",
    )
    by_id = texts.select(
        "id", F.xxhash64("text").alias("digest"), sketch.alias("sketch")
    ).groupBy("id")
    sketches = by_id.agg(
        F.min_by("sketch", "digest").alias("sketch"), F.count("*").alias("n_rows")
    )
    sketches = materialize(sketches.select("id", "n_rows", "sketch.*"))
    by_fingerprint = sketches.filter("seats > 0").groupBy(
        "fingerprint", "seats", "bands"
    )
    representatives = materialize(
        by_fingerprint.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    verified = _verify_candidates(
        _find_candidates(representatives, settings.banding().bands),
        texts,
        settings,
        every_link,
    )
    components = connected_components(verified.select("id", "relative")).toDF(
        "id", "class_id"
    )
    assignments = (
        representatives.join(
            verified.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components, "id", "left")
        .select(
            "fingerprint",
            "copies",
            F.coalesce("class_id", "id").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked = materialize(assignments.filter("n_links > 0"))
    return with_looked_up(
        sketches, linked, "fingerprint", "copies", HOT_KEY_BYTES
    ).select(
        "id",
        F.coalesce("class_id", "id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        "n_rows",
    )


def _compute_sketches(
    ngram_words: int, banding: LshBanding, texts: pa.Array
) -> pa.Array:
    """Compute each text's 128-bit word fingerprint, block slot count (``seats``) and band hashes."""
    text_idx, ngrams = word_ngrams(texts, ngram_words)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    # Odd multipliers permute the odd 32-bit integers.
    hashes = (ngrams >> np.uint64(32)).astype(np.uint32) | 1
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=banding, dtype=np.uint32) | 1
    )
    bands = np.zeros((len(texts), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        band_hashes = np.full(len(starts), band + 1, np.uint64) * HASH_MULTIPLIER
        for multiplier in band_multipliers:
            band_hashes = (
                band_hashes + np.minimum.reduceat(hashes * multiplier, starts)
            ) * HASH_MULTIPLIER
        bands[sizes > 0, band] = band_hashes
    fields = {
        "fingerprint": pa.array(
            [
                xxhash.xxh3_128_digest(ngrams[start:stop])
                for start, stop in pairwise(offsets)
            ]
        ),
        "seats": pa.array(-(-sizes // _NGRAMS_PER_SLOT), pa.int32()),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * banding.bands, bands.view(np.int64).ravel()
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _find_candidates(representatives: DataFrame, n_bands: int) -> DataFrame:
    """Return the representatives that share a bucket, with their shared ``buckets`` and group id (``family``).

    A bucket's leader (``head``) is its minimum id. Comparing a group's pairs costs no more than the bucket
    comparisons it replaces, provided each member is in at least ``sqrt(n_bands)`` of its leader's buckets.
    """
    members = representatives.select(
        "id", F.posexplode("bands").alias("band", "bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("head")
    )
    shared_buckets = materialize(bucket_stats.filter("size > 1"))
    possible_matches, _ = split_by_possible_match(
        members, shared_buckets, ["bucket"], BROADCAST_BYTES
    )
    collisions = with_looked_up(
        possible_matches, shared_buckets, "bucket", "size", HOT_KEY_BYTES
    ).filter("size > 1")
    buckets_by_id = collisions.groupBy("id").agg(
        F.collect_list(F.struct("band", "bucket", "head")).alias("buckets")
    )
    leaders = F.col("buckets.head")
    max_other_buckets = F.size(leaders) - n_bands**0.5
    frequent_leaders = F.filter(
        F.array_distinct(leaders),
        lambda leader: F.size(F.array_remove(leaders, leader)) <= max_other_buckets,
    )
    return materialize(
        representatives.join(buckets_by_id, "id").withColumn(
            "family", F.coalesce(F.array_min(frequent_leaders), "id")
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    """Find all links if ``every_link`` is set, otherwise enough to produce the same connected components."""

    def verify(members: DataFrame, memberships: Column) -> DataFrame:
        assigned = members.withColumn("places", memberships)
        return verify_buckets(
            assigned,
            texts,
            settings.ngram_words,
            settings.threshold,
            settings.block_seats,
        )

    def make_membership(band: Column, bucket: Column, group_key: Column) -> Column:
        return F.struct(
            band.alias("band"),
            bucket.alias("bucket"),
            group_key.cast("long").alias("kin"),
        )

    def make_group_memberships(group_key: Column) -> Column:
        return F.array(make_membership(F.lit(0), F.xxhash64("family"), group_key))

    band_memberships = F.transform(
        "buckets",
        lambda entry: make_membership(entry.band, entry.bucket, F.col("family")),
    )
    if every_link:
        return verify(
            candidates, F.concat(make_group_memberships(F.col("id")), band_memberships)
        )
    leader_links = verify(
        candidates, make_group_memberships(F.col("id") == F.col("family"))
    )
    verified_group = F.when(F.col("links") > 0, F.col("family")).otherwise(F.col("id"))
    with_links = candidates.join(
        leader_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    return leader_links.union(
        verify(
            materialize(with_links.withColumn("family", verified_group)),
            band_memberships,
        )
    )
