"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into shards of bounded size. Each shard quantizes every dimension and
stores a cell index per component. A search scans those indices to bound the distance (the negated
inner product), then reads exact vectors in ascending order of lower bound until the top k are
final. Every query block is paired with every shard, so neither side is broadcast or collected.
"""

from __future__ import annotations

import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.text_batches import positions_within_runs
from clickmill.session import materialize

_INT64_INFO = np.iinfo(np.int64)
_BOUNDS_PER_SCAN = 1 << 20
# Relative tolerance that widens the bounds by more than any floating-point rounding error.
_BOUND_TOLERANCE = 2.0**-40
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


class VectorIndex(NamedTuple):
    """Materialized approximation files, one row per non-empty shard."""

    files: DataFrame
    shards: int


class ApproximationFile(NamedTuple):
    """One shard sorted by id: cell ``edges`` per dimension, a cell index per component, and the exact vectors."""

    ids: np.ndarray
    edges: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> ApproximationFile:
        """Quantize each dimension into ``2**bits`` equal-width cells."""
        edges = np.linspace(
            vectors.min(axis=0), vectors.max(axis=0), (1 << bits) + 1, axis=1
        )
        cells = np.empty(vectors.shape, np.min_scalar_type((1 << bits) - 1))
        for dim, dim_edges in enumerate(edges):
            cells[:, dim] = np.searchsorted(dim_edges[1:-1], vectors[:, dim])
        min_dtype = np.min_scalar_type(min(int(vectors.min()), -int(vectors.max()) - 1))
        return cls(ids, edges, cells, vectors.astype(min_dtype))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> list[tuple[int, int, int]]:
        """Return (query id, vector id, score) for each query's top ``k`` vectors in this shard."""
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        queries = queries[:, :num_dims]
        cells = self.cells[:, :num_dims].astype(np.intp)
        low = self.edges[np.arange(num_dims), cells]
        high = self.edges[np.arange(num_dims), cells + 1]
        centres = (low + high) / 2
        radii = (high - low) / 2 + _BOUND_TOLERANCE * (np.abs(low) + np.abs(high))
        hits = []
        batch_size = max(_BOUNDS_PER_SCAN // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            for i, (estimate, margin) in enumerate(
                zip(-batch @ centres.T, np.abs(batch) @ radii.T), start
            ):
                rows = (
                    np.flatnonzero(self.ids != query_ids[i])
                    if skip_own
                    else np.arange(len(self.ids))
                )
                top_k = self._refine(
                    queries[i],
                    rows,
                    (estimate - margin)[rows],
                    (estimate + margin)[rows],
                    k,
                )
                hits += [
                    (query_ids[i], self.ids[row], score) for row, score in zip(*top_k)
                ]
        return hits

    def read_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, clipping any that would overflow int64."""
        vectors = self.vectors[rows, : len(query)]
        if (
            np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
        ).max() < _INT64_INFO.max / 2:
            return vectors @ query
        return np.clip(
            vectors.astype(object) @ query.astype(object),
            -_INT64_INFO.max,
            _INT64_INFO.max,
        ).astype(np.int64)

    def _refine(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates in growing batches until no remaining candidate can tie or beat the k-th result."""
        candidates = np.flatnonzero(
            lower <= (np.partition(upper, k - 1)[k - 1] if len(rows) > k else np.inf)
        )
        queue = candidates[np.argsort(lower[candidates])]
        top_rows = rows[:0]
        scores = np.zeros(0, np.int64)
        offset = 0
        while offset < len(queue) and (
            len(top_rows) < k or lower[queue[offset]] <= -scores[-1]
        ):
            batch = rows[queue[offset : 2 * offset + k]]
            top_rows = np.append(top_rows, batch)
            scores = np.append(scores, self.read_scores(query, batch))
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[order]
            scores = scores[order]
            offset = offset + len(batch)
        return top_rows, scores


def to_fixed_point(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    bits: int = 5,
    shard_components: int = 1 << 19,
) -> VectorIndex:
    """Index integer vectors in shards of about ``shard_components`` components; see :func:`to_fixed_point`.

    Rows with a null id, null vector or null component are skipped. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored.
    """
    sharded, num_shards = _assign_partitions(
        vectors, id_column, vector_column, "shard", shard_components
    )

    def build_shard_file(shard: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(
            buffer, **ApproximationFile.build(*_to_sorted_matrix(shard), bits)._asdict()
        )
        return pa.table({"shard": shard["shard"][:1], "file": [buffer.getvalue()]})

    return VectorIndex(
        materialize(
            sharded.groupBy("shard").applyInArrow(
                build_shard_file, "shard long, file binary"
            )
        ),
        num_shards,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own: bool = True,
    block_components: int = 1 << 17,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns all of them. ``skip_own``
    excludes the vector with the query's id. If two vectors differ in length, the shorter is zero-padded.
    Invalid and duplicate query rows are handled as in :func:`build_index`.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for.")
    query_blocks, num_blocks = _assign_partitions(
        queries, id_column, vector_column, "block", block_components
    )
    query_blocks = query_blocks.select(
        "*", _explode_range(index.shards).alias("shard")
    ).groupBy("shard", "block")
    files = index.files.select("*", _explode_range(num_blocks).alias("block")).groupBy(
        "shard", "block"
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _HITS_SCHEMA.empty_table()
        hits = ApproximationFile(
            **np.load(io.BytesIO(shard["file"][0].as_py()))
        ).search(*_to_sorted_matrix(block), k, skip_own)
        return pa.table(
            list(np.array(hits, np.int64).reshape(-1, 3).T), schema=_HITS_SCHEMA
        )

    hits = files.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_partitions(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    partition_column: str,
    target_size: int,
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a partition id, and the number of partitions."""
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    valid = vectors.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
    num_partitions = (
        valid.agg(F.zeroifnull(F.sum(F.size("vector") + 1))).first()[0] // target_size
        + 1
    )
    deduplicated = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    return (
        deduplicated.select(
            "*", F.pmod(F.xxhash64("id"), F.lit(num_partitions)).alias(partition_column)
        ),
        num_partitions,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as rows of a zero-padded matrix."""
    table = table.sort_by("id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[
        np.repeat(np.arange(len(lengths)), lengths), positions_within_runs(lengths)
    ] = pc.list_flatten(table["vector"])
    return table["id"].to_numpy(), matrix
