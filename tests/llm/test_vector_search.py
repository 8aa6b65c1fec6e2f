"""Tests for vector search against brute-force k-NN."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm.vector_search import (
    ApproximationFile,
    build_index,
    to_fixed_point,
    search,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import add_conflicting_columns
from tests.made_up import INFINITY, NAN

MAX_LONG = 2**63 - 1


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_knn(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in vectors
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return hits


@pytest.mark.parametrize(("bits", "components"), [(5, 1 << 19), (1, 700)])
def test_search_is_exact_with_ties_and_duplicate_vectors_regardless_of_sharding(
    spark, bits, components
):
    matrix = np.random.default_rng(0).integers(-9, 10, (300, 8))
    matrix[::3], matrix[10] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    vectors = make_vectors_df(spark, rows)
    index = build_index(vectors, bits=bits, shard_components=components)
    result = search(
        index, vectors.filter("vec_id % 10 = 0"), 5, block_components=components // 7
    )
    assert_same_rows(result, brute_force_knn(rows, rows[::10], 5))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [5]),
        (3, []),
        (-4, [2**31, 2**30, 0, 7]),
        (5, [2**31 + 1, 1]),
    ]
    vectors = make_vectors_df(
        spark,
        [*valid_rows, valid_rows[0], (2, [6]), (None, [9]), (7, None), (8, [1, None])],
    )
    assert_same_rows(
        search(build_index(vectors), vectors, 9),
        brute_force_knn(valid_rows, valid_rows, 9),
    )


def test_self_match_is_optional_and_score_saturates_at_max_long(spark):
    vectors = make_vectors_df(spark, [(1, [MAX_LONG, MAX_LONG])])
    index = build_index(vectors)
    assert_same_rows(search(index, vectors, 1, skip_own=False), [(1, 1, 1, MAX_LONG)])
    assert_same_rows(search(index, vectors, 1), [])


def test_search_reads_under_two_percent_of_exact_vectors():
    matrix = np.random.default_rng(0).normal(0, 32, (4000, 64)).astype(np.int64)
    shard = ApproximationFile.build(np.arange(4000), matrix, bits=5)
    with patch.object(
        ApproximationFile,
        "read_scores",
        autospec=True,
        side_effect=shard.read_scores.__func__,
    ) as read_spy:
        shard.search(np.arange(20), matrix[:20], 5, skip_own=True)
    assert sum(len(call.args[2]) for call in read_spy.call_args_list) < 20 * 4000 / 50


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.001, 0.0039],),
        ([1.0, NAN],),
        ([-INFINITY],),
        ([None, 1.0],),
        (None,),
        ([],),
    ]
    scaled = spark.createDataFrame(rows, "embedding array<float>").select(
        to_fixed_point(F.col("embedding"), 256)
    )
    assert_same_rows(scaled, [([128, -1, 0],), *[(None,)] * 4, ([],)])
