"""Tests for the Jaccard similarity join and near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from clickmill.llm.components import connected_components
from clickmill.llm.jaccard_join import (
    LshBanding,
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_documents_df, generate_text
from tests.made_up import table


def brute_force_classes(texts: list[str | None]) -> list[tuple[int, int, int]]:
    tokenized = [(text or "").split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in tokenized
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 5 * len(shingles[i] & shingles[j]) >= 4 * len(
            shingles[i] | shingles[j]
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, degrees))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_chooses_most_selective_banding_that_meets_recall_target():
    assert JoinSettings().banding() == LshBanding(bands=35, rows=5)
    assert JoinSettings(recall=0.9999, max_hashes=128).banding() == LshBanding(
        bands=24, rows=5
    )
    assert (
        LshBanding(24, 5).recall(0.8)
        >= 0.9999
        > max(LshBanding(23, 5).recall(0.8), LshBanding(21, 6).recall(0.8))
    )
    with pytest.raises(ValueError, match="can't reach"):
        JoinSettings(threshold=0.01, max_hashes=8).banding()


@pytest.mark.parametrize("block_seats", [256, 8])
def test_links_and_clusters_match_brute_force_regardless_of_block_size(
    spark, block_seats
):
    numbered_words = [f"w{n}" for n in range(400)]
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        apply_random_edits(generate_text(0, 200), seed, seed % 5) for seed in range(70)
    ]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [f"{passage} {generate_text(seed, 40)}" for seed in range(10, 30)]
    texts += [generate_text(3)] * 60 + [
        long_text,
        apply_random_edits(long_text, 0, 100),
        f"{long_text[:20_000]} {generate_text(4, 20_000)}",
    ]
    # Pairs with Jaccard similarity of exactly 4/5 (at the threshold) and 3/4 (below it).
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += [
        "too short",
        "too\n short ",
        "too short still",
        "Too short",
        None,
        None,
        "",
        " ",
    ]
    random.Random(0).shuffle(texts)

    docs = make_documents_df(spark, enumerate(texts)).repartition(3)
    settings = JoinSettings(block_seats=block_seats)
    expected = brute_force_classes(texts)
    assert_same_rows(cluster_near_duplicates(docs, settings).drop("n_rows"), expected)
    assert_same_rows(
        drop_near_duplicates(docs, settings).select("doc_id"),
        zip({row[1] for row in expected}),
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1)
    rows = [
        (5, text),
        (-2, text),
        (-2, text),
        (9, apply_random_edits(text, 1, 1)),
        (3, other_text),
        (3, other_text),
        (4, None),
        (None, text),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows)),
        make_documents_df(
            spark, [(-2, text), (3, other_text), (4, None), (None, text)]
        ),
    )


def test_rows_with_same_id_count_as_one_document(spark):
    docs = make_documents_df(spark, [(1, generate_text(1)), (1, generate_text(2))])
    assert_same_rows(cluster_near_duplicates(docs), [(1, 1, 0, 2)])


def test_connected_components_on_long_path_and_star_with_max_id_hub(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *[(999, leaf) for leaf in range(100, 140)],
        (7, 7),
        (500, 500),
        (None, 3),
        (999, 100),
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "one bigint, other bigint")),
        [
            *[(node, 0) for node in range(1, 40)],
            *[(node, 100) for node in (*range(101, 140), 999)],
        ],
    )
