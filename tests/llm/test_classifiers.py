"""Tests for the toxicity, quality and language classifiers on unseen text, and for training data sampling."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import language_id, toxicity
from clickmill.llm.quality_classifier import drop_low_quality, fit_quality_model
from clickmill.llm.samples import Sample, SampleBound, sample_by_column, sample_by_table
from clickmill.llm.text_batches import character_ngrams
from clickmill.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    INSULTS,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    as_junk,
    make_documents_df,
    labelled_corpus,
    generate_text,
)
from tests.made_up import table

UNSEEN, UNSEEN_LABELS = labelled_corpus(100, first_id=1000)
EMPTY_TEXT_ROWS = [(None, None), (2, ""), (2, "")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return training documents and labels, both including edge cases and duplicate rows."""
    docs, labels = labelled_corpus(240)
    docs += [
        *docs[:5],
        *[(n, text, "north") for n, text in enumerate(EDGE_CASE_TEXTS, 500)],
        (None, generate_text(0)),
    ]
    labels += [
        *labels[:5],
        (500, 1, 0),
        (501, 0, 1),
        (502, None, None),
        (None, 0, 1),
        (999, 1, 1),
    ]
    return make_documents_df(spark, docs), table(spark, labels, LABELS_SCHEMA)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(n, generate_text(n, 10), "common") for n in range(600)] + [
        (n, generate_text(n, 90), "long") for n in range(100)
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            *[(0, "copied", "rare")] * 300,
            (0, "x" * 9000, "rare"),
            (0, "unlabelled"),
        ],
    )
    sample, resampled = (
        sample_by_column(df, "lang", "text", SampleBound(300, 30_000))
        for df in (docs, docs.repartition(7))
    )
    counts = Counter(sample.labels)
    assert (
        90 <= counts["common"] <= 100
        and counts["rare"] == 1
        and set(counts) == {"common", "long", "rare"}
    )
    assert (
        8000
        < sum(
            len(text)
            for text in sample.texts.filter(sample.labels == "long").to_pylist()
        )
        <= 10_000
    )
    assert sample.texts == resampled.texts


def test_only_labelled_documents_are_sampled(spark):
    docs = make_documents_df(
        spark, [(1, "one"), (2, "two"), (3, "three"), (None, "none")]
    )
    labels = table(spark, [(1, 1), (1, 1), (2, None), (None, 0), (9, 0)], LABELS_SCHEMA)
    sample = sample_by_table(
        docs, labels, "quality", "doc_id", "text", SampleBound(10, 1000)
    )
    assert (sample.texts.to_pylist(), sample.labels.tolist()) == (["one"], [1])


def test_character_ngrams_cross_chunk_boundaries_but_not_text_boundaries():
    texts = ["ab", "", "ž" * 70_000, "ab"]
    text_ids, buckets = map(
        np.concatenate, zip(*character_ngrams(pa.array(texts), (3, 4), 22))
    )
    assert np.bincount(text_ids).tolist() == [3, 0, 139_999, 3]
    assert (
        set(buckets[text_ids == 0]) == set(buckets[text_ids == 3])
        and len(set(buckets[text_ids == 2])) == 6
    )


def test_drops_toxic_documents_including_long_text_with_one_trailing_insult(
    spark, corpus
):
    long_text = generate_text(7, 200_000)
    clean = [row for row, (_, _, toxic) in zip(UNSEEN, UNSEEN_LABELS) if not toxic]
    docs = make_documents_df(
        spark,
        [
            *UNSEEN,
            *EMPTY_TEXT_ROWS,
            (3, long_text),
            (4, f"{long_text} {INSULTS[0].upper()}"),
        ],
    )
    assert_same_rows(
        drop_toxic(docs, fit_toxicity_model(*corpus)),
        make_documents_df(spark, [*clean, *EMPTY_TEXT_ROWS, (3, long_text)]),
    )


def test_occasional_ambiguous_word_does_not_make_long_text_toxic():
    def make_text(seed: int, occurrences: int) -> str:
        return " ".join([generate_text(seed, 80), *["donkey"] * occurrences])

    labels = np.arange(400) % 4 == 0
    texts = [
        make_text(n, 6 if is_toxic else n % 20 == 1)
        for n, is_toxic in enumerate(labels)
    ]
    long_text = " ".join(make_text(n, n % 20 == 1) for n in range(1000, 3000))
    scores = (
        toxicity.train(Sample(pa.array(texts), labels))
        .score_batch(pa.array([long_text, make_text(500, 6)]))
        .to_pylist()
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_drops_low_quality_documents_even_with_clean_prefix(spark, corpus):
    long_text = generate_text(7, 200_000)
    high_quality = [
        row for row, (_, quality, _) in zip(UNSEEN, UNSEEN_LABELS) if quality
    ]
    low_quality = [
        (4, f"{long_text[:50_000]} {as_junk(long_text, 0)}"),
        (5, "new " * 40),
    ]
    docs = make_documents_df(
        spark, [*UNSEEN, *EMPTY_TEXT_ROWS, (3, long_text), *low_quality]
    )
    assert_same_rows(
        drop_low_quality(docs, fit_quality_model(*corpus)),
        make_documents_df(spark, [*high_quality, *EMPTY_TEXT_ROWS, (3, long_text)]),
    )


def test_empty_labels_table_keeps_all_documents(spark, corpus):
    docs = corpus[0]
    labels = table(spark, [], LABELS_SCHEMA)
    filtered = drop_low_quality(
        drop_toxic(docs, fit_toxicity_model(docs, labels)),
        fit_quality_model(docs, labels),
    )
    assert filtered.count() == docs.count()


def test_identifies_language_from_full_text(spark, corpus):
    cases = [(text, lang) for _, text, lang, _ in UNSEEN] + [
        (generate_text(1, 4, lang), lang) for lang in SYLLABLES
    ] * 2
    cases += [
        (
            f"{generate_text(0, 20_000, 'north')} {'1 ' * 90_000} {generate_text(0, 40_000, 'east')}",
            "east",
        )
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 ½ !!", "😀")]
    docs = make_documents_df(spark, [(None, *case) for case in cases])
    result = language_id.identify_language(
        docs, language_id.fit_language_model(corpus[0])
    ).collect()
    assert [row.lang_pred for row in result] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1 for row in result
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_handles_corpus_with_zero_or_one_language(spark, lang, expected):
    docs = make_documents_df(spark, [(1, "some text", lang)])
    result = language_id.identify_language(docs, language_id.fit_language_model(docs))
    assert_same_rows(result.select("lang_pred", "score"), [expected])


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id.Network(
        *(rng.normal(size=shape) for shape in [(256, 2), (6, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(0, 256, (5, 12))
    classes = rng.integers(0, 3, 5)

    def loss(weights: language_id.Network) -> float:
        return -np.log(weights.probabilities(windows)[np.arange(5), classes]).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
