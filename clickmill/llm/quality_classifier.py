"""Quality classifier: a softmax over each document's mean embedding of hashed word and character n-grams.

Based on fastText: Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clickmill.llm.samples import Sample, SampleBound, sample_by_table
from clickmill.llm.text_batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    character_ngrams,
    softmax,
    split_words,
    text_udf,
)

THRESHOLD = 0.3
TRAINING_BOUND = SampleBound(rows=6_000, bytes=12 << 20)

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 18
# All repeated-word bigrams share this bucket, so repetition is detected regardless of the word.
_REPEATED_WORD_BUCKET = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and the output layer for classes 0 (low quality) and 1 (high quality)."""

    vectors: np.ndarray
    output: np.ndarray

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that each full text is high quality. Null or blank texts score 0.5."""
        # Averaging and the output layer are both linear, so tasks need only each bucket's two logits.
        return text_udf(
            partial(_score_texts, self.vectors @ self.output), "double", text_column
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    bound: SampleBound = TRAINING_BOUND,
) -> QualityModel:
    """Fit a model on a sample, limited by ``bound``, of documents that ``labels`` marks as high (1) or low (0) quality.

    Null ids and null labels are ignored, and duplicate texts count once. If there are no labels,
    every text scores 0.5.
    """
    return train(
        sample_by_table(docs, labels, label_column, id_column, text_column, bound)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, with all their columns. Duplicate rows are all kept or all dropped."""
    return docs.filter(model.score(text_column) >= threshold)


def train(
    sample: Sample,
    embedding_dim: int = 16,
    steps: int = 20_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train with SGD on cross-entropy loss, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, embedding_dim), np.float32)
    output_weights = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)).astype(
        np.float32
    )
    features = [
        _bag_of_ngrams(sample.texts[row : row + 1]) for row in range(len(sample.texts))
    ]
    steps = min(steps, 100 * len(features))
    for step, row in enumerate(rng.permutation(steps) % max(len(features), 1)):
        buckets, frequencies = features[row]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ bucket_embeddings
        logit_grads = softmax(doc_embedding @ output_weights)
        logit_grads[sample.labels[row]] -= 1
        logit_grads *= learning_rate * (1 - step / steps)
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, output_weights @ logit_grads
        )
        output_weights -= np.outer(doc_embedding, logit_grads)
    return QualityModel(embeddings, output_weights)


def _word_buckets(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hash buckets) for word unigrams, then for word bigrams."""
    hashes = words.hashes()
    shift = np.uint64(64 - _BUCKET_BITS)
    yield words.owners, (hashes >> shift).view(np.int64)
    bigrams = ((hashes[:-1] * HASH_MULTIPLIER + hashes[1:]) >> shift).view(np.int64)
    bigrams[hashes[:-1] == hashes[1:]] = _REPEATED_WORD_BUCKET
    is_same_text = words.owners[:-1] == words.owners[1:]
    yield words.owners[1:][is_same_text], bigrams[is_same_text]


def _bag_of_ngrams(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's distinct n-gram hash buckets and their relative frequencies."""
    words = split_words(text)
    word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    features = [(buckets, np.ones(len(buckets))) for _, buckets in _word_buckets(words)]
    features += [
        (buckets, word_counts[word_idx])
        for word_idx, buckets in character_ngrams(
            words.vocabulary, _NGRAM_SIZES, _BUCKET_BITS
        )
    ]
    buckets, counts = map(np.concatenate, zip(*features))
    unique_buckets, inverse_idx = np.unique(buckets, return_inverse=True)
    return unique_buckets.astype(np.int32), (
        np.bincount(inverse_idx, counts) / max(counts.sum(), 1)
    ).astype(np.float32)


def _score_texts(logits: np.ndarray, texts: pa.Array) -> pa.Array:
    """Score each text with the softmax of its mean logits. Each word's character n-grams are summed once per batch."""

    def sum_by_group(
        group_idx: np.ndarray, values: np.ndarray, n_groups: int
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(group_idx, column, n_groups) for column in values.T], axis=1
        )

    def get_logits_with_count(buckets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [logits.take(buckets, axis=0), np.ones(len(buckets), np.float32)]
        )

    words = split_words(texts)
    word_totals = np.zeros((len(words.vocabulary), 3))
    for word_idx, buckets in character_ngrams(
        words.vocabulary, _NGRAM_SIZES, _BUCKET_BITS
    ):
        word_totals += sum_by_group(
            word_idx, get_logits_with_count(buckets), len(word_totals)
        )
    text_totals = sum_by_group(
        words.owners, word_totals.take(words.codes, axis=0), len(texts)
    ).astype(float)
    for text_idx, buckets in _word_buckets(words):
        text_totals += sum_by_group(
            text_idx, get_logits_with_count(buckets), len(texts)
        )
    return pa.array(
        softmax(text_totals[:, :2] / np.maximum(text_totals[:, 2:], 1))[:, 1]
    )
