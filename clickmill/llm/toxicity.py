"""Toxicity classifier: a linear model over character n-grams scaled by their naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Counts are log-scaled but not normalized by
text length, and the weights are sparse, so a single insult is as detectable in a long text as in a short one.
An n-gram that also occurs in clean texts contributes only above its expected count for a text of that length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from clickmill.llm.samples import Sample, SampleBound, sample_by_table
from clickmill.llm.text_batches import character_ngrams, iter_chunks, sigmoid, text_udf

THRESHOLD = 0.5
TRAINING_BOUND = SampleBound(rows=12_000, bytes=24 << 20)

_NGRAM_SIZES = (4, 5, 6, 8)
_BUCKET_BITS = 22
_COUNTING_BYTES = 1 << 17
_SMOOTHING = 0.25
# Word occurrences are bursty, so counts are compared with this multiple of the expected count in clean text.
_CHANCE_MARGIN = 12
_PENALTY_L1, _PENALTY_L2 = 3.0, 1.0
_STEPS = 400


class _SparseCounts(NamedTuple):
    """A sparse document-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def beyond_chance(
        self, clean_rates: np.ndarray, lengths: np.ndarray
    ) -> _SparseCounts:
        """Normalize each count by its clean-text baseline, then apply sublinear scaling (1 + log)."""
        baseline = _CHANCE_MARGIN * clean_rates[self.features] * lengths[self.rows]
        return self._replace(
            values=np.maximum(1 + np.log(self.values / (1 + baseline)), 0)
        )

    def times(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features] * self.values, num_texts)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier over the hash buckets of the selected n-grams.

    Each bucket stores its coefficient times its log-count ratio, and its frequency per character of clean text.
    """

    buckets: np.ndarray
    weights: np.ndarray
    clean_rates: np.ndarray
    bias: float

    def score(self, text_column: str = "text") -> Column:
        """Return each full text's toxicity probability, ignoring case. Null or empty texts use only the bias."""
        return text_udf(self.score_batch, "double", text_column)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` for an in-memory Arrow array."""
        counts = _count_features(texts, self._feature_of).beyond_chance(
            self.clean_rates, _text_lengths(texts)
        )
        return pa.array(sigmoid(counts.times(self.weights, len(texts)) + self.bias))

    @cached_property
    def _feature_of(self) -> np.ndarray:
        return _build_feature_index(self.buckets)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    bound: SampleBound = TRAINING_BOUND,
) -> ToxicityModel:
    """Fit a model on a sample, limited by ``bound``, of the documents labeled toxic (1) or clean (0) in ``labels``.

    Null ids and null labels are ignored, and texts are deduplicated. If there are no labels,
    every text scores slightly below the threshold, so an untrained model rejects nothing.
    """
    return train(
        sample_by_table(docs, labels, label_column, id_column, text_column, bound)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Duplicates are kept or dropped together."""
    return docs.filter(model.score(text_column) < threshold)


def train(sample: Sample, max_features: int = 2048) -> ToxicityModel:
    """Scale the ``max_features`` most discriminative n-grams and fit a logistic regression on them."""
    is_toxic = sample.labels == 1
    buckets, ratios = _select_discriminative_ngrams(
        sample.texts.filter(is_toxic), sample.texts.filter(~is_toxic), max_features
    )
    feature_index = _build_feature_index(buckets)
    chunk_counts = [np.zeros((3, 0), int)]
    row_offset = 0
    for texts in iter_chunks(sample.texts):
        counts = _count_features(texts, feature_index)
        chunk_counts.append(counts._replace(rows=counts.rows + row_offset))
        row_offset += len(texts)
    counts = _SparseCounts(*map(np.concatenate, zip(*chunk_counts)))
    lengths = _text_lengths(sample.texts)
    clean_counts = np.bincount(
        counts.features, counts.values * ~is_toxic[counts.rows], len(buckets)
    )
    clean_rates = clean_counts / max(lengths[~is_toxic].sum(), 1)
    weights, bias = _fit_logistic_regression(
        counts.beyond_chance(clean_rates, lengths), ratios, is_toxic
    )
    is_nonzero = weights != 0
    return ToxicityModel(
        buckets[is_nonzero],
        (weights * ratios)[is_nonzero],
        clean_rates[is_nonzero],
        bias,
    )


def _count_features(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> _SparseCounts:
    """Count n-gram features per text. Without ``feature_index``, every hash bucket is a feature."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[\t-\r]", " ")
    packed_keys = []
    for text_indices, buckets in character_ngrams(
        normalized, _NGRAM_SIZES, _BUCKET_BITS
    ):
        features = buckets if feature_index is None else feature_index[buckets]
        in_vocab = np.flatnonzero(features >= 0)
        packed_keys.append(
            text_indices[in_vocab].astype(np.int64) << _BUCKET_BITS | features[in_vocab]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return _SparseCounts(*np.divmod(unique_keys, 1 << _BUCKET_BITS), counts)


def _text_lengths(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy()


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    feature_index = np.full(
        1 << _BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1)
    )
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _select_discriminative_ngrams(
    toxic: pa.Array, clean: pa.Array, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most toxicity-indicative buckets that occur in multiple toxic texts, and their log-count ratios."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for class_counts, texts in zip(counts, (toxic, clean)):
        for chunk in iter_chunks(texts, _COUNTING_BYTES):
            np.add.at(class_counts, _count_features(chunk).features, np.float32(1))
    totals = counts.sum(axis=1, dtype=float) + _SMOOTHING * max(
        np.count_nonzero(counts.any(axis=0)), 1
    )
    buckets = np.flatnonzero(counts[0] > 1)
    toxic_counts, clean_counts = counts[:, buckets] + _SMOOTHING
    ratios = np.log(toxic_counts / totals[0]) - np.log(clean_counts / totals[1])
    scores = toxic_counts * (ratios + np.expm1(-ratios)) * np.sign(ratios)
    top_indices = np.argsort(-scores, kind="stable")[:max_features]
    top_indices = top_indices[scores[top_indices] > 0]
    return buckets[top_indices], ratios[top_indices]


def _fit_logistic_regression(
    counts: _SparseCounts, ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights with an elastic net penalty, and a bias, using full-batch projected AdaGrad.

    A clean pseudo-observation with no features keeps the bias finite and negative when there is no data.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    grad_sq_sum = np.full(len(ratios), 1e-6)
    bias_grad_sq_sum = 1e-6
    for _ in range(_STEPS):
        errors = (
            sigmoid(counts.times(weights * ratios, len(is_toxic)) + bias) - is_toxic
        )
        grad = ratios * np.bincount(
            counts.features, errors[counts.rows] * counts.values, len(ratios)
        )
        grad += _PENALTY_L2 * weights + _PENALTY_L1
        bias_grad = errors.sum() + sigmoid(bias)
        grad_sq_sum = grad_sq_sum + grad**2
        bias_grad_sq_sum = bias_grad_sq_sum + bias_grad**2
        weights = np.maximum(weights - 0.3 * grad / np.sqrt(grad_sq_sum), 0)
        bias -= 2 * bias_grad / np.sqrt(bias_grad_sq_sum)
    return weights, float(bias)
