"""Language identification with a small byte-level convolutional network, trained in NumPy.

The network embeds the bytes of a fixed-length window, applies convolution filters of several widths,
max-pools each filter's activations, and predicts the language with a softmax. Each text is split into
enough windows to cover it, and their probabilities are averaged, weighted by letter count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from clickmill.llm.frames import with_struct_fields
from clickmill.llm.samples import Sample, SampleBound, sample_by_column
from clickmill.llm.text_batches import positions_within_runs, softmax, text_udf

UNDETERMINED = "und"
TRAINING_BOUND = SampleBound(rows=8_000, bytes=16 << 20)
WINDOW_BYTES = 128

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Bytes that count toward a window's weight: ASCII letters and the lead bytes of non-ASCII characters.
_IS_LETTER_BYTE = np.array(
    [
        chr(byte).isalpha() if byte < 0x80 else 0xC0 <= byte < _PADDING
        for byte in range(256)
    ]
)
_LETTER = regex.compile(r"\p{L}")
_WINDOWS_PER_BATCH = 64


class Network(NamedTuple):
    """Network weights. Filters of all widths share one matrix, with narrower filters zero-padded at the end."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embeddings.shape[1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        spans, patches, activations = self._convolve(windows)
        pooled, logit_grads = self._classify(activations.max(axis=0))
        logit_grads[np.arange(len(windows)), labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = (logit_grads @ self.output.T) * (pooled > 0)
        max_idx = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        embedding_grads = np.zeros_like(self.embeddings)
        byte_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, embedding_grads.shape[1]
        )
        for dimension, grads in enumerate(byte_grads.T):
            embedding_grads[:, dimension] = np.bincount(
                spans[max_idx].ravel(), grads, len(embedding_grads)
            )
        filter_grads = np.einsum("wfp,wf->pf", patches[max_idx], pooled_grads)
        return Network(
            embedding_grads,
            filter_grads,
            pooled_grads.sum(axis=0),
            pooled.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte spans, their embeddings and the filter activations, indexed by position and window."""
        spans = sliding_window_view(windows.T, self.width, axis=0)
        patches = self.embeddings.take(spans, axis=0).reshape(-1, len(self.filters))
        shape = *spans.shape[:2], -1
        return spans, patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        return pooled, softmax(pooled @ self.output + self.output_bias)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text in the batch."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(_has_letter(texts))
        if self.languages and len(valid_idx):
            weighted_probs = np.zeros((len(valid_idx), len(self.languages)))
            for text_idx, windows in _iter_window_batches(
                texts.take(valid_idx), self.network.width
            ):
                letter_counts = _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True)
                np.add.at(
                    weighted_probs,
                    text_idx,
                    self.network.probabilities(windows) * letter_counts,
                )
            predictions[valid_idx] = np.array(self.languages, object)[
                weighted_probs.argmax(axis=1)
            ]
            scores[valid_idx] = weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    bound: SampleBound = TRAINING_BOUND,
) -> LanguageModel:
    """Fit a model on a sample of the documents, balanced across languages and limited by ``bound``.

    Null labels and texts with no letters are ignored, and duplicate texts count once.
    """
    return train(sample_by_column(docs, label_column, text_column, bound))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, replacing any columns with those names.

    Texts are never truncated. Null texts and texts with no letters get ``und`` with score 0, as do
    all texts if the model has no languages. Ties go to the language that sorts first.
    """
    return with_struct_fields(
        docs,
        text_udf(model.predict_batch, "lang_pred string, score double", text_column),
    )


def train(
    sample: Sample,
    widths: tuple[int, ...] = (1, 2, 3, 4),
    filters_per_width: int = 16,
    embedding_dim: int = 8,
    steps: int = 1500,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Train with Adam on windows sampled evenly across languages. About half are truncated to simulate short texts."""
    has_letter = _has_letter(sample.texts)
    languages, labels = np.unique(sample.labels[has_letter], return_inverse=True)
    rng = np.random.default_rng(seed)
    filter_mask = (
        np.arange(max(widths) * embedding_dim)[:, None]
        < np.repeat(widths, filters_per_width) * embedding_dim
    )
    network = Network(
        rng.standard_normal((256, embedding_dim), np.float32),
        rng.standard_normal(filter_mask.shape, np.float32)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0), dtype=np.float32),
        np.zeros(filter_mask.shape[1], np.float32),
        np.zeros((filter_mask.shape[1], len(languages)), np.float32),
        np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return LanguageModel(tuple(languages), network)

    text_idx, windows = map(
        np.concatenate,
        zip(*_iter_window_batches(sample.texts.filter(has_letter), network.width)),
    )
    labels = labels[text_idx]
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in enumerate(
        rng.choice(len(windows), (steps, _WINDOWS_PER_BATCH), p=sampling_probs), start=1
    ):
        lengths = rng.integers(2 * network.width, 2 * WINDOW_BYTES, (len(batch), 1))
        inputs = np.where(np.arange(WINDOW_BYTES) < lengths, windows[batch], _PADDING)
        grads = network.gradients(inputs, labels[batch])
        grads.filters[~filter_mask] = 0
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return LanguageModel(tuple(languages), network)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_LETTER.search(text) is not None for text in texts.to_pylist()], bool
    )


def _iter_window_batches(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, padded windows). Windows overlap so every ``width``-byte span fits within one."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    stride = WINDOW_BYTES - width + 1
    padding = bytes([_PADDING]) * WINDOW_BYTES
    sizes = np.array([len(text) for text in encoded])
    window_counts = -(-sizes // stride)
    text_idx = np.repeat(np.arange(len(sizes)), window_counts)
    starts = (np.cumsum(sizes + len(padding)) - sizes - len(padding))[
        text_idx
    ] + positions_within_runs(window_counts) * stride
    all_windows = sliding_window_view(
        np.frombuffer(padding.join([*encoded, b""]), np.uint8), WINDOW_BYTES
    )
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        yield text_idx[batch], all_windows[starts[batch]]
