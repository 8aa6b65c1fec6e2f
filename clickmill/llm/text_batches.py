"""Helpers for running NumPy code on batches of full texts, including word and n-gram hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.frames import sanitize_text

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 128
_CHARACTERS_PER_CHUNK = 1 << 16


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_column: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in bounded chunks. It never receives nulls and must return one value per text.

    ``func`` is serialized to the executors along with its closure, so anything it references must be bounded in size.
    Spark keeps several off-heap copies of each Arrow batch, so this sets a small batch size on the session
    unless one is already configured. The batch size doesn't affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_bytes))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text_column))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices, each exceeding ``chunk_bytes`` by at most the size of its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return (texts[start:stop] for start, stop in pairwise([*chunk_starts, len(texts)]))


class TokenizedTexts(NamedTuple):
    """A batch's words in order: ``owners`` holds each word's text index, and ``codes`` its index in ``vocabulary``."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word)
    return TokenizedTexts(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def word_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's text index and 64-bit hash. A text under ``size`` words is one n-gram, unless it has no words."""
    words = split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    padded_indices = np.arange(len(words.owners)) + words.owners * (size - 1)
    padded = np.zeros(len(padded_indices) + len(texts) * (size - 1), np.uint64)
    padded[padded_indices] = words.hashes()
    is_ngram_start = (
        positions_within_runs(word_counts)
        <= np.maximum(word_counts - size, 0)[words.owners]
    )
    starts = padded_indices[is_ngram_start]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        hashes = (hashes + padded[starts + offset]) * HASH_MULTIPLIER
    return words.owners[is_ngram_start], hashes


def character_ngrams(
    texts: pa.Array, sizes: Sequence[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each character n-gram's text index and hash bucket in bounded chunks. Texts are padded with a space at each end."""
    chars = code_points(" " + "  ".join(texts.to_numpy(zero_copy_only=False)) + " ")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy() + 2
    )
    for start in range(0, len(text_indices), _CHARACTERS_PER_CHUNK):
        hashes = np.zeros(_CHARACTERS_PER_CHUNK, np.uint64)
        for size in range(1, max(sizes) + 1):
            ngram_ends = slice(
                start + size - 1, start + size - 1 + _CHARACTERS_PER_CHUNK
            )
            hashes = (
                hashes[: len(chars[ngram_ends])] + chars[ngram_ends]
            ) * HASH_MULTIPLIER
            if size in sizes:
                in_same_text = (
                    text_indices[start : start + len(hashes)]
                    == text_indices[ngram_ends]
                )
                yield text_indices[ngram_ends][in_same_text], (
                    hashes[in_same_text] >> np.uint64(64 - bits)
                ).view(np.int64)


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate non-negative integers by sorting, which is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
