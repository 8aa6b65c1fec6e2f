"""Byte-pair encoding by forced-boundary splitting, and decoding, for byte-level ``tokenizer.json`` files.

A merge can only build a token of the vocabulary. So if two bytes are neighbours in no token, no merge
can ever join them, and a word may be cut between them before any merging. The fragments are encoded
independently, all those of a batch side by side, and concatenated.

The file's own normaliser and pre-tokenizer are run by the ``tokenizers`` package, whose Unicode tables
define them. Cutting, merging and the lookup of tokens happen here.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickmill.llm.frames import with_struct_fields
from clickmill.llm.text_batches import (
    ARROW_BATCH_BYTES,
    code_points,
    iter_chunks,
    text_udf,
)

# Larger batches have a lower proportion of distinct words, so deduplication saves more work.
_BATCH_BYTES = 2 * ARROW_BATCH_BYTES
_DECODE_BATCH_ROWS = 128
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A byte-level BPE tokenizer. Each byte and each special token is represented internally as one character."""

    def __init__(self, path: str):
        """Load a tokenizer file. Raise ``ValueError`` for unsupported options that would affect token IDs."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = pa.array(
            sorted(vocab | special_tokens, key=(vocab | special_tokens).get)
        )
        stages_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.stages = Tokenizer.from_str(json.dumps(stages_config))

        placeholder_start = max(map(ord, ByteLevel.alphabet())) + 1
        self.stand_ins = {
            token: chr(codepoint)
            for codepoint, token in enumerate(special_tokens, placeholder_start)
        }
        self.inner_ids, self.final_ids = (
            np.array(
                [
                    *(
                        vocab.get(chr(codepoint) + suffix, -1)
                        for codepoint in range(placeholder_start)
                    ),
                    *special_tokens.values(),
                ],
                np.int32,
            )
            for suffix in ("", word_suffix)
        )
        self.joinable = np.zeros((len(self.inner_ids),) * 2, bool)
        for left, right in {
            pair
            for token in vocab
            for pair in pairwise(token.removesuffix(word_suffix))
        }:
            self.joinable[ord(left), ord(right)] = True

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) > rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError("A merge is listed before one that builds its parts.")

    def fragment_starts(
        self, codepoints: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of fragment starts: bytes that begin a word or never follow the previous byte in any token."""
        is_start = np.append(True, ~self.joinable[codepoints[:-1], codepoints[1:]])
        is_start[word_starts] = True
        return is_start

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text in the batch as a list of token IDs."""
        if self._ignores_white_space:
            return _encode_and_concat(
                pc.ascii_split_whitespace(texts), self._encode_chunks
            )
        return self._encode_chunks(texts)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text. If no decoder is configured, join the tokens with spaces."""
        batch_starts = range(0, max(len(ids), 1), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            self._decode(ids[start : start + _DECODE_BATCH_ROWS])
            for start in batch_starts
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        input_offsets = np.cumsum(np.append(0, pc.list_value_length(ids).fill_null(0)))
        offsets = input_offsets - np.searchsorted(
            np.flatnonzero(~in_vocab), input_offsets
        )
        tokens = pa.ListArray.from_arrays(offsets, self.tokens.take(flat_ids[in_vocab]))
        if self.stages.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            (self.stages.decoder.decode(row_tokens.as_py()) for row_tokens in tokens),
            pa.string(),
        )

    def _encode_chunks(self, texts: pa.Array) -> pa.Array:
        word_batches = (
            map(self._words_of, chunk.to_numpy(zero_copy_only=False))
            for chunk in iter_chunks(texts)
        )
        words = pa.concat_arrays(
            pa.array(word_lists, pa.list_(pa.string())) for word_lists in word_batches
        )
        return _encode_and_concat(
            words,
            lambda distinct: pa.concat_arrays(
                map(self._encode_words, iter_chunks(distinct))
            ),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        offsets = np.cumsum(np.append(0, pc.utf8_length(words)))
        codepoints = code_points("".join(words.to_numpy(zero_copy_only=False)))
        symbols = self.inner_ids[codepoints]
        symbols[offsets[1:] - 1] = self.final_ids[codepoints[offsets[1:] - 1]]
        self._merge_fragments(symbols, self.fragment_starts(codepoints, offsets[:-1]))
        token_positions = np.flatnonzero(symbols >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, offsets), symbols[token_positions]
        )

    def _merge_fragments(self, symbols: np.ndarray, is_start: np.ndarray) -> None:
        """Apply each fragment's lowest-rank merge in place until none remain. Consumed symbols are set to -1."""
        positions = np.arange(len(symbols))
        ranks = np.full(len(symbols), -1, np.int32)
        while len(positions):
            ranks[np.roll(is_start, -1)] = _NO_MERGE
            unranked_idx = np.flatnonzero(ranks < 0)
            pair_keys = (
                symbols[positions[unranked_idx]].astype(np.int64) << 32
                | symbols[positions[unranked_idx + 1]]
            )
            pair_ranks = self.pairs.get_indexer(pair_keys)
            ranks[unranked_idx] = np.where(pair_ranks < 0, _NO_MERGE, pair_ranks)

            start_idx = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, start_idx),
                np.diff(start_idx, append=len(positions)),
            )
            is_active = min_ranks != _NO_MERGE
            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # When occurrences of a pair overlap, as in "aaa", merge every other one from left to right.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]

            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self.merged_ids[ranks[merge_idx]],
                -1,
            )
            ranks[merge_idx - 1] = ranks[merge_idx] = -1
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            is_start = is_start[is_active]

    @cached_property
    def _words_of(self) -> Callable[[str], list[str]]:
        """A function that extracts special tokens first, then normalizes and splits the remaining text into words."""
        normalize = (
            str
            if self.stages.normalizer is None
            else self.stages.normalizer.normalize_str
        )
        pre_tokenize = self.stages.pre_tokenizer.pre_tokenize_str
        special_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.stand_ins, key=len, reverse=True))) or '(?!)'})"
        )

        def split_words(text: str) -> list[str]:
            words = []
            for part in special_re.split(text):
                words += self.stand_ins.get(part) or [
                    word for word, _ in pre_tokenize(normalize(part))
                ]
            return words

        return split_words

    @cached_property
    def _ignores_white_space(self) -> bool:
        """Whether whitespace is only a word delimiter, making it safe to split on before pre-tokenization."""
        is_delimiter = all(
            self._words_of(f"a{space}b") == ["a", "b"] for space in string.whitespace
        )
        return is_delimiter and all(
            token.split() == [token] for token in self.stand_ins
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, replacing any existing column of that name.

    No special tokens are added and no truncation or padding is applied. Special tokens already in the text map to
    their IDs. Null or empty text yields no IDs. All rows are encoded, including duplicates, without a shuffle.
    """
    return docs_df.withColumn(
        "ids",
        text_udf(vocabulary.encode_batch, "array<int>", text_column, _BATCH_BYTES),
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Add or replace a ``decoded`` text column. Null and unknown IDs are skipped; rows with no IDs decode to ''."""

    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode_batch(ids)

    return df.withColumn("decoded", F.arrow_udf(decode_ids, "string")(ids_column))


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to avoid sending the IDs to the JVM and back."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode_batch(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs_df,
        text_udf(
            encode_and_decode,
            "ids array<int>, decoded string",
            text_column,
            _BATCH_BYTES,
        ),
    )


def _encode_and_concat(
    part_lists: pa.Array, encode_parts: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once, then concatenate the token IDs for each list of parts."""
    parts = part_lists.flatten().dictionary_encode()
    if not len(parts):
        return pa.array([[]] * len(part_lists), pa.list_(pa.int32()))
    ids = encode_parts(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(part_lists.offsets), ids.values)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = any(
        step.get("type") == "ByteLevel"
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    )
    if model["type"] != "BPE" or not is_byte_level:
        raise ValueError("The tokenizer is no byte-level BPE.")
    options = [(model, ("dropout", "continuing_subword_prefix", "ignore_merges"))]
    options += [
        (token, ("single_word", "lstrip", "rstrip", "normalized"))
        for token in config["added_tokens"]
    ]
    if unsupported := sorted(
        {name for section, names in options for name in names if section.get(name)}
    ):
        raise ValueError(
            f"These tokenizer options aren't supported: {', '.join(unsupported)}."
        )
