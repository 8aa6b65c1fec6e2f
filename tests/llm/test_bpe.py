"""Tests for BPE encoding and decoding, using the tokenizers package as the reference."""

from __future__ import annotations

import json
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmill.llm import bpe
from clickmill.llm.text_batches import code_points
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text

EDGE_CASE_FRAGMENTS = [*"aab  '’sSΣİé\u0301\x1c\x85\u2003\n.!19½中😀", "'ll", "</w>"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def reference_encodings(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encodings
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_round_trip_matches_reference_for_arbitrary_text(both, texts):
    vocabulary, tokenizer = both
    ids = vocabulary.encode_batch(pa.array(texts))
    assert list(
        zip(ids.to_pylist(), vocabulary.decode_batch(ids).to_pylist())
    ) == reference_encodings(tokenizer, texts)


def test_spark_round_trip_handles_edge_case_long_and_duplicate_rows(spark, both):
    vocabulary, tokenizer = both
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0),
        generate_text(0),
        generate_text(1, 30_000, "south"),
        "a" * 50_001,
        long_word,
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts])
    expected = reference_encodings(tokenizer, texts)
    assert_same_rows(
        bpe.round_trip(docs, vocabulary).select("ids", "decoded"), expected
    )
    assert_same_rows(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select("ids", "decoded"),
        expected,
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, both):
    vocabulary, tokenizer = both
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.encode(invalid_df, vocabulary).select("ids").first().ids
        == reference_encodings(tokenizer, ["a\ufffdb"])[0][0]
    )


def test_unknown_and_null_ids_are_skipped(spark, both):
    vocabulary, tokenizer = both
    df = spark.createDataFrame(
        [([300, None, -5, 10**6, 301],), (None,), ([],)], "ids array<int>"
    )
    assert_same_rows(
        bpe.decode(df, vocabulary).select("decoded"),
        [(tokenizer.decode([300, 301]),), ("",), ("",)],
    )


def test_splits_words_exactly_at_character_pairs_absent_from_all_tokens(both):
    vocabulary, tokenizer = both
    word = "theqzxjvkqthing"
    tokens = " ".join(tokenizer.get_vocab())
    starts = vocabulary.fragment_starts(code_points(word), np.array([0])).tolist()
    assert starts == [
        True,
        *(word[i - 1 : i + 1] not in tokens for i in range(1, len(word))),
    ]
    assert sum(starts) > 1


def test_rejects_unsupported_option_that_affects_token_ids(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(str(tmp_path / "tokenizer.json"))
