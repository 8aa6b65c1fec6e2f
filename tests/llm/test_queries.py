"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickmill.llm import queries
from clickmill.llm.__main__ import main
from clickmill.llm.tables import read_table
from clickmill.session import materialize, run_concurrently
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents_df,
    labelled_corpus,
    generate_text,
    write_corpus,
)
from tests.made_up import INFINITY, NAN

DOCS, LABELS = labelled_corpus(200)
SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.predicted_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.quality_scores: SCORES_SCHEMA,
    queries.formatted_chats: "conv_id:bigint,part:bigint,n_turns:int,text:string",
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,ids:array<int>",
}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    invalid_vectors = [None, [NAN, 1.0], [INFINITY, 0.0], [None, 0.5]]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            *DOCS,
            *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)], -20),
        ],
        labels=[*LABELS, (-20, None, None)],
        embeddings=[
            (25 * n, vector)
            for n, vector in enumerate(
                [*invalid_vectors, *[[0.5, -0.3]] * 7, [-1.0, 0.01]], -2
            )
        ],
        pages=list(
            enumerate(
                [
                    None,
                    "",
                    "://",
                    "HTTP://A.Example.COM/en/",
                    "http://example.com",
                    "net/es/",
                ]
            )
        ),
    )


def test_empty_tables_return_no_rows_with_expected_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path)

    def check_query(query) -> None:
        result = query(spark, data_dir)
        assert (
            result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
            and not result.collect()
        )

    run_concurrently(spark, [partial(check_query, query) for query in EXPECTED_SCHEMAS])


@pytest.mark.parametrize("data", ["sample_data", "odd_corpus"])
def test_queries_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql_by_query = {
        queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
        queries.quality_verdicts: queries.TEXT_STATISTICS_SQL,
        queries.source_mix: queries.SOURCE_SIZES_SQL,
        queries.url_verdicts: queries.FITTING_RULES_SQL,
    }
    results = run_concurrently(
        spark, [partial(query, spark, data_dir) for query in sql_by_query]
    )
    for result, sql in zip(results, sql_by_query.values()):
        assert_agrees_with_sql(result, data_dir, sql)


def test_cli_runs_query_by_name(spark, odd_corpus, tmp_path):
    main(["url_verdicts", odd_corpus, f"{tmp_path}/verdicts"], spark)
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 6


def test_token_digests_match_tokenizers_library(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for row in read_table(spark, odd_corpus, "documents").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert_same_rows(queries.token_digests(spark, odd_corpus), expected)


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "least"),
    [
        (queries.predicted_languages, "documents", "lang_pred = lang", 0.98),
        (queries.quality_scores, "labels", "predicted = quality", 0.99),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.97),
    ],
)
def test_held_out_accuracy_on_sample_tables(spark, query, truth, is_right, least):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labelled_predictions = query(spark, data_dir).join(
        read_table(spark, data_dir, truth), "doc_id"
    )
    rows = labelled_predictions.selectExpr(
        "doc_id", "held_out", f"{is_right} AS is_right"
    ).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    held_out = [row.is_right for row in rows if row.held_out]
    assert sum(held_out) >= least * len(held_out)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    docs = [
        (doc_id, text, "wrong" if is_held_out(doc_id) else lang, None)
        for doc_id, text, lang, _ in DOCS[:40]
    ]
    labels = [
        (doc_id, *(label ^ is_held_out(doc_id) for label in doc_labels))
        for doc_id, *doc_labels in LABELS
    ]
    original_dir = write_corpus(
        tmp_path_factory.mktemp("true"), documents=DOCS[:40], labels=LABELS
    )
    mislabelled_dir = write_corpus(
        tmp_path_factory.mktemp("false"), documents=docs, labels=labels
    )
    for query in (
        queries.predicted_languages,
        queries.toxicity_scores,
        queries.quality_scores,
    ):
        assert_same_rows(query(spark, original_dir), query(spark, mislabelled_dir))


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    near_duplicates = [
        (1000 + doc_id, f"{text} again", *rest) for doc_id, text, *rest in DOCS[:20]
    ]
    docs = make_documents_df(
        spark,
        [
            *DOCS,
            *near_duplicates,
            DOCS[1],
            (2000, None),
            (2001, ""),
            (None, generate_text(5000)),
        ],
    )
    id_counts, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, odd_corpus))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    non_toxic_ids = [doc_id for doc_id, _, toxic in LABELS if not toxic]
    clean_ids = [doc_id for doc_id, quality, toxic in LABELS if quality and not toxic]
    for name, expected_ids in (
        ("toxicity", non_toxic_ids),
        ("quality_classifier", clean_ids),
    ):
        assert id_counts[name] == Counter(
            [
                *expected_ids,
                *(1000 + doc_id for doc_id in expected_ids if doc_id < 20),
                1,
                2000,
                2001,
                None,
            ]
        )
    assert id_counts["near_duplicates"] == Counter([*clean_ids, 2000, 2001, None])
    assert (
        set(id_counts["source_mixing"]) < {*clean_ids, None}
        and max(id_counts["source_mixing"].values()) == 3
    )
    assert id_counts["bpe"] == id_counts["source_mixing"]
