"""Tests for source mixing targets (against hand-computed values) and sampling (against a full sort per source)."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clickmill.llm import source_mixing as mixing
from clickmill.llm.frames import uniform
from clickmill.llm.queries import build_mix_plan, mix_targets
from clickmill.session import materialize, setting
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, as_junk, make_documents_df, generate_text
from tests.made_up import NAN, table

SOURCES_SCHEMA = "source string, source_size bigint, weight double"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "ｚ", "😀", None]
    weighted = mixing.with_round_robin_weights(
        table(spark, [(name,) for name in names[::-1]], "source string"), (5, 2, 1)
    )
    assert_same_rows(weighted, zip(names, [5, 2, 1, 5, 2, 1, 5, 2]))


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 0, 1.0),
        ("d", 500, 3.0),
        (None, 300, 1.0),
        ("f", 100, None),
    ]
    targets = mixing.with_targets(table(spark, sources, SOURCES_SCHEMA)).select(
        "source", "target"
    )
    assert_same_rows(
        targets,
        [
            ("a", 30.0),
            ("b", 270.0),
            ("c", 0.0),
            ("d", 525.0),
            (None, 175.0),
            ("f", 0.0),
        ],
    )


def test_takes_full_epochs_then_fills_remainder_by_lowest_sampling_key(spark):
    sources = ["hot", "hot", "hot", None, "a", "z"]
    rows = [
        (n, generate_text(n, 5 + n % 40), None, sources[n % 6]) for n in range(240)
    ] + [(240, generate_text(0, 20), None, "tiny")]
    rows += [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 300)] + [
        (400, None, None, "void")
    ]
    with setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        plan = build_mix_plan(make_documents_df(spark, rows))
        result = (
            plan.withColumn(
                "key", -F.log(uniform("digest", F.lit(0))) / F.col("quality")
            )
            .orderBy("key")
            .collect()
        )

    assert len(result) == len(rows)
    for source in {row.source for row in result} - {"void"}:
        source_rows = [row for row in result if row.source == source and row.size]
        epochs, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
        cumulative_sizes = [0, *accumulate(row.size for row in source_rows)]
        n_sampled = min(
            range(len(cumulative_sizes)),
            key=lambda count: abs(cumulative_sizes[count] - remainder),
        )
        assert [row.copies for row in source_rows] == [epochs + 1] * n_sampled + [
            epochs
        ] * (len(source_rows) - n_sampled)
    assert {row.copies for row in result} == {0, 1, 2, 3}
    assert all(
        row.taken == row.copies * row.size and (row.size or not row.copies)
        for row in result
    )
    assert_same_rows(
        build_mix_plan(make_documents_df(spark, rows[::-1]).repartition(5)), plan
    )


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs = make_documents_df(spark, [(n, "one", None, "s") for n in range(3000)])
    doc_stats = mixing.measure_documents(
        docs, F.get(F.lit([4.0, 1.0, NAN]), (F.col("doc_id") % 3).cast("int"))
    )
    targets = mixing.with_targets(
        mixing.source_sizes(doc_stats).withColumn("weight", F.lit(1)), share=0.1
    )
    sample_counts = Counter(
        row.doc_id % 3
        for row in mixing.plan_mix(doc_stats, targets).filter("copies = 1").collect()
    )
    assert (
        sample_counts.total() == 300
        and 2.5 < sample_counts[0] / sample_counts[1] < 5.5
        and sample_counts[2] < 5
    )


def test_low_quality_text_gets_lower_weight_than_prose_of_any_length(spark):
    texts = [
        generate_text(0),
        generate_text(0, 20_000),
        as_junk(generate_text(0), 0),
        as_junk(generate_text(0), 2),
        None,
    ]
    doc_stats = mixing.measure_documents(make_documents_df(spark, enumerate(texts)))
    weights = [row.quality for row in doc_stats.orderBy("doc_id").collect()]
    assert min(weights[:2]) > max(weights[2:]) and weights[-1] == mixing.MIN_QUALITY


def test_mix_upsamples_full_rows_and_deduplicates_input(spark):
    small = (None, "one two", "north", "a")
    large = (2, generate_text(0, 98), None, None)
    docs = make_documents_df(spark, [small, small, large, (3, "", None, "a")])
    assert_same_rows(
        mixing.mix_documents(docs, mix_targets),
        make_documents_df(spark, [small] * 3 + [large]),
    )


@pytest.mark.parametrize(
    ("quality", "seed"), [(None, 0), ("nullif(doc_id % 5, 3) + length(lang)", 7)]
)
def test_mix_document_counts_match_plan(spark, quality, seed):
    sources = ["hot", "hot", "hot", None, "a", "z"]
    quality = quality and F.expr(quality)
    rows = [
        (n or None, generate_text(n, 5 + n % 40), "north", sources[n % 6])
        for n in range(240)
    ]
    rows += [(n, text, "north", "a") for n, text in enumerate(EDGE_CASE_TEXTS, 300)] + [
        (400, None, "north", "void")
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            *[(doc_id, text, "east", source) for doc_id, text, _, source in rows[:30]],
        ],
    )
    doc_stats = mixing.measure_documents(docs, quality)
    plan = mixing.plan_mix(doc_stats, mix_targets(mixing.source_sizes(doc_stats)), seed)
    mixed = mixing.mix_documents(docs, mix_targets, quality, seed)
    assert_same_rows(
        mixed.groupBy("doc_id").count(),
        plan.filter("copies > 0").select("doc_id", "copies"),
    )


def test_mix_does_not_shuffle_text(spark, capsys):
    docs = materialize(
        make_documents_df(
            spark, [(n, generate_text(n), None, str(n % 3)) for n in range(9)]
        )
    )
    mixing.mix_documents(docs, mix_targets).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange")
        == plan.count("BroadcastExchange")
        == plan.count("array_distinct")
        == 1
    )
