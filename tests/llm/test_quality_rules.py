"""Tests for text statistics (against hand-computed values) and robust estimates (against exhaustive subset search)."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm.quality_rules import STATISTICS, apply_quality_rules, text_statistics
from clickmill.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    with_robust_distance,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, as_junk, make_documents_df, generate_text
from tests.made_up import table

EXPECTED_BY_TEXT = {
    None: (0, 0, 0, 0, 0),
    " \n \n": (0, 0, 0, 0, 0),
    "a a a": (3, 3, 0, 0, 0),
    "a a a a": (4, 4, 0, 0, 4),
    "a b c x a b c a b cc": (10, 11, 0, 0, 6),
    "<ž😀>\x0b#\u00a0|": (2, 7, 4, 0, 0),
    "x\ny\nx\n\n\nx \nx": (5, 5, 0, 2, 0),
    "on and " * 50_000 + "off": (100_001, 250_003, 0, 0, 100_000),
}


def test_text_statistics_match_hand_computed_values(spark):
    stats = text_statistics(
        make_documents_df(spark, enumerate(EXPECTED_BY_TEXT)), [F.col("doc_id")]
    )
    expected = [
        (doc_id, *counts) for doc_id, counts in enumerate(EXPECTED_BY_TEXT.values())
    ]
    assert_same_rows(stats.select("doc_id", *STATISTICS), expected)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_robust_distance_uses_minimum_covariance_determinant_per_group(spark):
    rng = np.random.default_rng(0)
    ridge = np.eye(2) * 0.1**2
    groups = {}
    for name, slope in (("rising", 1), (None, -1)):
        x = np.append(np.linspace(-2, 2, 9), [1.0, 1.2, 0.8])
        residuals = np.append(rng.normal(0, 0.1, 9), [-2.0, -2.5, -3.0])
        groups[name] = np.column_stack([x, slope * x + residuals])

    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    expected = []
    for points in groups.values():
        subsets = [points[list(indices)] for indices in combinations(range(12), 9)]
        best_subset = min(
            subsets,
            key=lambda subset: np.linalg.det(np.cov(subset.T, bias=True) + ridge),
        )
        deviations = points - best_subset.mean(axis=0)
        covariance = np.cov(best_subset.T, bias=True) * consistency_factor + ridge
        expected += (
            (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1).tolist()
        )

    rows = [(name, *point) for name, points in groups.items() for point in points] + [
        ("rising", 99.0, 0.0)
    ]
    points = table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "n int, name string, a double, b double",
    )
    result = (
        with_robust_distance(
            points, F.struct("name"), {"a": 0.1, "b": 0.1}, F.col("a") < 50
        )
        .orderBy("n")
        .collect()
    )
    assert [row.distance for row in result] == pytest.approx([*expected, None])


def test_detects_outliers_per_language_and_source(spark):
    clean = [(n, generate_text(n, 80 + 5 * n), "north", None) for n in range(40)] + [
        (40, generate_text(0, 5000), "north", None)
    ]
    markup_rows = [
        (n, as_junk(generate_text(n), 0), None, "tables") for n in range(100, 120)
    ]
    outliers = [
        (n, as_junk(generate_text(n), 0), "north", None) for n in range(200, 208)
    ] + [(208, generate_text(0), None, "tables")]
    singletons = [
        (None, as_junk(generate_text(0), 0), "south", "rare"),
        (300, generate_text(0, 50), "east", "rare"),
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 49), as_junk(generate_text(0), 2)]
    base_failures = [(n, text, "north", None) for n, text in enumerate(texts, 400)]
    valid_rows = [*clean, *clean[:3], *markup_rows, *singletons]

    result = apply_quality_rules(
        make_documents_df(spark, [*valid_rows, *outliers, *base_failures])
    )
    cases = (
        (valid_rows, False, True),
        (outliers, False, False),
        (base_failures, True, False),
    )
    expected = [(row[0], *flags) for rows, *flags in cases for row in rows]
    assert_same_rows(result.select("doc_id", "base_failed", "kept"), expected)
