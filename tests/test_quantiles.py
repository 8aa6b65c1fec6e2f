"""Tests comparing exact quantiles with reference values computed by sorting in Python."""

from __future__ import annotations

import math
import random
import statistics
from fractions import Fraction

import pytest

from clickmill.operators.quantiles import exact_median, exact_quantiles
from tests.comparing import assert_same_rows
from tests.made_up import INFINITY, NAN, table

QUANTILE_PROBABILITIES = {
    f"per_mille_{n}": Fraction(n, 1000) for n in (0, 10, 200, 500, 999, 1000)
}
RNG = random.Random(0)
SAMPLES = {
    "single": [3.5],
    "mostly_tied": [1.0] * 80 + [float(n) for n in range(20)],
    "within_one_band": [1000 + n * 1e-9 for n in range(500)],
    "all_magnitudes": [
        RNG.choice([-1, 1]) * 10 ** RNG.uniform(-300, 300) for _ in range(999)
    ]
    + [0.0, -0.0],
}


@pytest.mark.parametrize("values", SAMPLES.values(), ids=SAMPLES)
def test_quantiles_and_median_are_exact(spark, values):
    df = table(
        spark,
        [(value,) for value in [*values, None, NAN, INFINITY, -INFINITY]],
        "x double",
    )
    expected_quantiles = {
        label: sorted(values)[max(math.ceil(probability * len(values)), 1) - 1]
        for label, probability in QUANTILE_PROBABILITIES.items()
    }

    actual_rows = exact_quantiles(df, ["x"], QUANTILE_PROBABILITIES).collect()
    assert {row.label: row.value for row in actual_rows} == expected_quantiles
    assert_same_rows(
        [(row.label, row.rows_above, row.n) for row in actual_rows],
        [
            (label, sum(value > quantile for value in values), len(values))
            for label, quantile in expected_quantiles.items()
        ],
    )
    assert exact_median(df, "x") == statistics.median(values)


def test_quantiles_are_computed_per_column_and_skip_all_null_columns(spark):
    df = table(
        spark,
        [(n, -n, None) for n in range(1, 11)],
        "up int, down bigint, blank double",
    )
    quantiles_df = exact_quantiles(df, df.columns, {"fifth": Fraction(1, 5)})
    assert_same_rows(
        quantiles_df.select("column", "value", "mean"),
        [("up", 2.0, 5.5), ("down", -9.0, -5.5)],
    )
    assert exact_median(df, "blank") is None
