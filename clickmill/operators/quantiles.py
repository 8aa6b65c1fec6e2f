"""Exact quantiles without a global sort or collecting all values on one node.

Spark's exact percentile holds every distinct value in one task. This module counts each distinct value
and sums the counts into narrow logarithmic buckets, whose number is bounded by the range of a double.
Cumulative counts locate the bucket of each target rank, and only those buckets' distinct values are sorted.
A bucket's relative width is about 1/4,000: roughly 25 whole-cent amounts around 1,000.00.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bucket column ``band`` is made non-nullable. Otherwise the join would add a null filter to one of
# the two consumers of ``counts``, preventing them from reusing the same scan and shuffle.
_VALUES_AT_RANKS_SQL = """
WITH counts AS (
         SELECT place, value, count(*) AS copies, zeroifnull(floor(signum(value) * log1p(abs(value)) * 4096)) AS band
         FROM {values} WHERE abs(value) < double('inf') GROUP BY place, value),
     bands AS (
         SELECT place, band, sum(copies) AS band_rows, sum(value * copies) AS band_sum
         FROM counts GROUP BY place, band),
     ladder AS (
         SELECT *, sum(band_rows) OVER (PARTITION BY place) AS n, sum(band_sum) OVER (PARTITION BY place) AS total,
                sum(band_rows) OVER (PARTITION BY place ORDER BY band) - band_rows AS before
         FROM bands),
     wanted AS (
         SELECT * FROM (SELECT *, inline(array($wanted)) FROM ladder) WHERE rank - before BETWEEN 1 AND band_rows),
     ordered AS (
         SELECT /*+ BROADCAST(wanted) */ *,
                before + sum(copies) OVER (PARTITION BY place, label ORDER BY value) AS through
         FROM counts JOIN wanted USING (place, band))
SELECT place, label, value, n - through AS rows_above, n, total / n AS mean
FROM ordered WHERE rank BETWEEN through - copies + 1 AND through
"""


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return the ``value`` at ascending rank ``ceil(probability * n)`` for each ``column`` and quantile ``label``.

    Only finite values are included, and a column with none produces no rows. Each row also has the count
    ``n``, the ``mean``, and ``rows_above``, the number of values strictly greater than the quantile.
    """
    ranks = {
        label: f"greatest((n * {probability.numerator} + {probability.denominator - 1}) div {probability.denominator}, 1)"
        for label, probability in probabilities.items()
    }
    return _values_at_ranks(df, columns, ranks)


def quantile_by_label(label: str, field: str = "value") -> Column:
    """Return an aggregate expression that selects ``field`` for ``label`` from a single column's quantiles."""
    return F.max(F.when(F.col("label") == label, F.col(field)))


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median, averaging the two middle values, or None if there are no finite values."""
    middle_rows = _values_at_ranks(
        df, [column], {"lower": "(n + 1) div 2", "upper": "n div 2 + 1"}
    ).collect()
    return sum(row.value for row in middle_rows) / 2 if middle_rows else None


def _values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return the values at ``ranks``, given as SQL expressions over each column's value count ``n``."""
    values = df.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias("place", "value")
    )
    target_ranks_sql = ", ".join(
        f"named_struct('label', '{label}', 'rank', {rank})"
        for label, rank in ranks.items()
    )
    result = df.sparkSession.sql(
        _VALUES_AT_RANKS_SQL.replace("$wanted", target_ranks_sql), values=values
    )
    return result.withColumn(
        "place", F.get(F.lit(list(columns)), "place")
    ).withColumnRenamed("place", "column")
