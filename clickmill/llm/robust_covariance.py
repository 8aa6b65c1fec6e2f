"""Minimum covariance determinant (MCD) estimation for any number of groups, using only the DataFrame API.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): compute every row's Mahalanobis
distance and re-estimate from the nearest rows, which never increases the determinant. Each step is one
aggregation that sums moments per group and narrow distance bin, so a group of any size is reduced to
a few hundred rows before the shuffle and its rows are never sorted. The matrix algebra is written
as column expressions, one row per group, so nothing is collected to the driver.

Intermediate columns are named by a letter and indices: ``x`` a feature, ``m`` its mean, ``p`` a mean product,
``c`` a covariance, ``l`` an entry of the Cholesky factor, and ``z`` a whitened feature.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.frames import with_looked_up
from clickmill.session import materialize

_DRAWN_STARTS, _ROWS_PER_START = 7, 3
# Bins per doubling of the distance: coarse when comparing initial estimates, fine when refining the best one.
_COARSE, _FINE = 2, 32
# An estimate has converged when a step lowers its log-determinant by less than this.
_TOLERANCE = 1e-3


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    powers = (shape + term for term in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, giving the squared distance that covers ``probability`` of a normal population."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def with_robust_distance(
    df: DataFrame,
    group: Column,
    features: Mapping[str, float],
    is_eligible: Column,
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance from the robust estimate of the row's ``group``.

    ``features`` maps finite numeric columns to their minimum standard deviations. These act as a ridge that
    keeps the covariance non-singular when a feature is constant or a group is tiny. Each estimate uses
    the most concentrated ``support`` fraction of the eligible rows; ineligible rows get a null distance.
    ``group`` must not be null, so wrap it in a struct. ``df`` is scanned once per step.
    """
    min_stddevs = list(features.values())
    point_columns = [
        group.alias("mcd_group"),
        *(F.col(name).alias(f"x{i}") for i, name in enumerate(features)),
    ]
    estimates = _fit(
        df.filter(is_eligible).select(*point_columns), min_stddevs, support, max_steps
    )
    scored = _with_distance(df.select("*", *point_columns), estimates, len(min_stddevs))
    return scored.select(
        *df.columns, F.when(is_eligible, F.col("distance")).alias("distance")
    )


def _fit(
    points: DataFrame, min_stddevs: list[float], support: float, max_steps: int
) -> DataFrame:
    """Run two C-steps from every initial estimate, then refine each group's best until all groups converge."""
    n_features = len(min_stddevs)

    def run_step(estimates: DataFrame, bins_per_doubling: int) -> DataFrame:
        return materialize(
            _with_cholesky(
                _concentration_step(
                    points, estimates, n_features, support, bins_per_doubling
                ),
                min_stddevs,
            )
        )

    candidates = run_step(
        run_step(
            materialize(
                _with_cholesky(_initial_estimates(points, n_features), min_stddevs)
            ),
            _COARSE,
        ),
        _COARSE,
    )
    best = candidates.groupBy("mcd_group").agg(
        F.min_by(F.struct("*"), F.struct("log_det", "start")).alias("best")
    )
    estimates = materialize(best.select("best.*"))
    for _ in range(max_steps):
        estimates = run_step(estimates, _FINE)
        if estimates.filter(
            F.col("log_det") < F.col("earlier_log_det") - _TOLERANCE
        ).isEmpty():
            break
    # Consistency correction: the nearest rows of a normal population underestimate its covariance by a known factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )
    corrected_covariance = {
        f"c{i}_{j}": F.col(f"c{i}_{j}") * consistency_factor
        for i, j in _lower_triangle_indices(n_features)
    }
    return materialize(
        _with_cholesky(estimates.withColumns(corrected_covariance), min_stddevs)
    )


def _initial_estimates(points: DataFrame, n_features: int) -> DataFrame:
    """Compute initial estimates per group: one from all its rows, and several from small hash-sampled subsets."""
    point = F.struct(*(f"x{i}" for i in range(n_features)))
    terms = _moment_terms(n_features)
    averages = [F.avg(term).alias(name) for name, term in terms.items()]
    sampled_points = F.array(
        *(
            F.min_by(point, F.xxhash64(point, F.lit(seed)))
            for seed in range(_DRAWN_STARTS * _ROWS_PER_START)
        )
    )
    group_stats = materialize(
        points.groupBy("mcd_group").agg(
            F.count("*").alias("rows"), *averages, sampled_points.alias("drawn")
        )
    )
    exploded = group_stats.select("mcd_group", "rows", F.posexplode("drawn")).select(
        "*", "col.*"
    )
    subset_stats = exploded.groupBy(
        "mcd_group", "rows", F.floor(F.col("pos") / _ROWS_PER_START).alias("start")
    ).agg(*averages)
    return _with_covariance(
        subset_stats.unionByName(
            group_stats.drop("drawn").withColumn("start", F.lit(-1))
        ),
        n_features,
    )


def _concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    n_features: int,
    support: float,
    bins_per_doubling: int,
) -> DataFrame:
    """Estimate mean and covariance from each group's nearest rows. Rows in the cutoff bin get equal fractional weight."""
    scored = _with_distance(points, estimates, n_features).withColumn(
        "earlier_log_det", F.col("log_det")
    )
    group_keys = ["mcd_group", "rows", "start", "earlier_log_det"]
    terms = _moment_terms(n_features)
    distance_bin = F.floor(F.log2(F.col("distance") + 1) * bins_per_doubling).alias(
        "band"
    )
    sums = [F.sum(term).alias(name) for name, term in terms.items()]
    bins = scored.groupBy(*group_keys, distance_bin).agg(F.count("*").alias("n"), *sums)
    remaining_support = (
        F.ceil(F.col("rows") * support)
        - F.sum("n").over(Window.partitionBy(*group_keys).orderBy("band"))
        + F.col("n")
    )
    nearest_bins = bins.withColumn("used", F.least("n", remaining_support)).filter(
        "used > 0"
    )
    averages = [
        (F.sum(F.col(name) * (F.col("used") / F.col("n"))) / F.sum("used")).alias(name)
        for name in terms
    ]
    return _with_covariance(
        nearest_bins.groupBy(*group_keys).agg(*averages), n_features
    )


def _with_cholesky(moments: DataFrame, min_stddevs: list[float]) -> DataFrame:
    """Add the Cholesky factor and log-determinant of the ridge-regularized covariance."""
    for j, min_stddev in enumerate(min_stddevs):
        residuals = [
            F.col(f"c{i}_{j}")
            - _sum_columns(F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j))
            for i in range(j, len(min_stddevs))
        ]
        pivot = F.sqrt(residuals[0] + min_stddev**2)
        below_diagonal = {
            f"l{i}_{j}": value / pivot for i, value in enumerate(residuals[1:], j + 1)
        }
        moments = moments.withColumns({f"l{j}_{j}": pivot, **below_diagonal})
    return moments.withColumn(
        "log_det", 2 * _sum_columns(F.log(f"l{j}_{j}") for j in range(len(min_stddevs)))
    )


def _with_distance(
    points: DataFrame, estimates: DataFrame, n_features: int
) -> DataFrame:
    """Add each row's squared Mahalanobis distance from each estimate of its group, whitening by forward substitution."""
    joined = with_looked_up(points, estimates, "mcd_group", "rows")
    for i in range(n_features):
        partial_sum = _sum_columns(
            F.col(f"l{i}_{k}") * F.col(f"z{k}") for k in range(i)
        )
        joined = joined.withColumn(
            f"z{i}",
            (F.col(f"x{i}") - F.col(f"m{i}") - partial_sum) / F.col(f"l{i}_{i}"),
        )
    return joined.withColumn(
        "distance",
        _sum_columns(F.col(f"z{i}") * F.col(f"z{i}") for i in range(n_features)),
    )


def _moment_terms(n_features: int) -> dict[str, Column]:
    """Return the expressions whose averages are the first and second moments."""
    products = {
        f"p{i}_{j}": F.col(f"x{i}") * F.col(f"x{j}")
        for i, j in _lower_triangle_indices(n_features)
    }
    return {f"m{i}": F.col(f"x{i}") for i in range(n_features)} | products


def _with_covariance(moments: DataFrame, n_features: int) -> DataFrame:
    return moments.withColumns(
        {
            f"c{i}_{j}": F.expr(f"p{i}_{j} - m{i} * m{j}")
            for i, j in _lower_triangle_indices(n_features)
        }
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, F.lit(0.0))
