"""URL filtering: apply rules first, then fall back to the likelihood ratio of two character language models.

One variable-order Markov model with Witten-Bell smoothing is trained on the URLs that the rules allow,
and another on those they block. A URL's per-character log-likelihood ratio is converted to a probability
with Platt scaling, fitted on a holdout set of rule-labeled URLs.

The models are a materialized count table that grows with the corpus and is never pruned or collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.frames import HOT_KEY_BYTES, sanitize_text, uniform, with_looked_up
from clickmill.llm.text_batches import sigmoid
from clickmill.session import materialize

ALLOW, BLOCK = VERDICTS = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER = 1 / 256
_CALIBRATION_SHARE = 0.2
_CALIBRATION_DECIMALS = 3
# Fixed-point scale: logarithms are summed as integers so that results don't depend on summation order.
_GRID = 2.0**30


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The allow and block language models and their calibration parameters.

    ``counts`` holds the frequency of each ``gram`` per verdict. A ``gram`` is a context of up to
    ``order`` characters followed by the next character.
    """

    order: int
    counts: DataFrame
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def counted(cls, examples: DataFrame, order: int) -> UrlModel:
        """Build an uncalibrated model from rows of ``address`` and ``verdict``."""
        ngram_counts = (
            examples.select("verdict", _explode_ngrams(order))
            .groupBy("gram")
            .agg(*_counts_by_verdict())
        )
        return cls(
            order,
            materialize(_sum_ngram_counts(_explode_suffixes(ngram_counts, order))),
        )

    def with_ratio(self, rows: DataFrame) -> DataFrame:
        """Add ``ratio``, the per-character log-likelihood ratio (block vs. allow) of the full ``address``.

        Each distinct address is scored once. Frequent n-grams are looked up in a fixed-size broadcast,
        and only the remaining rare ones are shuffled.
        """
        keyed = rows.withColumn("digest", F.unhex(F.sha2("address", 256)))
        addresses = materialize(
            keyed.groupBy("digest", "address").agg(F.count("*").alias("copies"))
        )
        ngrams = addresses.select("digest", "copies", _explode_ngrams(self.order))
        probabilities = self.chances(
            ngrams.groupBy("gram").agg(F.count("*").alias("uses"))
        )
        log_ratio = (
            F.rint(F.log(F.col(BLOCK) / F.col(ALLOW)) * _GRID)
            .cast("long")
            .alias("log_ratio")
        )
        scored = with_looked_up(
            ngrams,
            materialize(probabilities.select("gram", "uses", log_ratio)),
            "gram",
            "uses",
        )
        ratios = scored.groupBy("digest", "copies").agg(
            (F.sum("log_ratio") / F.count("*") / _GRID).alias("ratio")
        )
        joined = with_looked_up(
            keyed, materialize(ratios), "digest", "copies", HOT_KEY_BYTES
        )
        return joined.select(*rows.columns, "ratio")

    def chances(self, ngrams: DataFrame) -> DataFrame:
        """Add the last character's probability per verdict to distinct rows of full-length ``gram`` and ``uses``.

        The probability is the n-gram's discounted relative frequency plus the escape probability times the
        lower-order estimate. Each window partition or join key has at most one row per character of the alphabet.
        """
        merged = _sum_ngram_counts(
            self.counts.unionByName(
                _explode_suffixes(ngrams, self.order), allowMissingColumns=True
            )
        )
        context_window = Window.partitionBy(F.left("gram", F.length("gram") - 1))

        def smooth(count: Column) -> Column:
            distinct_chars = F.count_if(count > 0).over(context_window)
            total = F.sum(count).over(context_window) + distinct_chars
            escape = F.coalesce(F.try_divide(distinct_chars, total), F.lit(1.0))
            return F.struct(
                F.zeroifnull(F.try_divide(count, total)).alias("share"),
                escape.alias("escape"),
            )

        terms = merged.select(
            "gram",
            "uses",
            *(smooth(F.col(name)).alias(f"own_{name}") for name in VERDICTS),
        )
        terms = materialize(terms.filter("uses > 0")).withColumn(
            "ending", F.substr("gram", F.lit(2))
        )
        interpolated = [
            F.expr(f"own_{name}.share + own_{name}.escape * {name}").alias(name)
            for name in VERDICTS
        ]
        level = terms.filter(F.length("gram") == 1).withColumns(
            dict.fromkeys(VERDICTS, F.lit(_UNSEEN_CHARACTER))
        )
        for size in range(2, self.order + 2):
            lower_order = level.select(F.col("gram").alias("ending"), *interpolated)
            level = terms.filter(F.length("gram") == size).join(lower_order, "ending")
        return level.select("gram", "uses", *interpolated)


def apply_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``id``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if unmatched).

    The host follows the first ``://``, with ASCII letters lowercased. Host and path are empty if the URL is
    null or has no ``://``. Ties between rules are broken by list order. ``address`` is the model
    input: the host and everything after it, or the unchanged URL if it has no ``://``.
    """
    url = sanitize_text(url_column)
    host, path, rest = (
        F.regexp_extract(url, r"(?s)://([^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    address = F.when(url.contains("://"), F.concat(host, path, rest)).otherwise(url)
    parsed = pages.select(id_column, host, path, address).toDF(
        "id", "host", "path", "address"
    )

    def match_rule(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return parsed.select("*", best_match.alias("ruling")).select(
        *parsed.columns, "ruling.*"
    )


def fit_url_model(labeled: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on each distinct ``address`` with a ``verdict``, using an 80/20 training/calibration split.

    Contexts have up to ``order`` characters. Unless the calibration set contains both verdicts,
    the model predicts 0.5 for every address.
    """
    examples = materialize(
        labeled.filter(F.col("verdict").isNotNull())
        .select("address", "verdict")
        .distinct()
    )
    is_holdout = uniform("address") < _CALIBRATION_SHARE
    model = UrlModel.counted(examples.filter(~is_holdout), order)
    rounded_ratio = F.round("ratio", _CALIBRATION_DECIMALS)
    histogram = (
        model.with_ratio(examples.filter(is_holdout))
        .groupBy(rounded_ratio)
        .agg(*_counts_by_verdict())
    )
    slope, intercept = _platt_scaling(
        *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and predicted ``block_probability``.

    A matching rule takes precedence; see :func:`apply_rules`. Other URLs are blocked if their probability exceeds
    ``threshold``; null URLs are treated as empty. If ``model`` is omitted, one is fitted on these pages with
    the rule verdicts as labels. Duplicate rows are returned but deduplicated for training. Other columns are ignored.
    """
    labeled = apply_rules(pages, rules, id_column, url_column)
    model = model or fit_url_model(labeled)
    probability = 1 / (1 + F.exp(-(F.col("ratio") * model.slope + model.intercept)))
    verdict = F.coalesce(
        "verdict",
        F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    return (
        model.with_ratio(labeled)
        .withColumn("block_probability", probability)
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            "block_probability",
        )
    )


def _counts_by_verdict() -> list[Column]:
    return [
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]


def _explode_ngrams(order: int) -> Column:
    """Explode ``address`` into one n-gram per character and end marker, each with ``order`` characters of context."""
    padded = F.concat(F.lit(_START * order), "address", F.lit(_END))
    return F.explode_outer(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each full-length ``gram`` into one row per suffix."""
    return ngrams.withColumn(
        "gram",
        F.explode(F.array(*(F.right("gram", F.lit(n + 1)) for n in range(order + 1)))),
    )


def _sum_ngram_counts(ngrams: DataFrame) -> DataFrame:
    count_columns = [name for name in ngrams.columns if name != "gram"]
    return ngrams.groupBy("gram").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )


def _platt_scaling(
    ratios: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit the logistic slope and intercept using Newton's method on Platt's smoothed targets."""
    if not accepted.sum() or not rejected.sum():
        return 0.0, 0.0
    counts = accepted + rejected
    targets = rejected * (rejected.sum() + 1) / (rejected.sum() + 2) + accepted / (
        accepted.sum() + 2
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * counts * fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, inputs.T @ (counts * fitted - targets))
    return float(coefficients[0]), float(coefficients[1])
