"""Quality filtering: two fixed rules, plus outlier detection within each language and source.

Uses only the DataFrame API. Texts are reduced to a few counts map-side and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.frames import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    sanitize_text,
    extract_words,
)
from clickmill.llm.robust_covariance import chi_square_quantile, with_robust_distance
from clickmill.session import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Standard deviation floor per feature: this much variation is tolerated even in a homogeneous group.
MIN_FEATURE_STDDEV = {
    "length": 1.0,
    "word_length": 0.08,
    "symbols": 0.04,
    "repeated_lines": 0.2,
    "repeated_words": 0.2,
}
# Features are quantized to multiples of 1 / _GRID so that their sums don't depend on summation order.
_GRID = 1024


def text_statistics(
    docs: DataFrame, passthrough_columns: Sequence[Column], text_column: str = "text"
) -> DataFrame:
    """Return ``passthrough_columns``, ``STATISTICS`` and ``n_lines`` for each full text. Null is treated as empty.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. Only
    lines containing a word are counted; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    text = F.col("text")
    texts = docs.select(
        F.struct(*passthrough_columns).alias("carried"),
        sanitize_text(text_column).alias("text"),
    )
    tokenized = texts.select(
        "carried",
        extract_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    repeated_positions = F.flatten(
        F.transform("repeats", lambda pos: F.sequence(pos, pos + 2))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
        "n_lines": F.size("lines"),
    }
    return _with_repeated_trigrams(tokenized).select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def apply_quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: Sequence[str] = ("lang", "source"),
    support: float = 0.75,
    confidence: float = 0.9999,
) -> DataFrame:
    """Return the id, ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more
    than half of its words are in repeated trigrams. For the remaining rows, a minimum covariance determinant
    estimate is fitted per group on the most typical ``support`` fraction. A row is kept if its squared
    Mahalanobis ``distance`` is within the ``confidence`` quantile of the chi-square distribution.
    Null is a valid language or source. Duplicate rows are all counted and returned. Groups of three or
    fewer rows have no outliers. Other columns are ignored.
    """
    passthrough_columns = [
        F.col(id_column).alias("id"),
        F.struct(*group_columns).alias("peers"),
    ]
    stats = materialize(text_statistics(docs, passthrough_columns, text_column))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    features = stats.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            **_feature_columns(),
        }
    )
    scored = with_robust_distance(
        features, F.col("peers"), MIN_FEATURE_STDDEV, ~F.col("base_failed"), support
    )
    is_kept = ~F.col("base_failed") & (
        F.col("distance") <= chi_square_quantile(confidence, len(MIN_FEATURE_STDDEV))
    )
    return scored.select(
        F.col("id").alias(id_column),
        *STATISTICS,
        "base_failed",
        is_kept.alias("kept"),
        "distance",
    )


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of word trigrams that occur more than once.

    Trigrams are tagged with their positions and sorted so that duplicates are adjacent. A cheap first pass
    compares hashes and can only yield false positives; a second pass compares the candidates' actual words.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get("words", pos + offset) for offset in range(3)]

    def pack_hash_and_position(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32).bitwiseOR(pos)

    def resolve_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("at")
        )

    def find_duplicates(
        array_column: str, key_fn: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key_fn(item) == key_fn(F.get(array_column, i - 1))) | (
                key_fn(item) == key_fn(F.get(array_column, i + 1))
            )

        return F.filter(array_column, is_duplicate)

    start_words = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    return (
        tokenized.withColumn(
            "hashed", F.sort_array(F.transform(start_words, pack_hash_and_position))
        )
        .withColumn(
            "spelled",
            F.sort_array(
                F.transform(
                    find_duplicates("hashed", lambda item: F.shiftright(item, 32)),
                    resolve_trigram,
                )
            ),
        )
        .withColumn(
            "repeats", find_duplicates("spelled", lambda item: item["run"])["at"]
        )
    )


def _feature_columns() -> dict[str, Column]:
    """Build the features, taking logs of sizes and square roots of ratios to make them closer to normally distributed."""
    transformed = {
        "length": F.log("n_words"),
        "word_length": F.log(F.try_divide("word_chars", "n_words")),
        "symbols": F.sqrt(F.try_divide("n_symbols", "word_chars")),
        "repeated_lines": F.sqrt(F.try_divide("n_dup_lines", "n_lines")),
        "repeated_words": F.sqrt(F.try_divide("n_repeat_words", "n_words")),
    }
    return {name: F.rint(value * _GRID) / _GRID for name, value in transformed.items()}
