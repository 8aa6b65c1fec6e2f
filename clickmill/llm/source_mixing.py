"""Mix sources to target weights, using only the DataFrame API.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): each document gets an exponentially distributed key divided by its
quality weight, and documents are selected in key order until their cumulative size covers the remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.frames import (
    BROADCAST_BYTES,
    SYMBOL_PATTERN,
    sanitize_text,
    uniform,
    with_looked_up,
    extract_words,
)
from clickmill.operators.prefix_sums import with_prefix_sum
from clickmill.operators.skew import split_by_possible_match
from clickmill.session import materialize

MIN_QUALITY = 0.01

_SORT_COLUMNS = ("key", "doc_id", "digest")


def measure_documents(
    docs: DataFrame,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute and materialize ``doc_id``, ``source``, ``size`` (in words) and ``quality`` for each document.

    ``quality`` defaults to the text's lexical diversity times its fraction of non-symbol characters.
    Values that are null, NaN or below ``MIN_QUALITY`` become ``MIN_QUALITY``. A null text has size 0.
    Rows with the same id, source and text (null-safe) are deduplicated into one document, identified by
    ``digest``, with the highest quality among its ``n_rows`` rows.
    """
    metadata = _with_document_metadata(
        docs, quality, id_column, text_column, source_column
    )
    per_document = metadata.groupBy("doc_id", "source", "digest", "size")
    return materialize(
        per_document.agg(
            F.max("quality").alias("quality"), F.count("*").alias("n_rows")
        )
    )


def source_sizes(doc_stats: DataFrame) -> DataFrame:
    """Aggregate ``source_size`` and the ``documents`` count per ``source``. Null is treated as its own source."""
    return doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    ranked = with_prefix_sum(
        sources, F.lit(1), [F.asc_nulls_last("source")], within=F.lit(0)
    )
    weight_index = (F.col("before") % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def with_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add ``target`` to the output of :func:`source_sizes`, which must also have a ``weight`` column.

    A ``share`` of the total size is allocated to the sources by weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed until no target exceeds its cap. Sources with
    a null or non-positive weight get a target of zero.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_target = F.col("source_size") * float(max_epochs)
    scale, previous_scale = 0.0, -1.0
    while scale > previous_scale:
        is_capped = max_target <= weight * scale
        remaining_budget = F.sum("source_size") * float(share) - F.zeroifnull(
            F.sum(F.when(is_capped, max_target))
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        scale, previous_scale = max(next_scale or 0.0, scale), scale
    return sources.withColumn("target", F.least(max_target, weight * scale))


def plan_mix(doc_stats: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (words contributed to the mix) to each document.

    Documents are never split. The document at the cutoff is included if that brings its source closer to the
    target, so a source is off by at most half a document. Documents with no words and sources with no target
    get zero copies. Sampling keys are hash-based, so reruns and task retries agree; ties are broken by id.
    """
    cumulative_sizes = with_prefix_sum(
        doc_stats.select("*", _sampling_key(seed)),
        F.col("size"),
        _SORT_COLUMNS,
        F.col("source"),
    )
    source_targets = targets.select(
        _source_join_key(), "documents", "source_size", "target"
    )
    epochs = F.floor(F.try_divide("target", "source_size"))
    is_sampled = F.col("before") + F.col("size") / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    copies = F.zeroifnull(F.when(F.col("size") > 0, epochs + is_sampled.cast("int")))
    return with_looked_up(
        cumulative_sizes.select("*", _source_join_key()),
        source_targets,
        "origin",
        "documents",
    ).select(
        *doc_stats.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    targets_fn: Callable[[DataFrame], DataFrame],
    quality: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mix by repeating each document, with all its columns, as many times as :func:`plan_mix` specifies.

    ``targets_fn`` adds ``target`` to the output of :func:`source_sizes`. To avoid shuffling texts, the plan is
    reduced to one cutoff per source (its last sampled document), and each row's key is compared to it map-side.
    """
    columns = id_column, text_column, source_column
    doc_stats = measure_documents(docs, quality, *columns)
    plan = plan_mix(doc_stats, targets_fn(source_sizes(doc_stats)), seed).select(
        "*", _sampling_key(seed)
    )
    cutoff_aggs = [
        F.max(F.struct("copies", *_SORT_COLUMNS))[name].alias(f"last_{name}")
        for name in ("copies", *_SORT_COLUMNS)
    ]
    cutoffs = materialize(
        plan.groupBy(_source_join_key()).agg(
            F.count("*").alias("documents"), *cutoff_aggs
        )
    )

    annotated = _with_document_metadata(
        _deduplicate_documents(docs, doc_stats.filter("n_rows > 1"), quality, *columns),
        quality,
        *columns,
    )
    joined = with_looked_up(
        annotated.select("*", _sampling_key(seed), _source_join_key()),
        cutoffs,
        "origin",
        "documents",
    )
    is_past_cutoff = F.struct(*_SORT_COLUMNS) > F.struct(
        *(F.col(f"last_{name}").alias(name) for name in _SORT_COLUMNS)
    )
    copies = F.when(
        F.col("size") > 0, F.col("last_copies").cast("int") - is_past_cutoff.cast("int")
    )
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
        "row.*"
    )


def _with_document_metadata(
    docs: DataFrame,
    quality: Column | None,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """Wrap each input row in a ``row`` struct and add ``doc_id``, ``source``, ``digest``, ``size`` and ``quality``."""
    text = F.col("text")
    tokenized = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        _document_digest(id_column, text_column, source_column),
        sanitize_text(text_column).alias("text"),
        _provided_quality(quality),
    ).withColumn("words", extract_words(text))
    lexical_diversity = F.try_divide(
        F.log1p(F.size(F.array_distinct("words"))), F.log1p(F.size("words"))
    )
    default_quality = lexical_diversity * (
        1 - F.try_divide(F.regexp_count(text, F.lit(SYMBOL_PATTERN)), F.length(text))
    )
    weight = F.greatest(
        default_quality if quality is None else F.col("given"), F.lit(MIN_QUALITY)
    )
    return tokenized.withColumns(
        {"size": F.size("words").cast("long"), "quality": weight}
    ).drop("text", "given", "words")


def _deduplicate_documents(
    docs: DataFrame,
    duplicates: DataFrame,
    quality: Column | None,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """Keep the highest-quality row of each document in ``duplicates``. A Bloom filter lets most other rows skip the shuffle."""
    if duplicates.isEmpty():
        return docs
    digest = _document_digest(id_column, text_column, source_column)
    keyed_docs = docs.select(
        F.col(id_column).alias("doc_id"),
        digest,
        _provided_quality(quality),
        F.struct("*").alias("row"),
    )
    candidates, unique_docs = split_by_possible_match(
        keyed_docs, duplicates, ["digest"], BROADCAST_BYTES
    )
    deduplicated = candidates.groupBy("doc_id", "digest").agg(
        F.max_by("row", "given").alias("row")
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


def _provided_quality(quality: Column | None) -> Column:
    raw_quality = (F.lit(None) if quality is None else quality).cast("double")
    return F.zeroifnull(F.nanvl(raw_quality, F.lit(0.0))).alias("given")


def _sampling_key(seed: int) -> Column:
    return (-F.log(uniform("digest", F.lit(seed))) / F.col("quality")).alias("key")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source").alias("origin")


def _document_digest(id_column: str, text_column: str, source_column: str) -> Column:
    return F.xxhash64(id_column, source_column, sanitize_text(text_column)).alias(
        "digest"
    )
