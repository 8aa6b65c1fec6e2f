"""Queries that run each operator with production settings on a full corpus table, given ``(spark, data_dir)``.

Constants ending in ``_SQL`` are DuckDB equivalents for the query columns that can be expressed in SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import (
    bpe,
    quality_classifier,
    source_mixing,
    toxicity,
    vector_search,
)
from clickmill.llm.chat_format import format_chats
from clickmill.llm.jaccard_join import cluster_near_duplicates
from clickmill.llm.language_id import fit_language_model, identify_language
from clickmill.llm.quality_rules import apply_quality_rules
from clickmill.llm.tables import is_held_out, read_table
from clickmill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using 5-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by fixed-point inner product, excluding self-matches."""
    vector = vector_search.to_fixed_point(F.col("embedding"), VECTOR_SCALE).alias(
        "vector"
    )
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return vector_search.search(
        vector_search.build_index(vectors), query_vectors, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= {NEIGHBOURS}
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


TEXT_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def mix_targets(sources: DataFrame) -> DataFrame:
    """Compute targets for a corpus-sized mix, assigning source weights 5, 2 and 1 round-robin."""
    return source_mixing.with_targets(
        source_mixing.with_round_robin_weights(sources, SOURCE_WEIGHTS)
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute the number of copies of each document needed to meet :func:`mix_targets`."""
    doc_stats = source_mixing.measure_documents(docs)
    return source_mixing.plan_mix(
        doc_stats, mix_targets(source_mixing.source_sizes(doc_stats))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = build_mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "quality",
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the corpus tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_production_vocabulary()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to the language models."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


FITTING_RULES_SQL = f"""
WITH parsed AS (
    SELECT page_id, found.path AS path,
        translate(found.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS found FROM pages)
), rules(verdict, domain, start) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY ALL
"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier, excluding held-out labels."""
    return toxicity.fit_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _predict_labels(
        spark,
        data_dir,
        train_toxicity_model(spark, data_dir).score(),
        toxicity.THRESHOLD,
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier, excluding held-out labels."""
    return quality_classifier.fit_quality_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    return _predict_labels(
        spark,
        data_dir,
        train_quality_model(spark, data_dir).score(),
        quality_classifier.THRESHOLD,
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it as ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _predict_labels(
    spark: SparkSession, data_dir: str, score: Column, threshold: float
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
