"""From raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages but the last preserve their input columns. The
classifiers are always trained on the labelled documents in ``sf_dir``, regardless of the ``docs`` they score.
Every stage accepts empty input; see each operator for how it handles nulls and duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import bpe, queries
from clickmill.llm.jaccard_join import drop_near_duplicates
from clickmill.llm.quality_classifier import drop_low_quality
from clickmill.llm.source_mixing import mix_documents
from clickmill.llm.tables import read_table
from clickmill.llm.toxicity import drop_toxic
from clickmill.session import build_session, run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier. Null text is scored as an empty string."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Documents with null or empty text are kept."""
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each group of exact and near duplicates. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target mix, with up to three copies each. Documents with no words are dropped."""
    return mix_documents(docs, queries.mix_targets)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count and SHA-256 digest of the decoded text for each input row."""
    return bpe.round_trip(docs, queries.load_production_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new shared directory and reading it back."""
    run_dir = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
