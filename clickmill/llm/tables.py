"""Corpus tables. Each is stored in the data directory as ``<name>.parquet``, either a file or a directory of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set excluded from all training. False for null ids."""
    return (F.crc32(F.col(id_column).cast("string")) % FOLDS).eqNullSafe(0)
