"""Input table readers. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill import schema
from clickmill.sources import filesystem

SCHEMAS = {
    "user_behavior": schema.RAW_LOG,
    "behavior_resent": schema.RAW_LOG,
    "behavior_feed": schema.FEED,
    "raw_file_lines": schema.FILE_LINES,
    "resent_file_lines": schema.FILE_LINES,
    "profile_store": schema.PROFILE_STORE,
    "brand_dim": schema.BRAND_DIM,
}

_BATCH_BYTES_PER_CORE = 256 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return read_existing(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return read_input(spark, data_dir, "user_behavior")


def read_existing(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a required Parquet input, raising FileNotFoundError if it doesn't exist."""
    _require_exists(spark, path)
    return spark.read.schema(schema_ddl).parquet(path)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they arrive.

    By default, micro-batches are sized to the cluster, so little work is lost if a backlog run is interrupted.
    """
    _require_exists(spark, f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    # The file source treats a literal path as a directory. A glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _require_exists(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"The input {path} does not exist.")
