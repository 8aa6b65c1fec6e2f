"""Read and write path-based Parquet tables, either unpartitioned or partitioned by date."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.reshape import create_empty_df
from clickmill.schema import column_names
from clickmill.session import setting
from clickmill.sources import filesystem

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Events compress much better with zstd than with Spark's default, snappy.
CODEC = "zstd"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read the table at ``path`` with an explicit schema, optionally limited to the given partition ``folders``."""
    # By default, partition discovery runs one task per partition, and task startup costs more than the listing.
    with setting(spark, _LISTING_TASKS, str(spark.sparkContext.defaultParallelism)):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*(folders or [path]))
        )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it doesn't exist."""
    return (
        read(spark, path, schema)
        if filesystem.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def date_filter(days: Sequence[date | None]) -> Column:
    """Build a predicate that checks whether ``dt`` is in ``days``. None matches a null ``dt``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    return F.when(F.isnull("dt"), None in days).otherwise(
        F.expr(f"dt IN ({date_literals})") if date_literals else False
    )


def gathered_by(
    rows: DataFrame, *partitions: str, derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Rebalance rows for a partitioned write, avoiding small files and splitting large partitions across tasks.

    ``derived`` maps column names to expressions. Those present in ``rows`` are recomputed rather than shuffled.
    """
    derived_columns = {
        name: expr for name, expr in (derived or {}).items() if name in rows.columns
    }
    if not derived_columns:
        return rows.hint("rebalance", *partitions)
    return (
        rows.drop(*derived_columns)
        .hint("rebalance", *partitions)
        .withColumns(derived_columns)
        .select(*rows.columns)
    )


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all existing output, regardless of the session's partition overwrite mode."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def replacing_partitions(rows: DataFrame, *partitions: str) -> DataFrameWriter:
    """Return a dynamic overwrite writer, which stages its files and replaces only the partitions in ``rows``."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
    )


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. For ``derived``, see :func:`gathered_by`."""
    output_df = (
        gathered_by(rows, *partition_by, derived=derived) if partition_by else rows
    )
    overwrite_writer(output_df).parquet(
        path, partitionBy=list(partition_by), compression=CODEC
    )
    return read(rows.sparkSession, path, rows.schema).select(*rows.columns)


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by ``dt``, its last column. Rows with a null ``dt`` go to the default partition."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table doesn't exist."""
        return read_or_empty(self.spark, self.path, self.schema)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return filesystem.exists(self.spark, self.path)

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the partitions for ``days``. Unlike filtering :meth:`read`, this avoids listing other partitions."""
        requested_paths = [f"{self.path}/dt={day or NULL_PARTITION}" for day in days]
        existing_paths = [
            path for path in requested_paths if filesystem.exists(self.spark, path)
        ]
        return (
            read(self.spark, self.path, self.schema, existing_paths)
            if existing_paths
            else create_empty_df(self.spark, self.schema)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        rebalanced_df = gathered_by(rows.select(*column_names(self.schema)), "dt")
        # With Hadoop's default attempt ID, the commit would include pending files left by a killed append.
        writer = rebalanced_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(self.path, mode="append", partitionBy="dt", compression=CODEC)
