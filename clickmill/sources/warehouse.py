"""Storage for the data layers: catalog tables in a :class:`Warehouse`, or path-based tables in a :class:`MetricFolder`.

Catalog tables are external and located under the warehouse directory. The files are the source of
truth, so a session with an empty catalog still finds everything written by earlier sessions.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from clickmill import schema
from clickmill.functions.reshape import union_all
from clickmill.schema import METRIC_TABLES
from clickmill.session import setting, under_own_setting
from clickmill.sources import filesystem, parquet
from clickmill.sources.versioned import SnapshotTable

DETAIL_TABLE = "dwd_user_behavior"
# A task falls back to sorting its remaining rows once this many files are open. One month of dates stays below the limit.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_DAYS = 32


class MetricStore(Protocol):
    """Storage interface for the tables listed in :data:`clickmill.schema.METRIC_TABLES`."""

    spark: SparkSession

    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read an existing table."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""


@dataclass(frozen=True)
class MetricFolder:
    """Stores metric tables as plain Parquet directories, for use without a catalog."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the table's directory contains a committed file."""
        return bool(filesystem.list_names(self.spark, f"{self.folder}/{name}"))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(METRIC_TABLES[name]).parquet(
            f"{self.folder}/{name}"
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return parquet.store(
            df.select(*schema.column_names(METRIC_TABLES[name])),
            f"{self.folder}/{name}",
        )


@dataclass(frozen=True)
class Warehouse:
    """A catalog database with the detail table and the metric tables."""

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, database: str, folder: str) -> Warehouse:
        """Open the warehouse in ``folder``, creating its database if it does not exist."""
        folder = filesystem.qualify_path(spark, folder)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, folder]
        )
        return cls(spark, database, folder)

    def table_name(self, table: str) -> str:
        """Return the database-qualified name of a table."""
        return f"{self.database}.{table}"

    def declare_detail(self) -> str:
        """Register the detail table in the catalog if it is missing, and return its name."""
        name = self.table_name(DETAIL_TABLE)
        path = f"{self.folder}/{DETAIL_TABLE}"
        if not self.spark.catalog.tableExists(name):
            ddl = f"({schema.WAREHOUSE_DETAIL}) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (dt)"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {ddl} LOCATION ?",
                [name, path],
            )
            if filesystem.exists(self.spark, path):
                self.spark.catalog.recoverPartitions(name)
        return name

    def detail(self) -> DataFrame:
        """Read the detail table."""
        return self.spark.table(self.declare_detail())

    def partitions(self, name: str) -> list[str]:
        """Return the partition values registered in the catalog for a table with a single partition column."""
        partition_rows = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(?)", [name]
        ).collect()
        return sorted(
            unquote(row.partition.partition("=")[2]) for row in partition_rows
        )

    def days(self) -> list[date | None]:
        """Return the partition dates of the detail table, with None for the null partition."""
        values = self.partitions(self.declare_detail())
        return [
            None if value == parquet.NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def replace_days(self, df: DataFrame, *monthly_dfs: DataFrame) -> None:
        """Overwrite the detail table's date partitions that appear in the input, leaving the others unchanged.

        ``df`` is repartitioned by date. Each of ``monthly_dfs`` holds additional rows from a single calendar month.
        A task can keep one file open per date in a month, so those rows need neither a shuffle nor a sort.
        """
        name = self.declare_detail()
        columns = self.spark.table(name).columns
        repartitioned_df = parquet.gathered_by(df.select(*columns), "dt")
        all_df = union_all(
            [repartitioned_df, *(month_df.select(*columns) for month_df in monthly_dfs)]
        )
        with (
            (
                under_own_setting(all_df, _OPEN_FILES, str(_OPEN_DAYS))
                if monthly_dfs
                else nullcontext(all_df)
            ) as output_df,
            setting(
                output_df.sparkSession,
                "spark.sql.sources.partitionOverwriteMode",
                "dynamic",
            ),
        ):
            output_df.write.insertInto(name, overwrite=True)
        self.spark.catalog.refreshTable(name)

    def empty_days(self, days: Iterable[date | None]) -> None:
        """Truncate the given date partitions of the detail table."""
        name = self.declare_detail()
        nulls = ["NULL"] * (len(schema.column_names(schema.WAREHOUSE_DETAIL)) - 1)
        empty_query = f"SELECT {', '.join(nulls)} WHERE false"
        for day in days:
            date_literal = f"'{day.isoformat()}'" if day else "NULL"
            self.spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(?) PARTITION (dt = {date_literal}) {empty_query}",
                [name],
            )

    def replace_detail(self, df: DataFrame) -> None:
        """Overwrite the whole detail table with ``df``, which should be materialized."""
        self.replace_days(df)
        self.empty_days(
            set(self.days()) - {row.dt for row in df.select("dt").distinct().collect()}
        )

    def declare(self, name: str) -> str:
        """Register a metric table if it is missing, point it at its current snapshot, and return its name."""
        table = self._metric_name(name)
        snapshot = self._files(name)
        path = snapshot.folder()
        if not self.spark.catalog.tableExists(table):
            filesystem.make_folder(self.spark, path)
            ddl = f"({snapshot.schema}) USING parquet"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {ddl} LOCATION ?",
                [table, path],
            )
        elif (location := self._location(table)) == path:
            self.spark.catalog.refreshTable(table)
        elif location.startswith(f"{snapshot.path}/"):
            self.spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, path])
        else:
            raise ValueError(
                f"The table {table} lies in {location}, and so is not this warehouse's."
            )
        return table

    def has(self, name: str) -> bool:
        """Return whether a metric table exists in the catalog or in storage."""
        return (
            self.spark.catalog.tableExists(self._metric_name(name))
            or self._files(name).version() > 0
        )

    def read(self, name: str) -> DataFrame:
        """Read a metric table through the catalog."""
        return self.spark.table(self.declare(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a metric table and read it back through the catalog. A failed write leaves it unchanged."""
        self._files(name).replace(df)
        return self.read(name)

    def _location(self, table: str) -> str:
        metadata_rows = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [table]
        ).collect()
        return unquote(
            next(row.data_type for row in metadata_rows if row.col_name == "Location")
        )

    def _metric_name(self, name: str) -> str:
        return self.table_name(f"ads_{name}")

    def _files(self, name: str) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder}/ads_{name}", METRIC_TABLES[name]
        )
