"""The raw layer: an external table partitioned by ``dt_month``. Reads never modify the underlying files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.operators.raw_lines import IS_DATA_LINE, PARSING_STEPS
from clickmill.session import under_own_setting
from clickmill.sources import csv_files, filesystem
from clickmill.sources.deliveries import LINE_END
from clickmill.sources.parquet import replacing_partitions
from clickmill.sources.warehouse import Warehouse

RAW_TABLE = "ods_user_behavior"
_MONTH_PARTITION_PREFIX = "dt_month="
_OPEN_MONTHS = 64


@dataclass(frozen=True)
class RawTable(ABC):
    """Base class for raw tables that expose the nine event columns and ``dt_month`` under one catalog name."""

    warehouse: Warehouse
    folder: str

    @property
    def spark(self) -> SparkSession:
        """The warehouse's SparkSession."""
        return self.warehouse.spark

    @property
    def name(self) -> str:
        """The catalog name used to query the events."""
        return self.warehouse.table_name(RAW_TABLE)

    def register(self) -> list[str]:
        """Create the table if needed, recover partitions missing from the catalog, and return all months."""
        if not filesystem.exists(self.spark, self.folder):
            raise FileNotFoundError(f"The raw folder {self.folder} does not exist.")
        partitioned_table = self._declare()
        self.spark.catalog.recoverPartitions(partitioned_table)
        return self.warehouse.partitions(partitioned_table)

    def read(self, months: Sequence[str] = ()) -> DataFrame:
        """Read events for the given months (all by default). Other partitions are pruned."""
        if not self.spark.catalog.tableExists(self.name):
            self.register()
        events_df = self.spark.table(self.name)
        return (
            events_df.filter(F.col("dt_month").isin(*months)) if months else events_df
        )

    @abstractmethod
    def store(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``. Call :meth:`register` to add new ones to the catalog."""

    @abstractmethod
    def _declare(self) -> str:
        """Create any missing catalog objects and return the name of the underlying partitioned table."""


class CsvRawTable(RawTable):
    """Well-formed CSV with headers and one record per line, exposed through a view that unescapes line breaks."""

    def store(self, df: DataFrame) -> None:
        """Write typed events partitioned by ``dt_month``."""
        events_df = df.selectExpr(*csv_files.escape_exprs(schema.EVENT), "dt_month")
        # One concurrent writer per month lets tasks skip the sort, which would spill all their rows.
        with under_own_setting(
            events_df, "spark.sql.maxConcurrentOutputFileWriters", str(_OPEN_MONTHS)
        ) as unsorted_df:
            replacing_partitions(unsorted_df, "dt_month").options(
                **csv_files.copy_options(df)
            ).csv(self.folder)

    def _declare(self) -> str:
        files_table = f"{self.name}_files"
        options = ", ".join(f"{option} :{option}" for option in csv_files.READ_OPTIONS)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.RAW_LOG}) "
            f"USING csv OPTIONS ({options}) PARTITIONED BY (dt_month) LOCATION :folder",
            {
                "name": files_table,
                "folder": filesystem.qualify_path(self.spark, self.folder),
                **csv_files.READ_OPTIONS,
            },
        )
        unescaped_columns = ", ".join(csv_files.unescape_exprs(schema.EVENT))
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT {unescaped_columns}, dt_month FROM {files_table}"
        )
        return files_table


class LandedRawTable(RawTable):
    """Delivered lines stored byte for byte, including headers and malformed records, and parsed by a view."""

    def store(self, df: DataFrame) -> None:
        """Write ``line_text`` partitioned by ``dt_month``."""
        replacing_partitions(df.select("line_text", "dt_month"), "dt_month").text(
            self.folder, compression="none"
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each month partition, using file system metadata."""
        return {
            entry.removeprefix(_MONTH_PARTITION_PREFIX): filesystem.size_bytes(
                self.spark, f"{self.folder}/{entry}"
            )
            for entry in filesystem.list_names(self.spark, self.folder)
            if entry.startswith(_MONTH_PARTITION_PREFIX)
        }

    def _declare(self) -> str:
        lines_table = f"{self.name}_lines"
        self.spark.sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(?) (line_text string, dt_month string) "
            "USING text OPTIONS (lineSep ?) PARTITIONED BY (dt_month) LOCATION ?",
            [lines_table, LINE_END, filesystem.qualify_path(self.spark, self.folder)],
        )
        events_sql = f"SELECT * FROM {lines_table} WHERE {IS_DATA_LINE}"
        for step in PARSING_STEPS:
            events_sql = f"SELECT {', '.join(step)}, dt_month FROM ({events_sql})"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {events_sql}")
        return lines_table
