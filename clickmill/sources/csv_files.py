"""Lossless reading and writing of this library's UTF-8 CSV files with headers.

Strings preserve whitespace, quotes and line breaks. Null is an empty field and an empty string is
``""``. Reports and exports quote line breaks for compatibility with other tools. Copies of the log
escape them instead, so each record is one line and uncompressed files of any size are splittable.
Large copies are written as gzipped part files, each small enough for one task.
For externally delivered files, which may be malformed, see :mod:`clickmill.sources.deliveries`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.reshape import create_literal_df
from clickmill.sources import filesystem
from clickmill.sources.parquet import overwrite_writer, replacing_partitions

_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader needs a nullValue sentinel to distinguish "" from an empty field. The sentinel is never written.
READ_OPTIONS = {**_DIALECT, "nullValue": "<clickmill: no value>"}

# Multiline CSV files aren't splittable, so keep each part file small.
_PART_OPTIONS = {**WRITE_OPTIONS, "maxRecordsPerFile": "1000000"}

# An uncompressed CSV log is eight times its Parquet size, so compress copies above this row count.
MAX_PLAIN_ROWS = 1_000_000
_GZIP_OPTIONS = {
    **WRITE_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "250000",
}

# Escape sequences start with U+241B (SYMBOL FOR ESCAPE), so backslashes in external files stay literal.
_ESCAPE = "␛"
_ESCAPES = ((_ESCAPE, f"{_ESCAPE}e"), (r"\n", f"{_ESCAPE}n"), (r"\r", f"{_ESCAPE}r"))


def write_parts(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``folder`` with CSV part files written in parallel."""
    overwrite_writer(rows).options(**_PART_OPTIONS).partitionBy(*partition_by).csv(
        folder
    )


def publish_parts(rows: DataFrame, folder: str, column: str, value: str) -> None:
    """Overwrite the partition ``folder/column=value`` with CSV part files, staged and then renamed together.

    Spark stages nothing for an empty partition, so an empty DataFrame is written as a header-only file.
    """
    if rows.isEmpty():
        header_df = create_literal_df(
            rows.sparkSession,
            [(",".join(rows.columns), value)],
            f"line string, {column} string",
        )
        replacing_partitions(header_df, column).text(folder, compression="none")
    else:
        replacing_partitions(rows.withColumn(column, F.lit(value)), column).options(
            **_PART_OPTIONS
        ).csv(folder)


def write_file(rows: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Atomically write a single sorted CSV file. Use only for tables that don't grow with the log."""
    with filesystem.single_part(rows.sparkSession, path) as staging_dir:
        writer = rows.repartition(1).sortWithinPartitions(*order_by).write
        writer.options(**WRITE_OPTIONS, maxRecordsPerFile=0, compression="none").csv(
            staging_dir
        )


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report or export from a CSV file or a directory of part files, using an explicit schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS, multiLine="true").csv(path)


def copy_options(rows: DataFrame) -> dict[str, str]:
    """Return write options for a log copy: small gzipped part files if it is large, otherwise uncompressed."""
    return _GZIP_OPTIONS if rows.count() > MAX_PLAIN_ROWS else WRITE_OPTIONS


def write_single_line_csv(
    rows: DataFrame, folder: str, schema: str, *, plain: bool = False
) -> None:
    """Overwrite ``folder`` with CSV part files holding one record per line. ``plain`` disables compression."""
    options = WRITE_OPTIONS if plain else copy_options(rows)
    overwrite_writer(rows.selectExpr(*escape_exprs(schema))).options(**options).csv(
        folder
    )


def read_single_line_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_single_line_csv`, restoring escaped line breaks."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .csv(folder)
        .selectExpr(*unescape_exprs(schema))
    )


def escape_exprs(schema: str) -> list[str]:
    """Return one SQL expression per column, escaping line breaks in string columns."""
    return _replace_exprs(schema, _ESCAPES)


def unescape_exprs(schema: str) -> list[str]:
    """Return one SQL expression per column, reversing :func:`escape_exprs`."""
    return _replace_exprs(
        schema, [(escaped, original) for original, escaped in reversed(_ESCAPES)]
    )


def _replace_exprs(schema: str, replacements: Iterable[tuple[str, str]]) -> list[str]:
    template = "{0}"
    for old, new in replacements:
        template = f"replace({template}, '{old}', '{new}')"
    columns = map(str.split, schema.split(", "))
    return [
        f"{template.format(name)} AS {name}" if data_type == "string" else name
        for name, data_type in columns
    ]
