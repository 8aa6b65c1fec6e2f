"""Read deliveries (directories of raw CSV files) as text lines so that malformed records are preserved.

Each delivered file is a regular file or, if written in parallel, a ``file_name=<name>`` directory of part files.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.sources import filesystem

# By default, Spark also treats a bare carriage return as a line separator.
LINE_END = "\n"

_FILE_PARTITION_PREFIX = "file_name="

# Spark returns regular file names URL-encoded. Decoding is slow, so only decode the few that need it.
_DECODED_FILE_NAME_SQL = """if(
    contains(_metadata.file_name, '%'), url_decode(replace(_metadata.file_name, '+', '%2B')), _metadata.file_name
) AS file_name"""


def unpack(archive_df: DataFrame, output_dir: str) -> str:
    """Restore a delivery from a DataFrame of its lines into a new ``output_dir``, and return that path."""
    lines_df = archive_df.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
    lines_df.write.partitionBy("file_name").text(output_dir)
    return output_dir


def list_files(spark: SparkSession, delivery_dir: str) -> dict[str, str]:
    """Map each delivered file's name to its path."""
    if not filesystem.exists(spark, delivery_dir):
        raise FileNotFoundError(f"The delivery {delivery_dir} does not exist.")
    return {
        _file_name(entry): f"{delivery_dir}/{entry}"
        for entry in filesystem.list_names(spark, delivery_dir)
    }


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line_text`` for every line in a directory, single file or glob pattern."""
    if any(
        entry.startswith(_FILE_PARTITION_PREFIX)
        for entry in filesystem.list_names(spark, path)
    ):
        lines_df = spark.read.schema("line_text string, file_name string").text(
            path, lineSep=LINE_END
        )
        return lines_df.select("file_name", "line_text")
    return spark.read.text(path, lineSep=LINE_END).selectExpr(
        _DECODED_FILE_NAME_SQL, "value AS line_text"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read regular files like :func:`read_lines`, adding each line's ``line_no`` within its file.

    Lines are numbered within each block, then offset by the line count of the file's preceding
    blocks. Only one row per block needs to be sorted.
    """
    block_keys = ["file_path", "file_block_start"]
    lines_df = spark.read.text(path, lineSep=LINE_END).selectExpr(
        _DECODED_FILE_NAME_SQL,
        *[f"_metadata.{field}" for field in block_keys],
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *block_keys, (cumulative_lines - F.col("last_position")).alias("offset")
        )
    )
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    return lines_df.join(offsets_df, block_keys).select(
        "file_name", line_no, "line_text"
    )


def _file_name(entry: str) -> str:
    return (
        unquote(entry.removeprefix(_FILE_PARTITION_PREFIX))
        if entry.startswith(_FILE_PARTITION_PREFIX)
        else entry
    )
