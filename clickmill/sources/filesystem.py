"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that catalogs and readers resolve it to the same location."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List entry names, excluding hidden ones that Spark ignores. A missing directory yields an empty list."""
    fs, hadoop_path = _resolve(spark, directory)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see partial content."""
    with staging_beside(spark, path) as staging_path:
        fs, hadoop_path = _resolve(spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        publish_file(spark, staging_path, path)


def publish_file(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically rename a staged file to ``path``, overwriting any existing file."""
    fs, target = _resolve(spark, path)
    _, source = _resolve(spark, staging_path)
    with suppress(Py4JJavaError):
        if fs.rename(source, target):
            return
    # Some file systems need OVERWRITE to rename onto an existing file. Any other error recurs in this retry.
    rename_enum = _hadoop(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _hadoop(spark, "FileContext").getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )


@contextmanager
def staging_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``path``, and delete anything left there on exit."""
    parent_dir, separator, _ = path.rstrip("/").rpartition("/")
    staging_path = f"{parent_dir}{separator}.staging-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _resolve(spark, staging_path)
        fs.delete(hadoop_path, True)


@contextmanager
def single_part(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory for a single Spark part file, which is renamed to ``path`` on success."""
    with staging_beside(spark, path) as staging_dir:
        yield staging_dir
        (part_file,) = list_names(spark, staging_dir)
        publish_file(spark, f"{staging_dir}/{part_file}", path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")
