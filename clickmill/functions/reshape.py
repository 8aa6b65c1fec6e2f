"""Helpers for building small reports from columns, literals and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stack_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Record values may be columns or literals.

    This lets a single aggregation pass produce a report with one row per rule, column or stage.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values without using a Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position, using the column names of the first."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
