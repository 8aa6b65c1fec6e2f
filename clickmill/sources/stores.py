"""Key-value serving stores of string values, partitioned by ``row_key`` prefix and sorted within each partition."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.reshape import create_literal_df
from clickmill.sources.versioned import KeyedTable


class StoreLayout(NamedTuple):
    """A store's schema and the length in bytes of the key prefix it is partitioned by."""

    schema: str
    prefix_bytes: int

    def at(self, spark: SparkSession, path: str) -> KeyedTable:
        """Return the store at ``path`` with this layout."""
        return KeyedTable(
            spark,
            path,
            self.schema,
            ["row_key"],
            f"hex(left(binary(row_key), {self.prefix_bytes}))",
        )


# Funnel and retention keys are partitioned by month, and profiles by the first hex digit of their hash.
FUNNEL = StoreLayout(schema.FUNNEL_STORE, len("daily#yyyy-MM"))
RETENTION = StoreLayout(schema.RETENTION_STORE, len("yyyy-MM"))
PROFILES = StoreLayout(schema.PROFILE_STORE, 1)
LAYOUTS = {"funnel": FUNNEL, "retention": RETENTION, "profiles": PROFILES}


def rows_with_prefix(store: KeyedTable, prefix: str) -> DataFrame:
    """Return rows whose key starts with ``prefix`` (no wildcards), scanning only partitions that can match."""
    (partition_prefix,) = (
        create_literal_df(store.spark, [(prefix,)], "row_key string")
        .selectExpr(store.parted_by)
        .first()
    )
    partitions = [
        partition
        for partition in store.parts()
        if partition.startswith(partition_prefix)
    ]
    return store.read(partitions).filter(F.col("row_key").startswith(prefix))
