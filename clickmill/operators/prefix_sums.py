"""Running totals and row numbers within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.session import materialize


def with_prefix_sum(
    df: DataFrame, amount: Column, order_by: Sequence[Column | str], within: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per ``within`` group. Null keys form one group.

    Unlike a plain window, this distributes a large group across many tasks. Rows are range-partitioned,
    each partition is summed independently, and only the partition totals are accumulated per group.
    """
    keyed = df.select("*", F.struct(within.alias("value")).alias("sum_group"))
    partitioned = keyed.repartitionByRange("sum_group", *order_by).select(
        "*", F.spark_partition_id().alias("sum_range")
    )
    partitioned = materialize(partitioned)
    key_cols = ["sum_group", "sum_range"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value).over(window))

    totals = partitioned.groupBy(*key_cols).agg(F.sum(amount).alias("sum_total"))
    offsets = totals.select(
        *key_cols,
        sum_preceding(F.col("sum_total"), key_cols[:1], key_cols[1:]).alias(
            "sum_offset"
        ),
    )
    prefix_sum = F.col("sum_offset") + sum_preceding(amount, key_cols, order_by)
    return partitioned.join(offsets, key_cols).select(
        *df.columns, prefix_sum.alias("before")
    )
