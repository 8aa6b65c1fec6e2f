"""Tests comparing distributed prefix sums with a standard window function."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmill.operators.prefix_sums import with_prefix_sum
from clickmill.session import setting
from tests.comparing import assert_same_rows


def test_prefix_sums_accumulate_across_range_partitions_of_skewed_group(spark):
    df = spark.range(500).withColumn(
        "kind", F.when(F.col("id") % 3 == 0, F.col("id") % 7)
    )
    expected_sum = F.sum("id").over(
        Window.partitionBy("kind").orderBy(F.desc("id"))
    ) - F.col("id")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_same_rows(
            with_prefix_sum(df, F.col("id"), [F.desc("id")], F.col("kind")),
            df.select("*", expected_sum),
        )
