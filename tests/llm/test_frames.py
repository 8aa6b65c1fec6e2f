"""Tests that the skew-aware lookup matches a plain left join without shuffling hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickmill.llm.frames import with_looked_up
from clickmill.session import setting
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_hot_key_stays_distributed_regardless_of_broadcast_threshold(
    spark, broadcast_bytes
):
    df = spark.range(0, 900, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, nullif(id % 200, 7))")
    )
    counts = df.groupBy("key").count().filter("key % 2 != 0")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        result = with_looked_up(df, counts, "key", "count", broadcast_bytes)
        assert_same_rows(result, df.join(counts, "key", "left"))
        assert (
            result.select("key", F.spark_partition_id())
            .filter("key = -1")
            .distinct()
            .count()
            == 6
        )
