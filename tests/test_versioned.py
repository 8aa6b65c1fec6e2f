"""Tests for upsert write volume, partition pruning, snapshot isolation and write atomicity."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.operators.cleaning import with_date
from clickmill.plans import key_value
from clickmill.sources import stores
from clickmill.sources.versioned import KeyedTable, SnapshotTable, hash_partition_expr
from clickmill.streaming.live_totals import BuyerTotals
from tests.comparing import assert_same_rows
from tests.faults import get_file_mtimes
from tests.made_up import make_event, profile_key, table

SCHEMA = "n int, text string"


@pytest.fixture
def profile_store(spark, tmp_path) -> KeyedTable:
    keys = [*map(profile_key, range(200)), "", "c", "C_1", "c%", "žluť", "ż"]
    store = stores.PROFILES.at(spark, f"{tmp_path}/profiles")
    store.replace(
        table(
            spark,
            [{"row_key": key, "rfm": {"recency": "7"}} for key in keys],
            schema.PROFILE_STORE,
        )
    )
    return store


def count_rows_written(write_fn, table_dir: str | Path) -> int:
    """Run `write_fn` and count the rows in new Parquet files, asserting that existing ones are unchanged."""
    before = {
        path: mtime
        for path, mtime in get_file_mtimes(table_dir).items()
        if path.endswith(".parquet")
    }
    write_fn()
    after = get_file_mtimes(table_dir)
    assert len(before) >= 16 and before.items() <= after.items()
    return sum(
        pq.read_metadata(path).num_rows
        for path in after.keys() - before
        if path.endswith(".parquet")
    )


def get_scanned_partitions(df) -> set[str]:
    return {Path(path).parent.parent.name for path in df.inputFiles()}


@pytest.mark.parametrize("layout", [(), (["n"], hash_partition_expr(["n"], 2))])
def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, tmp_path, layout):
    store = (KeyedTable if layout else SnapshotTable)(
        spark, str(tmp_path), SCHEMA, *layout
    )
    assert store.read().count() == 0
    store.replace(table(spark, [(1, "old"), (2, "kept")], SCHEMA))
    with pytest.raises(PySparkException):
        store.replace(
            store.read().withColumn("text", F.raise_error(F.col("text")).cast("string"))
        )
    snapshot_df = store.read()
    for i in range(3):
        store.replace(table(spark, [(i, "new")], SCHEMA))
    assert_same_rows(snapshot_df, [(1, "old"), (2, "kept")])
    assert_same_rows(store.read(), [(2, "new")])


def test_upserts_are_compacted_and_expired_slots_are_reused(spark, tmp_path):
    store = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["n"],
        "n % 2",
        max_layers=2,
        retention=timedelta(0),
    )
    expected = {}
    for step in range(7):
        updates = {key: f"step {step}" for key in (0, step, step // 2)}
        store.upsert(table(spark, updates.items(), SCHEMA))
        expected |= updates
        assert_same_rows(store.read(), expected.items())
    assert len(list(tmp_path.glob("part=p0/slot=*"))) == 3
    with pytest.raises(ValueError, match="is parted by"):
        replace(store, parted_by="n % 3").read()


def test_new_purchase_writes_single_buyer_row(spark, tmp_path):
    job = BuyerTotals(spark, str(tmp_path))
    purchases = [make_event(event_type="purchase", user_id=n) for n in range(200)]
    job.backfill(table(spark, purchases))
    new_purchase_df = table(spark, [{**purchases[7], "price": 5.0}])
    assert (
        count_rows_written(lambda: job.backfill(new_purchase_df), tmp_path / "totals")
        == 1
    )
    job.compact()
    job.backfill(new_purchase_df)
    assert_same_rows(
        job.table().groupBy("frequency", "monetary").count(),
        [(1, 10.0, 199), (2, 15.0, 1)],
    )


def test_score_update_writes_single_profile_row(spark, profile_store):
    scores_df = table(
        spark, [(7, 1, 2, 3.0, 3, 4, 5, "Loyal")], schema.SEGMENTED_BUYERS
    )
    assert (
        count_rows_written(
            lambda: key_value.refresh_profiles(scores_df, profile_store.path),
            profile_store.path,
        )
        == 1
    )
    assert key_value.look_up_profiles(profile_store, [7]).first().rfm_segment == "Loyal"


def test_lookup_prunes_partitions_by_key(profile_store):
    result_df = key_value.look_up_profiles(profile_store, [1, 1, None, 999])
    assert_same_rows(
        result_df,
        [
            (1, "c4ca_1", True, 7, 0, 0.0, 0, 0, 0, "", -1),
            (999, "b706_999", False, *[None] * 8),
        ],
    )
    assert get_scanned_partitions(result_df) == {"part=p62", "part=p63"}
    assert (
        "PushedFilters: [In(row_key"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("prefix", "parts"), [("", 19), ("c", 1), ("c4c", 1), ("c%", 1), ("ž", 1), ("x", 0)]
)
def test_prefix_scan_numbers_keys_in_order_and_prunes_partitions(
    profile_store, prefix, parts
):
    keys = sorted(
        row.row_key
        for row in profile_store.read().collect()
        if row.row_key.startswith(prefix)
    )
    result_df = key_value.scan_prefix(profile_store, prefix).filter(
        "cell_name = 'recency'"
    )
    assert_same_rows(result_df.select("key_no", "row_key"), enumerate(keys, start=1))
    assert (
        len(get_scanned_partitions(stores.rows_with_prefix(profile_store, prefix)))
        == parts
    )
