"""Tests that compaction rewrites files without changing any rows."""

from __future__ import annotations

from datetime import date

import pytest

from clickmill.plans import compaction
from clickmill.queries import sql_parts as sql
from clickmill.queries.detail import dwd_compaction
from clickmill.sources.parquet import DatedTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import Fault, failing_at, get_file_mtimes
from tests.made_up import table

FIRST = date(2019, 10, 1)
SECOND = date(2019, 10, 2)
WRITE_BATCHES = [
    [(1, FIRST), (1, FIRST), (2, SECOND), (3, None)],
    [(4, FIRST), (5, None)],
    [(6, FIRST), (7, FIRST)],
]
ROWS = [row for rows in WRITE_BATCHES for row in rows]


@pytest.fixture
def stored(spark, tmp_path) -> DatedTable:
    partitioned_table = DatedTable(spark, f"{tmp_path}/table", "n int, dt date")
    for rows in WRITE_BATCHES:
        partitioned_table.append(table(spark, rows, partitioned_table.schema))
    return partitioned_table


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(stored):
    partition_mtimes = get_file_mtimes(f"{stored.path}/dt={SECOND}")
    assert set(compaction.compact(stored, rows_per_file=4)) == {FIRST, None}
    assert_same_rows(
        compaction.file_counts(stored), [(FIRST, 2, 5), (SECOND, 1, 1), (None, 1, 2)]
    )
    assert_same_rows(stored.read(), ROWS)
    assert (
        partition_mtimes
        and get_file_mtimes(f"{stored.path}/dt={SECOND}") == partition_mtimes
    )

    table_mtimes = get_file_mtimes(stored.path)
    assert (
        compaction.compact(stored, rows_per_file=4) == []
        and get_file_mtimes(stored.path) == table_mtimes
    )


def test_next_run_restores_partition_lost_during_swap(spark, stored):
    with failing_at(compaction, "_swap_in"), pytest.raises(Fault):
        compaction.compact(stored)
    table(spark, [], "n int").write.parquet(
        f"{stored.path}/dt={FIRST}", mode="overwrite"
    )
    compaction.compact(stored)
    assert_same_rows(stored.read(), ROWS)
    assert_same_rows(compaction.file_counts(stored).select("file_count"), [(1,)] * 3)


def test_compaction_query_counts_all_writes_and_rows(spark, awkward_data):
    writes_sql = f"""(SELECT {sql.EVENT_COLUMN_LIST}, 'log' AS write FROM user_behavior
                  UNION ALL SELECT {sql.EVENT_COLUMN_LIST}, (epoch_us(received_at) // 86400000000)::VARCHAR FROM behavior_feed)"""
    expected_sql = f"""
        SELECT dt, count(DISTINCT write)::INT AS write_count, 1 AS files_after, count(*) AS row_count,
               count(DISTINCT user_session) AS session_count, count(*) FILTER (WHERE price <= 0) AS illegal_price_count
        FROM {sql.with_event_date(writes_sql)} GROUP BY dt"""
    result_df = dwd_compaction(spark, awkward_data).filter(
        "files_before >= write_count"
    )
    assert_matches_sql(result_df.drop("files_before"), awkward_data, expected_sql)
