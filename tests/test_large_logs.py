"""Tests for the large-log code paths, run on a small log by lowering the size thresholds."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators import cleaning, folding
from clickmill.operators.bots import drop_bots, sessions_over_threshold
from clickmill.operators.funnel import build_funnel_table
from clickmill.operators.summaries import product_daily
from clickmill.plans.month_loads import load_months
from clickmill.plans.storage_comparison import write_both_formats
from clickmill.queries import common, detail
from clickmill.queries.catalogue import all_queries
from clickmill.schema import EVENT_COLUMNS
from clickmill.session import setting
from clickmill.sources import csv_files, parquet
from clickmill.sources.raw_tables import CsvRawTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    make_event,
    make_message,
    generate_random_events,
    table,
    write_tables,
)
from tests.test_query_plans import get_executed_plan

DAYS = ["2019-10-01", "2019-10-31", "2019-11-01", "2019-12-30"]
# Synthetic data: dirty events, some duplicates, one heavily duplicated event, a bot session, and edge-case prices.
BASE_EVENTS = generate_random_events(3, 1500, DAYS)
EVENT_LOG = [
    *BASE_EVENTS,
    *[{**row, "dt_month": "2019-12"} for row in BASE_EVENTS[:40]],
    *[make_event(user_session=None)] * 400,
    *[
        make_event(day=DAYS[i % 4], user_session="bot", product_id=i)
        for i in range(501)
    ],
    *[
        make_event(price=price)
        for price in (0.0, -0.0, float("nan"), float("nan"), None, None)
    ],
]


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    """Lower the size thresholds so that EVENT_LOG is treated as large."""
    monkeypatch.setattr(folding, "FEW_ROWS", 0)
    monkeypatch.setattr(folding, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(csv_files, "MAX_PLAIN_ROWS", 100)


@pytest.fixture
def checked(spark, tmp_path):
    """Return a function that runs a query on the log, checks it against its reference SQL, and returns the result."""
    feed = [
        make_message(row, i)
        for i, row in enumerate([make_event(user_id=77)] * 2 + BASE_EVENTS[:20])
    ]
    data_dir = write_tables(tmp_path, user_behavior=EVENT_LOG, behavior_feed=feed)

    def run_and_validate(name: str) -> DataFrame:
        query = all_queries()[name]
        result = query.run(spark, data_dir)
        assert_matches_sql(result, data_dir, query.sql)
        return result

    return run_and_validate


@pytest.fixture
def compared(monkeypatch):
    """Record how many rows each deduplication compares by value, which requires shuffling the full rows."""
    counts = []

    def merge_repeats_spy(df, key, merge):
        candidate_counts = []
        merged_df = folding.merge_repeats(
            df,
            key,
            lambda candidates_df: candidate_counts.append(candidates_df.count())
            or merge(candidates_df),
        )
        counts.append(sum(candidate_counts))
        return merged_df

    monkeypatch.setattr(cleaning, "merge_repeats", merge_repeats_spy)
    return counts


def test_gated_batch_dedup_shuffles_only_duplicates(checked, compared):
    checked("daily_batch_gated")
    assert max(compared) < len(EVENT_LOG) / 3


@pytest.mark.parametrize("deliveries", [1, 2])
def test_dedup_matches_distinct_at_low_and_high_duplicate_rates(spark, deliveries):
    # The first two events collide, since nulls do not contribute to a hash.
    edge_cases = [
        make_event(brand=None, category_code="x"),
        make_event(brand="x", category_code=None),
        make_event(user_id=99, price=-0.0),
    ]
    raw_df = table(spark, (EVENT_LOG + edge_cases) * deliveries)
    expected_df = raw_df.drop("dt_month").distinct()
    assert sorted(map(repr, cleaning.deduplicate_events(raw_df).collect())) == sorted(
        map(repr, expected_df.collect())
    )


@pytest.mark.parametrize("size", [6_000, 24_000])
def test_aggregation_rows_per_task_stay_bounded_as_input_grows(spark, size):
    df = spark.range(size, numPartitions=1).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    aggregated_df = folding.aggregate_by_key(
        df, ["key"], lambda input_df: input_df.groupBy("key").count()
    )
    assert_same_rows(aggregated_df, df.groupBy("key").count())
    assert (
        max(
            row["count"]
            for row in aggregated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600
    )


def test_conversion_rates_are_not_aggregated_in_scan_tasks(checked):
    plan = get_executed_plan(checked("funnel_rates"))
    assert re.search(
        r"hashpartitioning\(user_session#\d+, user_id#\d+L, \d+\), REPARTITION_BY_NUM",
        plan,
    )


def test_large_csv_copy_is_compressed_unless_plain_csv_is_set(spark, checked, tmp_path):
    checked("storage_format_comparison")
    log_df = table(spark, EVENT_LOG)
    for plain_csv, suffix in ((False, ".csv.gz"), (True, ".csv")):
        csv_df, _ = write_both_formats(
            log_df, f"{tmp_path}/copies", plain_csv=plain_csv
        )
        assert all(path.endswith(suffix) for path in csv_df.inputFiles())
        assert_same_rows(csv_df, log_df.drop("dt_month"))


@pytest.fixture
def raw_suffixes(monkeypatch, tmp_path):
    """Return a function that collects the extensions of the raw files written by queries."""
    monkeypatch.setattr(
        common, "run_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    return lambda: {path.suffix for path in tmp_path.glob("raw/*/part-*")}


def test_incremental_load_reads_compressed_files(checked, raw_suffixes):
    checked("dwd_incremental_load")
    assert raw_suffixes() == {".gz"}


def test_month_load_writes_ledger_and_date_partitions_with_zstd(
    spark, warehouse, tmp_path
):
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    raw.store(table(spark, [make_event()]))
    load_months(raw)
    assert [
        path.suffixes[-2] for path in tmp_path.glob("warehouse/**/part-*.parquet")
    ] == [".zstd"] * 2


def test_raw_write_does_not_change_writer_config_for_other_threads(
    spark, warehouse, tmp_path, monkeypatch
):
    observed_values = []
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(
        "pyspark.sql.DataFrameWriter.csv",
        lambda *_: observed_values.append(spark.conf.get(config_key)),
    )
    CsvRawTable(warehouse, f"{tmp_path}/raw").store(table(spark, [make_event()]))
    assert observed_values == ["0"]


def test_sessions_with_hash_collision_are_counted_separately(spark):
    tokens_df = spark.range(300_000).selectExpr("md5(string(id)) AS token")
    hash_groups_df = tokens_df.groupBy(F.hash("token")).agg(
        F.min("token").alias("one"), F.max("token").alias("other")
    )
    _, session_a, session_b = hash_groups_df.filter("one <> other").first()
    counts = [
        (session_a, 300),
        (session_a, 201),
        (session_b, 500),
        (None, 900),
        ("small", 1),
    ]
    assert_same_rows(
        sessions_over_threshold(
            table(spark, counts, "user_session string, event_count bigint"), 500
        ),
        [(session_a, 501)],
    )


def test_cleaning_dedup_shuffles_only_duplicates(checked, compared):
    checked("dwd_clean")
    assert max(compared) < len(EVENT_LOG) / 3


def test_ledger_is_shuffled_once(spark, warehouse, tmp_path, monkeypatch):
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    raw.store(table(spark, EVENT_LOG))
    writer = Mock(wraps=parquet.replacing_partitions)
    monkeypatch.setattr(parquet, "replacing_partitions", writer)
    load_months(raw)
    assert (
        get_executed_plan(writer.call_args.args[0]).count("Exchange hashpartitioning")
        == 1
    )


def test_feed_merge_dedup_shuffles_only_duplicates(checked, compared):
    checked("dwd_feed_merge")
    assert max(compared) < len(EVENT_LOG) / 3


def test_daily_batch_reads_compressed_files(checked, raw_suffixes):
    checked("daily_batch")
    assert raw_suffixes() == {".gz"}


def test_partition_inventory_dedup_shuffles_only_duplicates(checked, compared):
    checked("dwd_partition_inventory")
    assert max(compared) < len(EVENT_LOG) / 3


def test_kpi_trends_do_not_shuffle_by_session(checked):
    assert not re.search(
        r"hashpartitioning\(dt#\d+, \w+#\d+, user_session#",
        get_executed_plan(checked("kpi_trends")),
    )


def test_product_summary_shuffles_once(spark):
    events = [make_event(product_id=i % 50, user_id=i) for i in range(900)]
    assert (
        get_executed_plan(
            product_daily(cleaning.with_date(table(spark, events)))
        ).count("Exchange hashpartitioning")
        == 1
    )


def test_product_summary_dedup_shuffles_only_duplicates(checked, compared):
    checked("dws_product_daily")
    assert max(compared) < len(EVENT_LOG) / 3


def test_month_load_reads_compressed_files(checked, raw_suffixes):
    checked("dwd_month_load")
    assert raw_suffixes() == {".gz"}


def test_labelling_does_not_shuffle_events(checked):
    assert "hashpartitioning(event_time" not in get_executed_plan(
        checked("event_report_labels")
    )


def test_user_summary_dedup_shuffles_only_duplicates(checked, compared):
    checked("dws_user_daily")
    assert max(compared) < len(EVENT_LOG) / 3


def test_quality_gate_holds_only_duplicates_in_memory(checked, compared):
    checked("dwd_quality_gate")
    assert max(compared) < len(EVENT_LOG) / 3


def test_governed_kpis_dedup_shuffles_only_duplicates(checked, compared):
    checked("kpi_governed")
    assert max(compared) < len(EVENT_LOG) / 3


def test_outlier_flags_dedup_shuffles_only_duplicates(checked, compared):
    checked("price_outlier_flags")
    assert max(compared) < len(EVENT_LOG) / 3


def test_reconciliation_holds_only_duplicates_in_memory(checked, compared):
    checked("dwd_reconciliation")
    assert max(compared) < len(EVENT_LOG) / 3


def test_partition_repair_handles_compressed_files(checked, raw_suffixes):
    checked("ods_partition_repair")
    assert raw_suffixes() == {".gz"}


def test_raw_table_reads_mixed_compressed_and_uncompressed_partitions(
    spark, warehouse, tmp_path, raw_suffixes
):
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    small_month_events = [make_event(day="2021-01-01")]
    raw.store(table(spark, EVENT_LOG))
    raw.store(table(spark, small_month_events))
    assert raw_suffixes() == {".csv", ".gz"}
    assert_same_rows(raw.read(), table(spark, EVENT_LOG + small_month_events))


@pytest.fixture
def gathered(spark, monkeypatch):
    """Record the columns of each DataFrame rebalanced for a partitioned write."""
    rebalanced_columns = []
    dataframe_cls = type(spark.range(0))
    original_hint = dataframe_cls.hint

    def hint_spy(df, name, *parameters):
        if name == "rebalance":
            rebalanced_columns.append(df.columns)
        return original_hint(df, name, *parameters)

    monkeypatch.setattr(dataframe_cls, "hint", hint_spy)
    return rebalanced_columns


@pytest.fixture
def detail_codecs(monkeypatch, tmp_path):
    """Return a function that collects the compression codecs of the detail files written by queries."""
    monkeypatch.setattr(
        detail, "run_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    return lambda: {
        path.suffixes[-2] for path in tmp_path.glob("detail/**/part-*.parquet")
    }


def test_cleaning_shuffles_single_timestamp_column_and_writes_zstd(
    checked, gathered, detail_codecs
):
    checked("dwd_clean")
    assert gathered == [[*EVENT_COLUMNS, "price_is_illegal", "dt"]]
    assert detail_codecs() == {".zstd"}


def test_feed_merge_writes_existing_and_inserted_rows_with_zstd(checked, detail_codecs):
    assert sum(row.rows_inserted for row in checked("dwd_feed_merge").collect()) == 1
    assert detail_codecs() == {".zstd"}


def test_partition_inventory_shuffles_single_timestamp_column_and_writes_zstd(
    checked, gathered, detail_codecs
):
    checked("dwd_partition_inventory")
    assert gathered == [[*EVENT_COLUMNS, "price_is_illegal", "dt"]]
    assert detail_codecs() == {".zstd"}


@pytest.fixture
def gathered_rows(monkeypatch):
    """Record the number of rows shuffled for each partitioned write."""
    counts = []
    original_gathered_by = parquet.gathered_by
    monkeypatch.setattr(
        parquet,
        "gathered_by",
        lambda df, *args: counts.append(df.count()) or original_gathered_by(df, *args),
    )
    return counts


def test_daily_batch_does_not_shuffle_large_months_by_date(
    checked, gathered_rows, monkeypatch
):
    monkeypatch.setattr(folding, "ROWS_PER_TASK", 100)
    checked("daily_batch")
    assert 0 < sum(gathered_rows) < len(EVENT_LOG) / 5


def test_large_unsorted_month_has_bounded_file_count_and_can_be_reloaded(
    spark, warehouse, tmp_path, gathered_rows
):
    # Synthetic data: a month with unsorted dates and a bot, plus a small month with a late row and a null event time.
    october_events = [
        make_event(day=f"2019-10-{i % 31 + 1:02}", user_session=f"s{i}")
        for i in range(900)
    ]
    october_events += [make_event(user_session="bot")] * 501
    november_events = [
        {**row, "dt_month": "2019-11"}
        for row in (
            make_event(day="2019-11-01"),
            make_event(),
            make_event(event_time=None),
        )
    ]
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    for price in (1.0, 2.0):
        log_df = table(
            spark, [{**row, "price": price} for row in october_events + november_events]
        )
        raw.store(log_df.repartition(8))
        raw.register()
        load_months(raw)
        assert_same_rows(
            warehouse.detail(), cleaning.to_warehouse_detail(drop_bots(log_df))
        )
        assert len(warehouse.detail().inputFiles()) <= 3 * 31 + len(november_events)
    assert gathered_rows == [len(november_events)] * 2


def test_large_month_load_removes_duplicates_delivered_in_later_month(
    spark, warehouse, tmp_path
):
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    log_df = table(spark, EVENT_LOG)
    raw.store(log_df)
    load_months(raw, deduplicate=True)
    assert (
        warehouse.detail().count()
        == drop_bots(log_df).drop("dt_month").distinct().count()
    )


def test_ledger_merge_uses_more_partitions_than_log_scan(
    spark, warehouse, tmp_path, monkeypatch
):
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    raw.store(table(spark, EVENT_LOG))
    writer = Mock(wraps=parquet.replacing_partitions)
    monkeypatch.setattr(parquet, "replacing_partitions", writer)
    with setting(spark, "spark.sql.shuffle.partitions", "2"), setting(
        spark, "spark.sql.files.maxPartitionBytes", "1m"
    ):
        load_months(raw)
        num_scan_partitions = raw.read().rdd.getNumPartitions()
    exchange_match = re.search(
        r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE",
        get_executed_plan(writer.call_args.args[0]),
    )
    assert int(exchange_match[1]) > num_scan_partitions > 2


def test_funnel_table_shuffles_sessions_once(spark, checked):
    checked("funnel_stats_warehouse")
    events = [
        make_event(day=DAYS[i % 4], user_id=i % 301, user_session=f"s{i % 601}")
        for i in range(900)
    ]
    plan = get_executed_plan(
        build_funnel_table(cleaning.with_date(table(spark, events)), ["acme"])
    )
    assert re.findall(
        r"Exchange hashpartitioning\(.*user_session#.*\), (\w+)", plan
    ) == ["REPARTITION_BY_NUM"]
