"""Tests for file and catalog round trips, and for cleanup after failed writes."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickmill import schema, session
from clickmill.sources import csv_files, deliveries, filesystem, inputs, parquet
from clickmill.sources.raw_tables import CsvRawTable
from clickmill.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.faults import get_file_mtimes
from tests.made_up import (
    HEADER,
    EDGE_CASE_TEXTS,
    make_event,
    generate_random_events,
    table,
    write_csv_files,
)


def build_failing_df(df):
    """Return a DataFrame that raises an error when evaluated."""
    return df.repartition(2).filter(
        F.raise_error(F.spark_partition_id().cast("string")).isNull()
    )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="user_behavior.parquet"):
        inputs.read_log(spark, str(tmp_path))


def test_raw_table_round_trip_preserves_all_values(spark, warehouse, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        '"',
        '""',
        "a\rb",
        "a\r\nb",
        "ends\r",
        "#note",
        "\\N",
        "null",
        HEADER,
        "x" * 20_000,
    ]
    texts += ["␛", "␛n", "␛\n␛e␛r", "\\n"]
    edge_cases = [
        make_event(event_time=text, brand=text, user_session=text) for text in texts
    ]
    log_df = table(
        spark, [*generate_random_events(0, 300), *edge_cases, {"dt_month": "2019-10"}]
    )
    raw = CsvRawTable(warehouse, f"{tmp_path}/it's raw")
    raw.store(log_df)
    assert_same_rows(raw.read(), log_df)


def test_single_raw_file_is_split_across_tasks(spark, warehouse, tmp_path):
    log_df = table(
        spark,
        [{**row, "dt_month": "2019-10"} for row in generate_random_events(0, 300)],
    )
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    raw.store(log_df.repartition(1))
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        assert len(raw.read().inputFiles()) == 1
        assert raw.read().select(F.spark_partition_id()).distinct().count() > 4
        assert_same_rows(raw.read(), log_df)


def test_partition_recovery_finds_new_months_without_modifying_files(
    spark, warehouse, tmp_path
):
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    raw.store(table(spark, [make_event()]))
    assert raw.register() == ["2019-10"]
    raw.store(table(spark, [make_event(day="2019-11-01")] * 2))
    assert raw.read().count() == 1

    original_mtimes = get_file_mtimes(raw.folder)
    assert raw.register() == raw.register() == ["2019-10", "2019-11"]
    assert (raw.read().count(), raw.read(["2019-11"]).count()) == (3, 2)
    assert get_file_mtimes(raw.folder) == original_mtimes


def test_read_days_scans_only_requested_partitions(spark, tmp_path):
    days = [date(2019, 10, 1), date(2019, 10, 2), date(987, 1, 1), None]
    partitioned_table = parquet.DatedTable(spark, f"{tmp_path}/days", "n int, dt date")
    partitioned_table.append(
        table(spark, list(enumerate(days)), partitioned_table.schema)
    )

    selected_df = partitioned_table.read_days([*days[1:], date(2030, 1, 1)])
    assert_same_rows(selected_df, list(enumerate(days))[1:])
    assert len(selected_df.inputFiles()) == 3


def test_csv_file_overwrite_is_atomic(spark, tmp_path):
    path = tmp_path / "report.csv"
    for rows in ([(9, "old")], [(2, "a,b"), (1, None)]):
        csv_files.write_file(table(spark, rows, "n int, text string"), str(path), ["n"])
    with pytest.raises(PySparkException):
        csv_files.write_file(
            build_failing_df(table(spark, [(3, "x")], "n int, text string")),
            str(path),
            ["n"],
        )

    assert filesystem.read_text(spark, str(path)) == 'n,text\n1,\n2,"a,b"\n'
    assert not list(tmp_path.glob("*staging*"))


def test_empty_catalog_discovers_tables_in_warehouse_directory(spark, warehouse):
    warehouse.replace("user_rfm", table(spark, [(1, 2, 3, 4.0)], schema.BUYERS))
    rows = [{"user_id": 1, "dt": date(2019, 10, 1)}, {"user_id": 2}]
    warehouse.replace_days(table(spark, rows, schema.WAREHOUSE_DETAIL))

    reopened = Warehouse.open(spark, f"{warehouse.database}_again", warehouse.folder)
    assert reopened.has("user_rfm") and not reopened.has("user_clusters")
    assert_same_rows(reopened.read("user_rfm"), [(1, 2, 3, 4.0)])
    assert_same_rows(
        reopened.detail().select("user_id", "dt"), [(1, date(2019, 10, 1)), (2, None)]
    )


def test_warehouse_replaces_own_tables_and_rejects_tables_in_other_locations(
    spark, warehouse, tmp_path
):
    buyers_df = table(spark, [(1, 2, 3, 4.0)], schema.BUYERS)
    other_warehouse = Warehouse.open(
        spark, warehouse.database, f"{tmp_path}/another house"
    )
    for _ in range(2):
        other_warehouse.replace("user_rfm", buyers_df)
    with pytest.raises(ValueError, match="not this warehouse's"):
        warehouse.read("user_rfm")
    assert_same_rows(spark.table(f"{warehouse.database}.ads_user_rfm"), buyers_df)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(2, 300)],
        "b b.csv": ["only"],
    }
    delivery = write_csv_files(tmp_path, files)
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", "400"):
        assert_same_rows(
            deliveries.read_numbered_lines(spark, delivery),
            [
                (name, n, line)
                for name, lines in files.items()
                for n, line in enumerate([HEADER, *lines], start=1)
            ],
        )


def test_config_override_restores_original_value(spark):
    config_key = "spark.sql.sources.partitionOverwriteMode"
    original_value = spark.conf.get(config_key)
    with session.setting(spark, config_key, "dynamic"):
        assert spark.conf.get(config_key).lower() == "dynamic"
    assert spark.conf.get(config_key) == original_value


def test_run_folder_is_under_checkpoint_dir(spark):
    assert session.run_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(mock_spark)
