"""End-to-end CLI tests, from input files to exports, for the warehouse and history pipelines."""

from __future__ import annotations

import uuid

import pytest

from clickmill.cli import main
from clickmill.queries.clusters import cluster_refit
from clickmill.queries.retention import RETENTION_INCREMENTAL_SQL
from tests.made_up import csv_line, make_event, write_csv_files


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command, replacing ``@`` with ``tmp_path``, and returns its exit code."""
    event_types = ("view", "purchase")
    october_events = [
        make_event(user_id=user_id, event_type=event_type, price=user_id * 5.0)
        for user_id in (1, 2, 3)
        for event_type in event_types
    ]
    files = {
        "2019-Oct.csv": october_events,
        "2019-Nov.csv": [make_event(day="2019-11-02")],
    }
    write_csv_files(
        tmp_path / "in",
        {name: list(map(csv_line, rows)) for name, rows in files.items()},
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def test_warehouse_pipeline_end_to_end(run, spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    warehouse_args = f"@/warehouse --database {database}"
    assert run(f"daily @/raw {warehouse_args} --as-of 2019-12-01") == 1
    assert run(f"land @/in @/raw {warehouse_args}") == 0
    assert run(f"load @/raw {warehouse_args} --month 2019-11 --month 2019-12") == 0
    assert spark.table(f"{database}.dwd_user_behavior").count() == 1

    assert (
        run(
            f"daily @/raw {warehouse_args} --as-of 2019-12-01 --since 2019-10-01 --totals"
        )
        == 0
    )
    assert run(f"segment {warehouse_args}") == 0
    assert run(f"export-csv @/warehouse @/serving --database {database}") == 0
    assert spark.table(f"{database}.dwd_user_behavior").count() == 7
    assert (
        spark.read.csv(f"{tmp_path}/serving/export=user_clusters", header=True).count()
        == 3
    )

    gated_command = f"gated @/raw {warehouse_args} @/gated --first-day 2019-10-01 --last-day 2019-11-30 --deduplicate"
    assert (run(gated_command), run(f"{gated_command} --waive")) == (1, 0)

    assert run("extract-month @/in @/resent 2019-10") == 0
    assert run(f"replace-days @/resent {warehouse_args}") == 0
    assert spark.table(f"{database}.dwd_user_behavior").count() == 7


def test_history_rerun_overwrites_all_outputs(run, tmp_path):
    assert run("history @/in @/out") == 0
    assert run("history @/in/2019-Nov.csv @/out") == 0
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("out/detail/dt=*")
    ] == ["dt=2019-11-02"]
    assert (tmp_path / "out/serving/user_retention.csv").read_text().splitlines()[
        1:
    ] == ["2019-11-02,0,1,1,1.0000"]


def test_queries_and_streams_run_by_name(run, spark, sample_data, tmp_path, capsys):
    assert run("queries") == 0
    assert "kpi_governed" in capsys.readouterr().out
    assert run(f"query kpi_governed {sample_data} --save-to @/kpis") == 0
    assert spark.read.parquet(f"{tmp_path}/kpis").count() == 1
    assert run(f"stream hourly {sample_data} @/hours --compact") == 0
    assert "hour_start" in capsys.readouterr().out
    assert run("query kpi_governed @/nowhere") == 1
