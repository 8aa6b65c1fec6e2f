"""Tests for scans and shuffles in executed plans, which checking results on small inputs would not cover."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from clickmill.operators import funnel, prices, retention, rfm
from clickmill.operators.bots import drop_bots
from clickmill.plans.detail import build_detail
from clickmill.queries.catalogue import all_queries
from clickmill.queries.common import (
    read_dated_log,
    read_detail_rows,
    read_distinct_events,
)
from clickmill.sources.inputs import read_log
from clickmill.sources.raw_tables import CsvRawTable


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, without the AQE initial plan sections."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(
        r"^(?P<margin>[ :]*)\+- == Initial Plan ==\n(?:(?P=margin)[ :].*\n)*",
        "",
        plan,
        flags=re.MULTILINE,
    )


def get_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each file scan in the plan."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan \w+ \S*\[(.*?)]", plan)
    ]


def test_funnel_table_reads_five_columns_in_one_scan(spark, awkward_data):
    plan = get_executed_plan(
        funnel.build_funnel_table(read_dated_log(spark, awkward_data), ["acme"])
    )
    assert get_scan_columns(plan) == [
        {"event_time", "event_type", "brand", "user_id", "user_session"}
    ]


def test_retention_reads_two_columns_and_parses_timestamps_once(spark, awkward_data):
    plan = get_executed_plan(
        retention.cohort_retention(read_dated_log(spark, awkward_data))
    )
    assert get_scan_columns(plan) == [{"event_time", "user_id"}]
    assert plan.count("as timestamp_ntz") == 1 and "Join" not in plan


def test_buyer_totals_pushes_down_purchase_filter(spark, awkward_data):
    assert "EqualTo(event_type,purchase)" in get_executed_plan(
        rfm.buyer_totals(read_detail_rows(spark, awkward_data))
    )


def test_drop_bots_does_not_shuffle_log(spark, awkward_data):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        drop_bots(read_log(spark, awkward_data))
    )


def test_outlier_threshold_reuses_deduplicated_rows(spark, awkward_data):
    assert (
        len(
            get_scan_columns(
                get_executed_plan(
                    prices.with_outlier_reason(
                        read_distinct_events(spark, awkward_data)
                    )
                )
            )
        )
        == 1
    )


def test_date_and_month_filters_prune_partitions(
    spark, awkward_data, warehouse, tmp_path
):
    log_df = read_log(spark, awkward_data)
    raw = CsvRawTable(warehouse, f"{tmp_path}/raw")
    raw.store(log_df)
    detail_df = build_detail(log_df, f"{tmp_path}/detail").read()
    assert re.search(
        r"PartitionFilters: \[[^]]*2019-10\b",
        get_executed_plan(raw.read(["2019-10"]).select("price")),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2019-10-01",
        get_executed_plan(detail_df.filter(detail_df.dt == date(2019, 10, 1))),
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_quantiles",
        "session_size_stats",
        "price_sample",
        "kpi_governed",
        "kpi_trends",
        "funnel_rates",
        "brand_sales_share",
    ],
)
def test_report_scans_log_once_without_python_udfs_or_cross_joins(
    spark, awkward_data, name
):
    plan = get_executed_plan(all_queries()[name].run(spark, awkward_data))
    assert len(get_scan_columns(plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
