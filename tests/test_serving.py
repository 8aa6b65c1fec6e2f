"""Tests for the serving layer: CSV exports, database tables and key-value stores."""

from __future__ import annotations
from datetime import date

import pytest

from clickmill import schema
from clickmill.operators import profiles
from clickmill.plans import key_value
from clickmill.queries import sql_parts as sql
from clickmill.queries.clusters import user_clusters
from clickmill.queries.key_value import profile_store_publish
from clickmill.sources.inputs import read_input
from clickmill.sources.warehouse import MetricFolder
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import profile_key, table

DAY = date(2019, 10, 1)
FUNNEL_ROWS = [
    ("view", 2, 1, "brand", None, 'a,"ž"'),
    ("view", 3, 2, "daily", DAY, None),
]
BUYER_ROWS = [(1, 2, 3, 12345678.9), (2, None, 1, None)]


@pytest.fixture
def store(spark, tmp_path) -> MetricFolder:
    store = MetricFolder(spark, f"{tmp_path}/metrics")
    store.replace("funnel_stats", table(spark, FUNNEL_ROWS, schema.FUNNEL))
    store.replace(
        "user_retention", table(spark, [(DAY, 1, 1, 7000, 1 / 7000)], schema.RETENTION)
    )
    store.replace("user_rfm", table(spark, BUYER_ROWS, schema.BUYERS))
    return store


def test_publish_funnel_upserts_by_key(spark, tmp_path):
    key_value.publish_funnel(table(spark, FUNNEL_ROWS, schema.FUNNEL), str(tmp_path))
    updated_row = ("view", 9, 9, "daily", DAY, None)
    published = key_value.publish_funnel(
        table(spark, [updated_row], schema.FUNNEL), str(tmp_path)
    )
    assert_same_rows(published.typed, [FUNNEL_ROWS[0], updated_row])


def test_publish_profiles_includes_unclustered_buyers_and_is_idempotent(
    spark, tmp_path
):
    buyers_df = table(
        spark,
        [(user_id, 1, 2, 0.0, 3, 4, 5, "Loyal") for user_id in (7, 8)],
        schema.SEGMENTED_BUYERS,
    )
    for _ in range(2):
        clusters_df = table(spark, [(7, 1, 2, 0.0, 3)], schema.CLUSTERED_BUYERS)
        published_df = key_value.publish_profiles(buyers_df, clusters_df, str(tmp_path))
    expected_cells = ("1", "2", "0.00", "3", "4", "5", "Loyal")
    assert_same_rows(
        profiles.flatten_cells(published_df),
        [
            (profile_key(7), *expected_cells, "3"),
            (profile_key(8), *expected_cells, "-1"),
        ],
    )


def test_published_profiles_match_segments_and_clusters_computed_from_log(
    spark, awkward_data
):
    _, segment_rows = run_sql(
        awkward_data, f"{sql.LOG_AND_BUYER_CTES} FROM eight_segments"
    )
    cluster_by_user = {
        row.user_id: row.prediction
        for row in user_clusters(spark, awkward_data).collect()
    }
    assert_same_rows(
        profile_store_publish(spark, awkward_data),
        [
            (
                profile_key(user_id),
                str(recency),
                str(frequency),
                f"{monetary:.2f}",
                *map(str, scores),
                str(cluster_by_user[user_id]),
            )
            for user_id, recency, frequency, monetary, *scores in segment_rows
        ],
    )


def test_profile_upsert_is_idempotent(spark, awkward_data, tmp_path):
    existing_df = read_input(spark, awkward_data, "profile_store")
    updates_df = table(
        spark,
        [(user_id, 1, 2, 3.0, 3, 4, 5, "Loyal") for user_id in (1, 4_000_000_060)],
        schema.SEGMENTED_BUYERS,
    )
    first_run_df, second_run_df = (
        key_value.refresh_profiles(updates_df, str(tmp_path), inherited=existing_df)
        for _ in range(2)
    )
    assert_same_rows(
        profiles.flatten_cells(second_run_df).drop("change_kind"),
        profiles.flatten_cells(first_run_df).drop("change_kind"),
    )
    assert second_run_df.filter("change_kind = 'updated'").count() == 2


def test_restore_writes_both_buyer_tables_and_rejected_keys(
    spark, awkward_data, tmp_path
):
    store = MetricFolder(spark, str(tmp_path))
    profiles_df = read_input(spark, awkward_data, "profile_store")
    restored_df = key_value.restore_buyer_tables(
        profiles_df, store, f"{tmp_path}/left_out"
    )

    for table_name in ("user_segments", "user_clusters"):
        assert_same_rows(
            store.read(table_name), restored_df.select(*store.read(table_name).columns)
        )
    rejected_keys = [
        "",
        "tmp-77",
        "0000_guest7",
        "0000_7_7",
        f"0000_{2**63}",
        profile_key(-7),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/left_out"), [(key,) for key in rejected_keys]
    )
    assert (
        profiles.search(profiles.typed_profiles(profiles_df)).count()
        == restored_df.count()
    )
