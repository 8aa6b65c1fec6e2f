"""Streaming jobs end with the same table whatever the order, the batches and the stops."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickmill import schema
from clickmill.queries import streams
from clickmill.sources.inputs import SCHEMAS, read_log, stream_input
from clickmill.sources.parquet import DatedTable
from clickmill.sources.versioned import KeyedTable
from clickmill.streaming.bot_alerts import BotAlerts
from clickmill.streaming.detail_ingest import DetailIngest
from clickmill.streaming.live_totals import BuyerTotals, DailyFunnel, HourlyKpis
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import Fault, failing_at
from tests.made_up import (
    make_arrow_table,
    build_edge_case_tables,
    make_event,
    make_message,
    table,
)

# Each job with its input, its definition, and the first write of one of its batches.
JOBS = {
    DetailIngest: (
        "behavior_feed",
        streams.STREAM_DWD_INGEST_SQL,
        (DatedTable, "append"),
    ),
    DailyFunnel: (
        "behavior_feed",
        streams.STREAM_DAILY_FUNNEL_SQL,
        (DatedTable, "append"),
    ),
    HourlyKpis: (
        "behavior_feed",
        streams.STREAM_HOURLY_KPIS_SQL,
        (DatedTable, "append"),
    ),
    BuyerTotals: (
        "behavior_feed",
        streams.STREAM_RFM_UPSERT_SQL,
        (DatedTable, "append"),
    ),
    BotAlerts: ("user_behavior", streams.STREAM_BOT_ALERTS_SQL, (KeyedTable, "upsert")),
}


def write_parquet_batch(data_dir: Path, name: str, rows: list[dict]) -> None:
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[name]),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_shuffled_batches_and_stops_change_nothing(spark, awkward_data, tmp_path, kind):
    name, definition, first_write = JOBS[kind]
    rows = build_edge_case_tables()[name]
    random.Random(0).shuffle(rows)
    # The bot is complete in the second batch, so that the job has something to write when it is stopped.
    rows.sort(key=lambda row: row["user_session"] != "over the limit")
    early = rows[: 2 * len(rows) // 3]
    late = rows[2 * len(rows) // 3 :]
    if kind is BuyerTotals:
        kind(spark, f"{tmp_path}/job").backfill(read_log(spark, awkward_data))

    def resume():
        return kind(spark, f"{tmp_path}/job").catch_up(
            stream_input(spark, str(tmp_path), name, files_per_batch=1)
        )

    write_parquet_batch(tmp_path, name, early[::2])
    with failing_at(kind, "apply", afterwards=True), pytest.raises(
        StreamingQueryException, match="Fault"
    ):
        resume()
    resume()
    write_parquet_batch(tmp_path, name, early[1::2])
    with failing_at(*first_write, afterwards=True), pytest.raises(
        StreamingQueryException, match="Fault"
    ):
        resume()
    write_parquet_batch(tmp_path, name, late)
    assert_matches_sql(resume(), awkward_data, definition)


def test_rows_of_a_stopped_batch_count_even_if_another_load_comes_first(
    spark, tmp_path
):
    job = BuyerTotals(spark, str(tmp_path))
    stopped, other = (
        table(spark, [make_event(event_type="purchase", day=day)])
        for day in ("2019-10-02", "2019-10-01")
    )
    with failing_at(KeyedTable, "upsert"), pytest.raises(Fault):
        job.backfill(stopped)
    job.backfill(other)
    job.backfill(stopped)
    assert_same_rows(job.table(), [(1, date(2019, 10, 2), 2, 20.0)])


def test_the_quarantine_holds_each_refused_message_once(spark, tmp_path):
    day = timedelta(hours=24)
    feed = [
        make_message(make_event(), 1, day),
        make_message(make_event(user_id=2), 2, day + timedelta(microseconds=1)),
        make_message(make_event(user_id=3), 3, -day),
        make_message(make_event(event_time="unknown"), 4),
    ]
    job = DetailIngest(spark, str(tmp_path))
    for _ in range(2):
        job.apply(job.prepare(table(spark, feed, schema.FEED)), 0)
    assert_same_rows(
        job.quarantine().select("message_id", "reason"), [(2, "late"), (4, "undated")]
    )
    assert_same_rows(job.table().select("user_id"), [(1,), (3,)])


def test_an_alert_is_raised_in_the_batch_that_passes_the_threshold(spark, tmp_path):
    job = BotAlerts(spark, f"{tmp_path}/job", threshold=3)
    for tokens in ("aaab", "abb", "aab"):
        write_parquet_batch(
            tmp_path,
            "user_behavior",
            [make_event(user_session=token) for token in tokens],
        )
        bots = job.catch_up(stream_input(spark, str(tmp_path), "user_behavior"))
    assert_same_rows(job.alerts().drop("last_time"), [("a", 4, 1), ("b", 4, 2)])
    assert_same_rows(bots.drop("last_time"), [("a", 6, 1), ("b", 4, 1)])
