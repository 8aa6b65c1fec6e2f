"""Streaming job that cleans the live feed and ingests it into the detail table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.times import event_timestamp
from clickmill.plans import compaction
from clickmill.plans.detail import merge_events
from clickmill.session import run_concurrently
from clickmill.sources import parquet
from clickmill.streaming.job import StreamJob

MAX_DELAY = timedelta(hours=24)

_QUARANTINE_SCHEMA = f"{schema.FEED}, reason string, batch_id bigint"


def quarantine_reason(event_time: Column, max_delay: timedelta = MAX_DELAY) -> Column:
    """Return a message's quarantine reason based on ``event_time``: ``undated``, ``late``, or null if it is valid."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros(event_time)
    return F.when(event_time.isNull(), "undated").when(
        delay_micros > max_delay // timedelta(microseconds=1), "late"
    )


@dataclass(frozen=True)
class DetailIngest(StreamJob):
    """Appends deduplicated events, and quarantines messages that are undated or more than ``max_delay`` late."""

    max_delay: timedelta = MAX_DELAY

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "reason", quarantine_reason(event_timestamp(), self.max_delay)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantined_df = batch_df.filter(F.col("reason").isNotNull()).withColumn(
            "batch_id", F.lit(batch_id)
        )
        run_concurrently(
            self.spark,
            [
                lambda: merge_events(
                    self._detail, batch_df.filter(F.col("reason").isNull())
                ),
                lambda: parquet.replacing_partitions(
                    quarantined_df, "batch_id"
                ).parquet(self._quarantine_path),
            ],
        )

    def table(self) -> DataFrame:
        return self._detail.read()

    def compact(self) -> None:
        compaction.compact(self._detail)

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their reason and batch ID."""
        return parquet.read_or_empty(
            self.spark, self._quarantine_path, _QUARANTINE_SCHEMA
        )

    @property
    def _detail(self) -> parquet.DatedTable:
        return parquet.DatedTable(self.spark, f"{self.folder}/detail", schema.DETAIL)

    @property
    def _quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"
