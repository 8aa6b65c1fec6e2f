"""Streaming job that raises an alert as soon as a session exceeds the bot threshold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import event_timestamp
from clickmill.operators.bots import BOT_THRESHOLD
from clickmill.session import materialize, setting
from clickmill.sources import parquet
from clickmill.sources.versioned import KeyedTable, hash_partition_expr
from clickmill.streaming.job import StreamJob

_BOT_SCHEMA = "user_session string, event_count bigint, last_time timestamp"
_ALERT_SCHEMA = f"{_BOT_SCHEMA}, batch_id bigint"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class BotAlerts(StreamJob):
    """Counts each session's events in streaming state, and alerts once when the count exceeds ``threshold``."""

    threshold: int = BOT_THRESHOLD

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Session state never expires, so use RocksDB to keep it on disk rather than on the heap.
        with setting(self.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
            return super().start(messages, trigger_interval)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(F.col("user_session").isNotNull())
            .groupBy("user_session")
            .agg(
                F.count("*").alias("event_count"),
                F.max(event_timestamp()).alias("last_time"),
            )
            .filter(F.col("event_count") > self.threshold)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        active_bots = materialize(batch_df)
        if active_bots.isEmpty():
            return
        # Each bot row stores the ID of the batch that raised its alert, so replaying a batch is idempotent.
        known_bots = self._bots.read().select("user_session", "batch_id")
        updates = materialize(
            active_bots.join(known_bots, "user_session", "left").fillna(
                {"batch_id": batch_id}
            )
        )
        self._bots.upsert(updates)
        parquet.replacing_partitions(
            updates.filter(F.col("batch_id") == batch_id), "batch_id"
        ).parquet(self._alerts_path)

    def alerts(self) -> DataFrame:
        """Return all alerts, each with the session's metrics as of the batch that raised it."""
        return parquet.read_or_empty(self.spark, self._alerts_path, _ALERT_SCHEMA)

    def table(self) -> DataFrame:
        alert_counts = (
            self.alerts().groupBy("user_session").agg(F.count("*").alias("alert_count"))
        )
        return (
            self._bots.read()
            .drop("batch_id")
            .join(alert_counts, "user_session", "left")
            .fillna({"alert_count": 0})
        )

    @property
    def _bots(self) -> KeyedTable:
        key = ["user_session"]
        return KeyedTable(
            self.spark,
            f"{self.folder}/bots",
            _ALERT_SCHEMA,
            key,
            hash_partition_expr(key, 1),
        )

    @property
    def _alerts_path(self) -> str:
        return f"{self.folder}/alerts"
