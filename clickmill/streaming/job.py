"""Base class for streaming jobs, covering the output directory, checkpointing and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``, and resumes from them on restart."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the job's current result."""

    def compact(self) -> None:
        """Compact any small files appended by micro-batches. The stream must not be running."""

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``5 minutes`` or, without one, process available data and stop."""
        writer = (
            self.prepare(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        triggered = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return triggered.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(messages).awaitTermination()
        return self.table()
