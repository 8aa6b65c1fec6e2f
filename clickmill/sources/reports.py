"""Small JSON reports for users and monitoring: summaries, audit records and task results."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources import filesystem


def now() -> str:
    """Return the current UTC time in the ISO 8601 format used by reports."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def records(report_df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts. Use only for fixed-size reports, such as one row per rule or a top ten."""
    return [row.asDict() for row in report_df.collect()]


def write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    """Write ``content`` as JSON with a ``generated_at`` timestamp."""
    document = json.dumps(
        {"generated_at": now(), **content}, indent=2, ensure_ascii=False, default=str
    )
    filesystem.write_text(spark, path, document + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a document written by :func:`write_json`, or return None if it doesn't exist."""
    text = filesystem.read_text(spark, path)
    return None if text is None else json.loads(text)
