"""Registry of predefined queries by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickmill.queries import (
    batches,
    brands,
    buyers,
    clusters,
    detail,
    funnels,
    ingest,
    key_value,
    kpis,
    quality,
    retention,
    serving,
    streams,
)

_TOPICS = (
    ingest,
    detail,
    quality,
    funnels,
    retention,
    buyers,
    clusters,
    kpis,
    brands,
    key_value,
    serving,
    batches,
    streams,
)


class Query(NamedTuple):
    """A query function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, each paired with its ``<NAME>_SQL`` constant, if any."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
