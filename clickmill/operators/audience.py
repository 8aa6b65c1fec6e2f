"""Exact distinct user and session counts for any number of conditions and grains, with one large shuffle.

Spark expands each input row once per ``countDistinct`` in an aggregation. Here each row is shuffled once
per id type, with the conditions encoded as a bitmask, and is only then exploded by grain. The shuffle is
keyed by id, so skewed groups are spread across all tasks and hot ids are reduced by map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.reshape import alias_columns
from clickmill.operators.folding import aggregate_by_key


@dataclass(frozen=True)
class Measures:
    """Measures to compute per group. Each field maps output column names to expressions.

    ``sessions`` and ``users`` count the distinct non-null ids with an event matching the
    condition. ``events`` counts the matching events. ``sums`` sums an expression.
    """

    sessions: Mapping[str, Column] = field(default_factory=dict)
    users: Mapping[str, Column] = field(default_factory=dict)
    events: Mapping[str, Column] = field(default_factory=dict)
    sums: Mapping[str, Column] = field(default_factory=dict)

    @property
    def ids(self) -> list[str]:
        """The id columns that need distinct counts."""
        return [
            name
            for name, conditions in (
                ("user_session", self.sessions),
                ("user_id", self.users),
            )
            if conditions
        ]

    @property
    def addends(self) -> dict[str, Column]:
        """The per-event expression to sum for each additive measure."""
        return {
            **{name: F.when(condition, 1) for name, condition in self.events.items()},
            **self.sums,
        }


def any_event() -> Column:
    """Return a condition that matches every event."""
    return F.lit(True)


def aggregate_audience(
    events: DataFrame, by: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute ``measures`` for each ``by`` group. Return exactly one row if ``by`` is empty."""
    rows = _explode_by_id_type(_with_condition_mask(events, by, measures), measures)
    return (
        aggregate_by_key(
            rows, measures.ids, partial(_aggregate_by_member, by, measures)
        )
        .groupBy(*by)
        .agg(*_measure_aggregates(measures))
    )


def aggregate_audience_small_groups(
    events: DataFrame, by: Sequence[str], measures: Measures
) -> DataFrame:
    """Like :func:`aggregate_audience`, for keys whose cardinality grows with the log. Shuffles once, by group."""

    def aggregate_groups(rows: DataFrame) -> DataFrame:
        return (
            _aggregate_by_member(by, measures, _explode_by_id_type(rows, measures))
            .groupBy(*by)
            .agg(*_measure_aggregates(measures))
        )

    return aggregate_by_key(
        _with_condition_mask(events, by, measures), by, aggregate_groups
    )


def aggregate_audience_by_grain(
    events: DataFrame,
    grains: Mapping[str, Sequence[str]],
    measures: Measures,
    skip_null: Collection[str] = (),
) -> DataFrame:
    """Compute ``measures`` for multiple grouping sets at once, identified by the ``grain`` column.

    A key is null in the grains that don't use it. Null values form their own group, except for the
    keys in ``skip_null``.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    in_grain = {
        key: F.col("grain").isin(
            [i for i, grain in enumerate(grains.values()) if key in grain]
        )
        for key in keys
    }

    def aggregate_members(rows: DataFrame) -> DataFrame:
        exploded = rows.withColumn("grain", F.explode(F.lit(list(range(len(grains))))))
        for key in keys:
            if key in skip_null:
                exploded = exploded.filter(F.col(key).isNotNull() | ~in_grain[key])
        keyed = exploded.withColumns(
            {key: F.when(in_grain[key], F.col(key)) for key in keys}
        )
        return _aggregate_by_member(["grain", *keys], measures, keyed)

    rows = _explode_by_id_type(_with_condition_mask(events, keys, measures), measures)
    aggregated = (
        aggregate_by_key(rows, measures.ids, aggregate_members)
        .groupBy("grain", *keys)
        .agg(*_measure_aggregates(measures))
    )
    return aggregated.withColumn("grain", F.get(F.lit(list(grains)), "grain"))


def _with_condition_mask(
    events: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Select each event's keys, ids, bitmask of matched conditions (``met``) and additive measure values."""
    conditions = [*measures.sessions.values(), *measures.users.values()]
    mask = reduce(
        add,
        [
            F.when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(conditions)
        ],
    )
    return events.select(
        *keys, *measures.ids, mask.alias("met"), *alias_columns(measures.addends)
    )


def _explode_by_id_type(events: DataFrame, measures: Measures) -> DataFrame:
    """Explode to one row per id type, with the other id set to null. Only the last type keeps the additive values."""
    id_types = {name: i for i, name in enumerate(measures.ids)}
    id_type_by_column = id_types | dict.fromkeys(measures.addends, len(id_types) - 1)
    exploded = events.withColumn("kind", F.explode(F.lit(list(id_types.values()))))
    masked_columns = {
        name: F.when(F.col("kind") == i, F.col(name))
        for name, i in id_type_by_column.items()
    }
    return exploded.withColumns(masked_columns).drop("kind")


def _aggregate_by_member(
    by: Sequence[str], measures: Measures, rows: DataFrame
) -> DataFrame:
    """Aggregate to one row per group and id, combining the ``met`` bitmasks and summing the additive measures."""
    totals = [F.sum(name).alias(name) for name in measures.addends]
    return rows.groupBy(*by, *measures.ids).agg(F.bit_or("met").alias("met"), *totals)


def _measure_aggregates(measures: Measures) -> list[Column]:
    id_columns = dict.fromkeys(measures.sessions, "user_session") | dict.fromkeys(
        measures.users, "user_id"
    )
    agg_exprs = {
        **{
            name: f"count(if(bit_get(met, {bit}) = 1, {id_columns[name]}, NULL))"
            for bit, name in enumerate(id_columns)
        },
        **{name: f"zeroifnull(sum({name}))" for name in measures.events},
        **{name: f"sum({name})" for name in measures.sums},
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
