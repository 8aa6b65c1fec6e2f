"""Conversion funnels.

Except in :func:`ordered_path`, stages are unordered: a session counts at every stage for which it
has an event, so a later stage may be larger than an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.events import (
    explode_session_and_user,
    is_funnel_stage,
    is_event_type,
)
from clickmill.functions.reshape import stack_records
from clickmill.operators.audience import (
    Measures,
    any_event,
    aggregate_audience,
    aggregate_audience_by_grain,
)
from clickmill.operators.cleaning import get_timestamp_column
from clickmill.operators.folding import aggregate_by_key
from clickmill.operators.skew import split_by_possible_match
from clickmill.schema import CART, PURCHASE, STAGES, VIEW
from clickmill.session import materialize

_ID_COLUMN_BY_BASIS = {"session": "user_session", "user": "user_id"}
_WORD_BITS = 64
_CART_SALT_BUCKETS = 32


def build_funnel_table(events: DataFrame, brands: Sequence[str] = ()) -> DataFrame:
    """Count distinct sessions and users per event type: overall, per day, and for each of ``brands``.

    All counts share one large shuffle by entity (a session or a user), partitioned to suit the input
    size. Each entity's brands are aggregated into a bitmask, so brands add no rows. Duplicate rows
    do not affect the result, and hot keys are partially aggregated before the shuffle.
    """
    brand_array = F.lit(list(brands)).cast("array<string>")
    id_cols = list(_ID_COLUMN_BY_BASIS.values())
    # Bit 0 is set regardless of brand, and bit i marks the i-th brand. The mask spans as many words as needed.
    mask_cols = {
        f"bits_{word_index}": word_index
        for word_index in range(len(brands) // _WORD_BITS + 1)
    }
    brand_bit = f"shiftleft(1L, int(place % {_WORD_BITS}))"
    is_bit_set = f"bit_get(get(array({', '.join(mask_cols)}), int(bit div {_WORD_BITS})), bit % {_WORD_BITS}) = 1"
    indexed_events = events.withColumn(
        "place", F.zeroifnull(F.array_position(brand_array, F.col("brand")))
    )
    group_cols = ["event_type", "dt", "is_day"]

    def aggregate_brand_masks(df: DataFrame) -> DataFrame:
        # Each entity gets one row per day, plus an overall row that is counted once for each set bit.
        exploded = df.withColumn("is_day", F.explode(F.lit([True, False])))
        keyed = exploded.withColumns(
            {
                "dt": F.expr("if(is_day, dt, NULL)"),
                "place": F.expr("if(is_day, 0, place)"),
            }
        )
        return keyed.groupBy(*group_cols, *id_cols).agg(
            *[
                F.expr(
                    f"bit_or(if(place div {_WORD_BITS} = {word_index}, {brand_bit}, 0) | {int(word_index == 0)}) AS {mask_col}"
                )
                for mask_col, word_index in mask_cols.items()
            ]
        )

    return (
        aggregate_by_key(
            indexed_events.select(
                "place", "event_type", "dt", explode_session_and_user()
            ),
            id_cols,
            aggregate_brand_masks,
        )
        .groupBy(*group_cols, *mask_cols)
        .agg(
            F.count("user_session").alias("sessions"), F.count("user_id").alias("users")
        )
        .withColumn(
            "place",
            F.expr(f"explode(filter(sequence(0, {len(brands)}), bit -> {is_bit_set}))"),
        )
        .groupBy(*group_cols, "place")
        .agg(
            F.sum("sessions").alias("session_count"), F.sum("users").alias("user_count")
        )
        .select(
            "event_type",
            "session_count",
            "user_count",
            F.expr(
                "CASE WHEN is_day THEN 'daily' WHEN place = 0 THEN 'global' ELSE 'brand' END AS dimension"
            ),
            "dt",
            F.get(brand_array, F.col("place") - 1).alias("brand"),
        )
    )


def brand_sessions(events: DataFrame, brands: Sequence[str]) -> DataFrame:
    """Compute the subset of :func:`build_funnel_table` that the brand page needs: brand rows without user counts."""
    return (
        events.filter(F.col("brand").isin(list(brands)))
        .groupBy("brand", "event_type")
        .agg(
            F.count_distinct("user_session").alias("session_count"),
            F.lit("brand").alias("dimension"),
        )
    )


def funnel_by_category(events: DataFrame) -> DataFrame:
    """Count sessions and users per stage and category. Null categories form a separate, flagged group."""
    measures = Measures(
        sessions={"session_count": any_event()}, users={"user_count": any_event()}
    )
    counts = aggregate_audience(
        events.filter(is_funnel_stage()), ["category_code", "event_type"], measures
    )
    return counts.withColumn(
        "category_is_null", F.col("category_code").isNull().cast("int")
    )


def conversion_rates(events: DataFrame) -> DataFrame:
    """Compute cart, order and conversion rates by session and by user: overall and per day, brand and category."""
    counts = aggregate_audience_by_grain(
        events.filter(is_funnel_stage()),
        {
            "global": [],
            "daily": ["dt"],
            "brand": ["brand"],
            "category": ["category_code"],
        },
        Measures(
            sessions={f"session_{stage}": is_event_type(stage) for stage in STAGES},
            users={f"user_{stage}": is_event_type(stage) for stage in STAGES},
        ),
        skip_null=["dt", "brand", "category_code"],
    )
    return counts.select(
        F.col("grain").alias("dimension"),
        F.coalesce(F.col("dt").cast("string"), "brand", "category_code").alias(
            "member"
        ),
        stack_records(
            {
                "basis": basis,
                **{f"{stage}s": F.col(f"{basis}_{stage}") for stage in STAGES},
            }
            for basis in _ID_COLUMN_BY_BASIS
        ),
    ).withColumns(
        {
            "cart_rate": F.try_divide("carts", "views"),
            "order_rate": F.try_divide("purchases", "carts"),
            "conversion_rate": F.try_divide("purchases", "views"),
        }
    )


def ordered_path(detail: DataFrame) -> DataFrame:
    """Count the sessions and users that progress from view to cart to purchase in chronological order."""
    stage_counts = _stages_reached(detail).agg(
        *[
            F.count(F.when(F.col(stage), F.col(id_col))).alias(f"{basis}_{stage}")
            for basis, id_col in _ID_COLUMN_BY_BASIS.items()
            for stage in STAGES
        ]
    )
    return stage_counts.select(
        stack_records(
            {
                "basis": basis,
                "stage": stage,
                "reached": F.col(f"{basis}_{stage}"),
                "step_rate": (
                    F.try_divide(f"{basis}_{stage}", f"{basis}_{prev_stage}")
                    if prev_stage
                    else None
                ),
                "overall_rate": F.try_divide(f"{basis}_{stage}", f"{basis}_{VIEW}"),
            }
            for basis in _ID_COLUMN_BY_BASIS
            for prev_stage, stage in pairwise((None, *STAGES))
        )
    )


def _stages_reached(detail: DataFrame) -> DataFrame:
    """Return stage flags for each entity (a session or a user). Each stage reached is true in exactly one of its rows.

    The funnel is complete if any cart event falls between the first view and the last purchase, so no
    sort is needed. Checking the first and last cart events is usually enough. Only entities with cart
    events on both sides of that interval are joined back to their cart events, with salting to avoid skew.
    """
    id_cols = list(_ID_COLUMN_BY_BASIS.values())
    timestamp = F.col(get_timestamp_column(detail)).alias("instant")
    stage_events = (
        detail.filter(is_funnel_stage())
        .select("event_type", timestamp, explode_session_and_user())
        .dropna("all", subset=id_cols)
    )
    time_bounds = stage_events.groupBy(*id_cols).agg(
        F.min(_stage_timestamp(VIEW)).alias("first_view"),
        F.min(_stage_timestamp(CART)).alias("first_cart"),
        F.max(_stage_timestamp(CART)).alias("last_cart"),
        F.max(_stage_timestamp(PURCHASE)).alias("last_purchase"),
    )
    time_bounds = materialize(time_bounds)
    in_interval = "BETWEEN first_view AND last_purchase"
    initial_flags = time_bounds.selectExpr(
        *id_cols,
        "first_view IS NOT NULL",
        "last_cart >= first_view",
        f"first_cart {in_interval} OR last_cart {in_interval}",
    )
    ambiguous = time_bounds.filter(
        "first_cart < first_view AND first_view <= last_purchase AND last_purchase < last_cart"
    )
    carts, _ = split_by_possible_match(
        stage_events.filter(is_event_type(CART)), ambiguous, id_cols
    )
    # One of the two ids is always null, so wrap them in a struct for a null-safe join key.
    join_key = F.struct(*id_cols).alias("member")
    salt = F.pmod(F.hash("instant"), F.lit(_CART_SALT_BUCKETS)).alias("salt")
    salted = ambiguous.select(
        "*",
        join_key,
        F.explode(F.sequence(F.lit(0), F.lit(_CART_SALT_BUCKETS - 1))).alias("salt"),
    )
    joined = salted.join(
        carts.select(join_key, salt, "instant").distinct(), ["member", "salt"]
    )
    completed = joined.filter(f"instant {in_interval}")
    resolved_flags = (
        completed.select(*id_cols).distinct().selectExpr("*", "false", "false", "true")
    )
    return initial_flags.union(resolved_flags).toDF(*id_cols, *STAGES)


def _stage_timestamp(stage: str) -> Column:
    return F.when(is_event_type(stage), F.col("instant"))
