"""Metrics for the dashboard's overview and brand pages, computed from a funnel table.

A funnel table has brand rows only for the top brands, so the window functions here process a few dozen
rows regardless of the size of the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import is_funnel_stage, is_event_type
from clickmill.functions.numbers import percent_or_zero
from clickmill.functions.reshape import stack_records
from clickmill.schema import CART, PURCHASE, STAGES, VIEW

PEER_COUNT = 6


def overview_cards(funnel: DataFrame, start: date, end: date) -> DataFrame:
    """Compute the overview cards for the whole log, for all days, and for ``start`` to ``end`` inclusive.

    The last two sum daily counts, so a user is counted once per day. For distinct counts
    over a whole period, see :func:`clickmill.operators.kpis.trends`.
    """
    is_daily = (F.col("dimension") == "daily") & F.col("dt").isNotNull()
    null_date = F.lit(None).cast("date")
    cards = F.array(
        _build_card("global", F.col("dimension") == "global", null_date, null_date),
        _build_card("all_days", is_daily, F.min("dt"), F.max("dt")),
        _build_card(
            "range",
            is_daily & F.col("dt").between(start, end),
            F.lit(start),
            F.lit(end),
        ),
    )
    return (
        funnel.filter(is_funnel_stage())
        .agg(cards.alias("cards"))
        .select(F.inline("cards"))
        .withColumn("conversion_pct", percent_or_zero(F.col("orders"), F.col("pv")))
    )


def stage_totals(funnel: DataFrame) -> DataFrame:
    """Return distinct session and user counts per event type, along with the sums of their daily counts.

    The difference shows how much the cards that sum daily counts overcount.
    """
    return funnel.groupBy("event_type").agg(
        *[
            F.sum(F.when(F.col("dimension") == dimension, F.col(measure))).alias(
                prefix + measure
            )
            for dimension, prefix in (("global", ""), ("daily", "daily_"))
            for measure in ("session_count", "user_count")
        ]
    )


def filter_options(funnel: DataFrame) -> DataFrame:
    """Return the dashboard filter options: the date picker's first and last dates, and the available brands."""
    bounds = funnel.agg(F.min("dt").alias("first_date"), F.max("dt").alias("last_date"))
    dates = bounds.select(
        stack_records(
            {"control": name, "option": F.col(name).cast("string")}
            for name in bounds.columns
        )
    )
    return dates.union(
        funnel.filter(F.col("dimension") == "brand")
        .select("dimension", "brand")
        .distinct()
    )


def compare_brands(funnel: DataFrame, brands: Sequence[str] = ()) -> DataFrame:
    """Return each brand's session count and share per event type among the selected top brands (all by default)."""
    brand_rows = funnel.filter(F.col("dimension") == "brand")
    if brands:
        brand_rows = brand_rows.filter(F.col("brand").isin(*brands))
    share = F.try_divide(
        "session_count", F.sum("session_count").over(Window.partitionBy("event_type"))
    )
    return brand_rows.select(
        "brand", "event_type", "session_count", share.alias("stage_share")
    )


def brand_kpis(funnel: DataFrame) -> DataFrame:
    """Compare each top brand's session conversion rate with the combined rate of all top brands."""
    global_window = Window.partitionBy()
    return (
        _pivot_brand_stages(funnel)
        .fillna(0)
        .toDF("brand", "views", "carts", "orders")
        .withColumn("conversion_pct", percent_or_zero(F.col("orders"), F.col("views")))
        .withColumn(
            "market_pct",
            percent_or_zero(
                F.sum("orders").over(global_window), F.sum("views").over(global_window)
            ),
        )
        .withColumn("gap_pct", F.col("conversion_pct") - F.col("market_pct"))
        .withColumn("direction", F.when(F.col("gap_pct") >= 0, "up").otherwise("down"))
        .withColumn("order_rank", _order_rank())
    )


def brand_steps(funnel: DataFrame) -> DataFrame:
    """Return each top brand's three funnel stages in order, with conversion and drop-off rates."""
    previous_counts = [F.lit(None).cast("bigint"), *map(F.col, STAGES[:-1])]
    steps = stack_records(
        {
            "event_type": stage,
            "stage_no": stage_no,
            "session_count": F.col(stage),
            "share_of_views": F.try_divide(stage, VIEW),
            "step_rate": F.try_divide(stage, previous_count),
            "loss_rate": F.try_divide(previous_count - F.col(stage), previous_count),
        }
        for stage_no, (stage, previous_count) in enumerate(
            zip(STAGES, previous_counts), start=1
        )
    )
    return _pivot_brand_stages(funnel).fillna(0).select("brand", steps)


def brand_peers(funnel: DataFrame, peers: int = PEER_COUNT) -> DataFrame:
    """For each top brand with purchases, return a peer group of the ``peers`` best-selling brands.

    A brand ranked outside that group replaces the last entry in its own list.
    """
    ranked_brands = (
        funnel.filter((F.col("dimension") == "brand") & is_event_type(PURCHASE))
        .select("brand", F.col("session_count").alias("orders"))
        .withColumn("order_rank", _order_rank())
    )
    entry = F.struct("order_rank", "brand", "orders")
    rank = F.col("order_rank")
    top_sellers = F.sort_array(
        F.collect_list(F.when(rank <= peers, entry)).over(Window.partitionBy())
    )
    peer_group = F.when(rank <= peers, F.col("leaders")).otherwise(
        F.array_append(F.slice("leaders", 1, peers - 1), entry)
    )
    return (
        ranked_brands.withColumn("leaders", top_sellers)
        .select(F.col("brand").alias("selected_brand"), F.inline(peer_group))
        .select("selected_brand", "brand", "orders", "order_rank")
        .withColumn("is_selected", F.col("brand") == F.col("selected_brand"))
    )


def _build_card(scope: str, condition: Column, start: Column, end: Column) -> Column:
    def sum_measure(stage: str, measure: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(condition & is_event_type(stage), F.col(measure)))
        )

    return F.struct(
        F.lit(scope).alias("scope"),
        start.alias("start_date"),
        end.alias("end_date"),
        sum_measure(VIEW, "session_count").alias("pv"),
        sum_measure(VIEW, "user_count").alias("uv"),
        sum_measure(CART, "session_count").alias("carts"),
        sum_measure(PURCHASE, "session_count").alias("orders"),
    )


def _pivot_brand_stages(funnel: DataFrame) -> DataFrame:
    """Pivot session counts to one row per top brand and one column per stage. Stages without events are null."""
    brand_rows = funnel.filter(F.col("dimension") == "brand")
    return brand_rows.groupBy("brand").agg(
        *[
            F.sum(F.when(is_event_type(stage), F.col("session_count"))).alias(stage)
            for stage in STAGES
        ]
    )


def _order_rank() -> Column:
    return F.row_number().over(Window.orderBy(F.desc("orders"), "brand"))
