"""Transform raw events into detail rows. Values are flagged and cast, but never imputed, trimmed or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill import schema
from clickmill.functions.events import brand_labels, has_invalid_price
from clickmill.functions.reshape import create_literal_df, alias_columns
from clickmill.functions.times import (
    event_timestamp,
    hour_of_day,
    iso_week,
    utc_date,
    year_month,
)
from clickmill.operators.bots import BOT_THRESHOLD, drop_bots
from clickmill.operators.folding import merge_repeats
from clickmill.schema import EVENT_COLUMNS


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Deduplicate events on all nine event columns, since events have no id.

    Large inputs are scanned for duplicates eagerly, so apply filters before this step.
    """
    return merge_repeats(
        raw.select(*EVENT_COLUMNS), EVENT_COLUMNS, lambda df: df.distinct()
    )


def with_date(raw: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` and its UTC date ``dt``; both are null if the time can't be parsed."""
    # The generator blocks predicate pushdown, so the string is parsed once instead of again in every filter.
    parsed = raw.withColumn("event_timestamp", F.explode(F.array(event_timestamp())))
    return parsed.withColumn("dt", utc_date("event_timestamp"))


def to_detail(raw: DataFrame) -> DataFrame:
    """Convert to the file-based detail schema, which keeps the raw time string. Null prices are treated as valid."""
    flagged = with_date(raw).withColumn(
        "price_is_illegal", F.when(has_invalid_price(), 1).otherwise(0)
    )
    return flagged.select(*schema.column_names(schema.DETAIL))


def to_warehouse_detail(raw: DataFrame) -> DataFrame:
    """Convert to the warehouse detail schema, where ``event_time`` is a timestamp and null prices get a null flag."""
    typed = with_date(raw).withColumns(
        {
            "event_time": F.col("event_timestamp"),
            "price_is_illegal": has_invalid_price().cast("int"),
        }
    )
    return typed.select(*schema.column_names(schema.WAREHOUSE_DETAIL))


def get_timestamp_column(detail: DataFrame) -> str:
    """Return the name of the event timestamp column, which differs between the two detail tables."""
    return "event_timestamp" if "event_timestamp" in detail.columns else "event_time"


def clean(
    raw: DataFrame, *, deduplicate: bool = True, bot_threshold: int | None = None
) -> DataFrame:
    """Build detail rows, optionally removing bots and duplicates. Bots are detected before deduplication."""
    non_bot = raw if bot_threshold is None else drop_bots(raw, bot_threshold)
    return to_detail(deduplicate_events(non_bot) if deduplicate else non_bot)


def reconcile(
    raw: DataFrame,
    *,
    deduplicate: bool = True,
    bot_threshold: int | None = BOT_THRESHOLD,
) -> DataFrame:
    """Reconcile raw row counts with the output of :func:`clean` for each delivery month.

    ``raw_rows = bot_rows + repeat_rows + kept_rows``. A duplicated event is kept in its earliest
    delivery month. A retained event is late-arriving if it occurred before that month.
    """
    month_counts = sorted(raw.groupBy("dt_month").count().collect())
    indexed_months = [
        (index, month, count)
        for index, (month, count) in enumerate(month_counts, start=1)
    ]
    raw_counts = create_literal_df(
        raw.sparkSession, indexed_months, "place int, dt_month string, raw_rows bigint"
    )

    # Encode months as integers: min() on a string would force a sort-based aggregation of the whole log.
    months = F.lit([month for month, _ in month_counts]).cast("array<string>")
    non_bot = raw if bot_threshold is None else drop_bots(raw, bot_threshold)
    non_bot = non_bot.withColumn(
        "place", F.array_position(months, F.col("dt_month")).cast("int")
    )
    retained = (
        merge_repeats(
            non_bot.select(*EVENT_COLUMNS, "place"), EVENT_COLUMNS, _first_occurrences
        )
        if deduplicate
        else non_bot
    )
    retained_counts = {
        "kept_rows": F.count("*"),
        "undated_rows": F.count_if(F.isnull("dt")),
        "late_rows": F.count_if(
            year_month("dt") < F.element_at(months, F.col("place"))
        ),
        "illegal_price_rows": F.count_if(has_invalid_price()),
    }
    return (
        raw_counts.join(
            non_bot.groupBy("place").agg(F.count("*").alias("human_rows")),
            "place",
            "left",
        )
        .join(
            with_date(retained).groupBy("place").agg(*alias_columns(retained_counts)),
            "place",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "dt_month",
            "raw_rows",
            "raw_rows - human_rows AS bot_rows",
            "human_rows - kept_rows AS repeat_rows",
            *retained_counts,
        )
    )


def with_report_labels(detail: DataFrame) -> DataFrame:
    """Return events with the week, month, hour and brand labels used in reports."""
    return detail.select(
        *EVENT_COLUMNS,
        "dt",
        iso_week("dt").alias("iso_week"),
        year_month("dt").alias("year_month"),
        hour_of_day(get_timestamp_column(detail)).alias("hour_of_day"),
    ).withColumns(brand_labels())


def _first_occurrences(events: DataFrame) -> DataFrame:
    return events.groupBy(*EVENT_COLUMNS).agg(F.min("place").alias("place"))
