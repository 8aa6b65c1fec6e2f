"""Parse and validate the lines of raw CSV files.

Each line is one record, so a malformed line cannot corrupt adjacent records and files are splittable.
Lines end with LF or CRLF; any other carriage return is treated as data.
Headers are detected by content because they can also appear in the middle of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.numbers import DECIMAL_PATTERN, INTEGER, NON_FINITE_PATTERN
from clickmill.functions.times import event_timestamp
from clickmill.schema import EVENT_COLUMNS

# A quoted field ends at a quote before a comma, or at end of line. Possessive quantifiers avoid stack overflows.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)(?:"(?=,|\z)|\z)'
_NUMBER_FIELDS = {
    "product_id": (INTEGER, "bigint"),
    "category_id": (INTEGER, "bigint"),
    "price": (f"{DECIMAL_PATTERN}|{NON_FINITE_PATTERN}", "double"),
    "user_id": (INTEGER, "bigint"),
}
_KEY_FIELDS = ("event_time", "event_type", "user_id")


def _field_text_sql(index: int) -> str:
    field = f"get(fields, {index})"
    is_quoted = (
        f"""startswith({field}, '"') AND {field} RLIKE r'^{_QUOTED_FIELD_PATTERN}'"""
    )
    unquoted = (
        f"""replace(regexp_extract({field}, r'^{_QUOTED_FIELD_PATTERN}'), '""', '"')"""
    )
    return f"""CASE WHEN {field} IN ('', '"', '""') THEN NULL WHEN {is_quoted} THEN {unquoted} ELSE {field} END"""


def _cast_field_sql(name: str) -> str:
    if name not in _NUMBER_FIELDS:
        return name
    pattern, data_type = _NUMBER_FIELDS[name]
    return f"if({name} RLIKE r'{pattern}', try_cast({name} AS {data_type}), NULL)"


# SQL projections that parse ``line_text`` into a typed event, shared with the catalog view over the landing
# files. Empty, missing or invalid fields become null, fields after the ninth are ignored, and nothing is
# trimmed. Wrapping the split in a generator evaluates it once per line, regardless of downstream filters.
IS_DATA_LINE = (
    "line_text NOT IN ('', chr(13)) AND NOT startswith(line_text, 'event_time,')"
)
_STRIP_CR_SQL = "if(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
_SPLIT_FIELDS_EXPRS = [
    f"explode(array(regexp_extract_all(',' || {_STRIP_CR_SQL}, r',({_QUOTED_FIELD_PATTERN}|[^,]*+)'))) AS fields"
]
_FIELD_TEXT_EXPRS = [
    f"{_field_text_sql(index)} AS {name}" for index, name in enumerate(EVENT_COLUMNS)
]
PARSING_STEPS = (
    _SPLIT_FIELDS_EXPRS,
    _FIELD_TEXT_EXPRS,
    [f"{_cast_field_sql(name)} AS {name}" for name in EVENT_COLUMNS],
)


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse each data line into one row with the event schema."""
    events = lines.filter(IS_DATA_LINE)
    for step in PARSING_STEPS:
        events = events.selectExpr(*step)
    return events


def parse_month_events(lines: DataFrame, month: str) -> DataFrame:
    """Parse the events whose ``event_time`` starts with ``month``, pre-filtering lines that cannot match."""
    return parse_events(lines.filter(F.col("line_text").contains(month))).filter(
        F.col("event_time").startswith(month)
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Count the lines in each ``.csv`` file, and add a total row with a null file name."""
    file_counts = (
        lines.groupBy("file_name")
        .agg(F.count("*").alias("line_count"))
        .filter(F.col("file_name").endswith(".csv"))
    )
    total = file_counts.agg(
        F.lit(None).cast("string").alias("file_name"), F.zeroifnull(F.sum("line_count"))
    )
    return file_counts.union(total)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Validate each data line, adding its first rejection ``reason`` or, if valid, its typed event columns.

    Numbers are parsed as in :func:`parse_events`, except that non-finite price literals are rejected.
    """
    invalid_number_conditions = [
        f"{name} IS NOT NULL AND {_cast_field_sql(name)} IS NULL"
        for name in _NUMBER_FIELDS
    ]
    reason = (
        F.when(F.size("fields") != len(EVENT_COLUMNS), "field_count")
        .when(
            F.expr(" OR ".join(invalid_number_conditions))
            | F.col("price").rlike(NON_FINITE_PATTERN),
            "bad_number",
        )
        .when(F.greatest(*map(F.isnull, _KEY_FIELDS)), "missing_key")
        .when(event_timestamp().isNull(), "bad_time")
    )
    validated_df = (
        lines.filter(IS_DATA_LINE)
        .selectExpr("*", *_SPLIT_FIELDS_EXPRS)
        .selectExpr("*", *_FIELD_TEXT_EXPRS)
        .withColumn("reason", reason)
    )
    typed_columns = [
        F.when(F.isnull("reason"), F.expr(_cast_field_sql(name))).alias(name)
        for name in EVENT_COLUMNS
    ]
    return validated_df.select(*lines.columns, "reason", *typed_columns)
