"""Column expressions and DataFrame transformations shared by several operators. All run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Broadcast budgets: one for a table that usually fits, and one for the ~10,000 hottest keys of a table that usually doesn't.
BROADCAST_BYTES, HOT_KEY_BYTES = 16 << 20, 1 << 20
_BYTES_PER_HASH_ENTRY = 64


def sanitize_text(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number strictly between 0 and 1, deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_column)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_looked_up(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    count_column: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``df`` to a materialized ``lookup``, avoiding skew even when one key has a third of the rows.

    The lookup's ``count_column`` gives the number of ``df`` rows per key; all its columns except ``join_key``
    must be fixed-width. The lookup is broadcast if its estimated size fits in ``broadcast_bytes``. Otherwise
    only the hot keys are broadcast and the remaining rows are shuffled. A key is hot if its share of the rows
    exceeds its share of the budget, which guarantees that the hot keys fit in total.
    """
    entry_bytes = (
        F.octet_length(F.col(join_key).cast("string"))
        + 8 * len(lookup.columns)
        + _BYTES_PER_HASH_ENTRY
    )
    total_bytes, total_count = lookup.agg(
        F.zeroifnull(F.sum(entry_bytes)), F.sum(count_column)
    ).first()
    if total_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup), join_key, "left")
    hot_lookup = lookup.filter(
        F.col(count_column) * (broadcast_bytes / total_count) > entry_bytes
    )
    remaining_df = df.join(
        F.broadcast(hot_lookup.select(join_key)), join_key, "left_anti"
    )
    return df.join(F.broadcast(hot_lookup), join_key).union(
        remaining_df.join(lookup.hint("merge"), join_key, "left")
    )
