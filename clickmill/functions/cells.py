"""Row key and cell parsing helpers for the key-value profile store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.numbers import finite_or_null, parse_decimal


def profile_key(user_id: Column) -> Column:
    """Build a salted row key, ``<first 4 hex digits of md5(id)>_<id>``, to distribute sequential IDs evenly."""
    user_id_str = user_id.cast("string")
    return F.concat(F.substring(F.md5(user_id_str), 1, 4), F.lit("_"), user_id_str)


def user_id_from_key(row_key: Column) -> Column:
    """Extract the user ID after the first underscore. Return null unless it is all digits and fits in a bigint."""
    return F.regexp_extract(row_key, r"^[^_]*_(\d+)\z", 1).try_cast("bigint")


def parse_integer_cell(cell: Column, default: int = 0) -> Column:
    """Parse a cell as an integer, returning ``default`` if it is null or invalid."""
    return F.coalesce(cell.try_cast("int"), F.lit(default))


def parse_number_cell(cell: Column) -> Column:
    """Parse a cell as a double, returning null if it is invalid or non-finite."""
    return finite_or_null(parse_decimal(F.trim(cell)))
