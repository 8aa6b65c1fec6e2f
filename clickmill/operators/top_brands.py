"""Select the top brands by event count, which are reported individually in the funnel table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.cleaning import deduplicate_events

# Number of brands shown in the funnel table and on the brand page.
TOP_BRANDS = 20

# These columns form a near-unique key: few distinct events match on all of them.
_DISCRIMINATING_COLUMNS = ("event_time", "event_type", "product_id", "user_id")


def top_brands(events: DataFrame, limit: int = TOP_BRANDS) -> list[str]:
    """Return the top ``limit`` non-null brands by row count, breaking ties by ascending name."""
    return list(_row_counts(events, limit))


def top_brands_deduplicated(raw: DataFrame, limit: int = TOP_BRANDS) -> list[str]:
    """Return the same set of brands as ``top_brands(deduplicate_events(raw))`` without shuffling the full log.

    A brand's distinct event count is bounded above by its row count and below by its distinct hash count.
    A top candidate is confirmed if its lower bound exceeds the first runner-up's upper bound. Only the
    brands these bounds leave unresolved are deduplicated, and usually there are none.
    """
    upper_bounds = _row_counts(raw, 2 * limit)
    candidates = list(upper_bounds)[:limit]
    runners_up = list(upper_bounds)[limit:]
    if not runners_up:
        return candidates

    event_keys = raw.select(
        F.array_position(F.lit(candidates), F.col("brand")).alias("place"),
        *_DISCRIMINATING_COLUMNS,
    )
    hash_counts = (
        event_keys.filter("place > 0")
        .groupBy("place")
        .agg(F.count_distinct(F.xxhash64(*_DISCRIMINATING_COLUMNS)))
    )
    lower_bounds = {
        candidates[rank - 1]: count for rank, count in hash_counts.collect()
    }
    confirmed_brands = [
        brand
        for brand in candidates
        if lower_bounds[brand] > upper_bounds[runners_up[0]]
    ]
    if len(confirmed_brands) == limit:
        return confirmed_brands

    min_lower_bound = min(lower_bounds.values())
    is_unresolved = ~F.col("brand").isin(confirmed_brands)
    if upper_bounds[runners_up[-1]] < min_lower_bound:
        is_unresolved &= F.col("brand").isin(
            [
                brand
                for brand, row_count in upper_bounds.items()
                if row_count >= min_lower_bound
            ]
        )
    return confirmed_brands + top_brands(
        deduplicate_events(raw.filter(is_unresolved)), limit - len(confirmed_brands)
    )


def _row_counts(events: DataFrame, limit: int) -> dict[str, int]:
    counts = events.filter(F.col("brand").isNotNull()).groupBy("brand").count()
    return dict(counts.orderBy(F.desc("count"), "brand").take(limit))
