"""Price distribution and outlier detection. Null, NaN and infinite prices are ignored."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.events import is_event_type
from clickmill.functions.numbers import finite_or_null, is_finite
from clickmill.functions.reshape import stack_records
from clickmill.operators.cleaning import deduplicate_events
from clickmill.operators.quantiles import quantile_by_label, exact_quantiles
from clickmill.operators.skew import split_by_possible_match
from clickmill.schema import PURCHASE

# Percentiles reported by data profiling, and the price chart's bin count and maximum sample size.
PERCENTILES = {
    "p01": Fraction(10, 1000),
    "p50": Fraction(500, 1000),
    "p99": Fraction(990, 1000),
    "p999": Fraction(999, 1000),
}
HISTOGRAM_BINS = 120
SAMPLE_SIZE = 500_000


def positive_prices(events: DataFrame) -> DataFrame:
    """Return the events with a finite, positive price."""
    return events.filter(is_finite(F.col("price")) & (F.col("price") > 0))


def price_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact price :data:`PERCENTILES` and the number of prices above each."""
    percentiles = exact_quantiles(events, ["price"], PERCENTILES).agg(
        *[quantile_by_label(label).alias(label) for label in PERCENTILES],
        *[
            F.zeroifnull(quantile_by_label(label, "rows_above")).alias(f"above_{label}")
            for label in PERCENTILES
        ],
    )
    return percentiles.select(
        stack_records(
            {
                "label": label,
                "price": F.col(label),
                "rows_above": F.col(f"above_{label}"),
            }
            for label in PERCENTILES
        )
    )


def with_outlier_reason(events: DataFrame) -> DataFrame:
    """Add the outlier ``reason`` (null for non-outliers) and the extreme price ``threshold``.

    The reasons are ``negative``, ``zero`` and ``extreme`` (above the exact 99.9th percentile).
    """
    price = finite_or_null(F.col("price"))
    reason = (
        F.when(price < 0, "negative")
        .when(price == 0, "zero")
        .when(price > F.col("threshold"), "extreme")
    )
    with_threshold = events.withColumn(
        "threshold", _extreme_price_threshold(events).agg(F.max("value")).scalar()
    )
    return with_threshold.select(*events.columns, reason.alias("reason"), "threshold")


def price_rules(events: DataFrame) -> DataFrame:
    """Return the count and share of rows matching each of the four price rules."""
    sign_rules = ["price < 0", "price = 0", "price <= 0"]
    extreme_stats = _extreme_price_threshold(events).agg(
        F.struct(F.max("value").alias("value"), F.max("rows_above").alias("rows"))
    )
    counts = events.select(finite_or_null(F.col("price")).alias("price")).agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(F.expr(rule)) for rule in sign_rules]).alias("met"),
    )
    rules = [
        *[(rule, F.col("met")[index], None) for index, rule in enumerate(sign_rules)],
        ("price > P99.9", F.zeroifnull("extreme.rows"), F.col("extreme.value")),
    ]
    stacked_rules = stack_records(
        {
            "rank_no": rank,
            "item": rule,
            "row_count": count,
            "share": F.try_divide(count, "rows"),
            "threshold": threshold,
        }
        for rank, (rule, count, threshold) in enumerate(rules, start=1)
    )
    return counts.withColumn("extreme", extreme_stats.scalar()).select(stacked_rules)


def price_histogram(events: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count positive prices in equal-width bins, including empty bins. Return no rows if there are no positive prices."""
    prices = positive_prices(events)
    min_price, max_price = prices.agg(F.min("price"), F.max("price")).first()
    if min_price is None:
        min_price, bin_width, num_bins = 0.0, 0.0, 0
    else:
        bin_width = (max_price - min_price) / num_bins
    bin_no = (
        F.least(F.floor((F.col("price") - min_price) / bin_width), F.lit(num_bins - 1))
        if bin_width
        else F.lit(0)
    )
    counts = prices.groupBy(bin_no.cast("int").alias("bin_no")).count()
    return (
        events.sparkSession.range(0, num_bins, numPartitions=1)
        .select(F.col("id").cast("int").alias("bin_no"))
        .join(counts, "bin_no", "left")
        .select(
            "bin_no",
            (min_price + F.col("bin_no") * bin_width).alias("lower_edge"),
            (min_price + (F.col("bin_no") + 1) * bin_width).alias("upper_edge"),
            F.zeroifnull("count").alias("row_count"),
        )
    )


def classify_zero_price_products(raw: DataFrame) -> DataFrame:
    """Classify each product with a zero-price event as ``error`` if it also has a positive price, otherwise ``free``.

    ``usual_price`` is the lower median of its positive prices. Events with a null product form one ``unknown``
    group. Only candidate products' events are deduplicated, and each window has one row per distinct price.
    """
    price = F.col("price")
    has_product = F.col("product_id").isNotNull()
    candidates, _ = split_by_possible_match(
        raw.filter(is_finite(price) & (price >= 0)),
        raw.filter(price == 0),
        ["product_id"],
    )
    count_conditions = {
        "zero_rows": price == 0,
        "zero_purchases": (price == 0) & is_event_type(PURCHASE),
        "priced_rows": price > 0,
    }
    product_window = Window.partitionBy("product_id")
    at_or_above_median = 2 * F.sum("priced_rows").over(
        product_window.orderBy("price")
    ) >= F.sum("priced_rows").over(product_window)
    classification = (
        F.when(~has_product, "unknown")
        .when(F.col("priced_rows") > 0, "error")
        .otherwise("free")
    )
    return (
        deduplicate_events(candidates)
        .groupBy("product_id", "price")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn(
            "upper_price", F.when(has_product & (price > 0) & at_or_above_median, price)
        )
        .groupBy("product_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.min("upper_price").alias("usual_price"),
        )
        .filter(F.col("zero_rows") > 0)
        .withColumn("verdict", classification)
    )


def _extreme_price_threshold(events: DataFrame) -> DataFrame:
    return exact_quantiles(events, ["price"], {"p999": PERCENTILES["p999"]})
