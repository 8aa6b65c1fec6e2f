"""Queries for buyer RFM (recency, frequency, monetary) metrics, scores and segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import rfm
from clickmill.plans import buyers
from clickmill.queries import sql_parts as sql
from clickmill.queries.common import (
    BASELINE_DAY,
    compute_log_rfm,
    new_metric_folder,
    new_warehouse,
    read_purchases,
    read_warehouse_rows,
)


def rfm_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = BASELINE_DAY
) -> DataFrame:
    """Build the warehouse RFM table, excluding bots and measuring recency relative to a fixed date."""
    return buyers.refresh_buyer_rfm(
        read_warehouse_rows(spark, data_dir), new_warehouse(spark), as_of
    )


RFM_WAREHOUSE_SQL = f"{sql.WAREHOUSE_CTES} SELECT * FROM buyers"


def rfm_four_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metric table with each buyer's exact RFM quintile scores and one of four segments."""
    return buyers.refresh_four_segments(
        compute_log_rfm(spark, data_dir), new_metric_folder(spark)
    )


RFM_FOUR_SEGMENTS_SQL = f"{sql.LOG_AND_BUYER_CTES} SELECT * FROM four_segments"


def rfm_eight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table with each buyer's exact RFM quintile scores and one of eight segments."""
    return buyers.refresh_eight_segments(
        compute_log_rfm(spark, data_dir), new_warehouse(spark)
    )


RFM_EIGHT_SEGMENTS_SQL = f"{sql.LOG_AND_BUYER_CTES} SELECT * FROM eight_segments"


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM scores, using approximate quintile boundaries computed in a single pass."""
    return buyers.score(compute_log_rfm(spark, data_dir), exact=False)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count, buyer share and total spend for each of the eight segments."""
    return rfm.segment_sizes(buyers.eight_segments(compute_log_rfm(spark, data_dir)))


SEGMENT_SUMMARY_SQL = f"""{sql.LOG_AND_BUYER_CTES}
SELECT rfm_segment, count(*) AS buyer_count, count(*) / sum(count(*)) OVER () AS buyer_share,
       {sql.sum_money(amount="monetary")} AS total_monetary
FROM eight_segments GROUP BY rfm_segment
"""


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers by segment and RFM scores, so the scatter plot has a bounded number of points."""
    return rfm.score_grid(buyers.eight_segments(compute_log_rfm(spark, data_dir)))


RFM_SCORE_GRID_SQL = f"""{sql.LOG_AND_BUYER_CTES}
SELECT rfm_segment, r_score, f_score, m_score, count(*) AS buyer_count, avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency, {sql.sum_money(amount="monetary")} AS total_monetary
FROM eight_segments GROUP BY ALL
"""


def buyer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count, average purchase frequency, repeat buyer percentage and total spend."""
    totals = rfm.buyer_totals(read_purchases(spark, data_dir)).dropna()
    # None of these KPIs use recency, so skip the scan for the latest event date.
    return rfm.buyer_kpis(rfm.buyer_measures(totals, as_of=None))


BUYER_KPIS_SQL = f"""{sql.LOG_AND_BUYER_CTES}
SELECT count(*) AS buyer_count, coalesce(avg(frequency), 0) AS avg_frequency,
       coalesce(100 * avg((frequency > 1)::INT), 0) AS repeat_pct,
       coalesce({sql.sum_money(amount="monetary")}, 0) AS total_monetary
FROM buyers
"""
