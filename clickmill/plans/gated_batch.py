"""Warehouse batch with two data quality gates: nothing is published unless the checks pass or are waived."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.reshape import union_all
from clickmill.operators.bots import BOT_THRESHOLD, drop_bots
from clickmill.operators.cleaning import deduplicate_events, to_warehouse_detail
from clickmill.operators.retention import RETENTION_WINDOW_DAYS
from clickmill.plans import audits
from clickmill.plans.buyers import refresh_warehouse_buyers
from clickmill.plans.metrics import refresh_retention, refresh_stage_funnel
from clickmill.plans.month_loads import mark_all_stale
from clickmill.plans.serving import CsvExports
from clickmill.session import run_concurrently
from clickmill.sources import parquet, reports
from clickmill.sources.warehouse import Warehouse


class GateRecord(NamedTuple):
    """Quality gate results. ``failed_days`` is None if the run stopped before the daily metric checks."""

    failed_checks: int
    failed_days: int | None
    waived: bool
    published: bool = False


class GateFailed(RuntimeError):
    """Raised when a quality gate stops the run before anything is published."""

    def __init__(self, record: GateRecord, folder: str) -> None:
        super().__init__(
            f"Not fit to publish; the failed checks are listed in {folder}."
        )
        self.record = record


@dataclass(frozen=True)
class GatedBatch:
    """Rebuilds a warehouse and its exports from raw events expected to cover ``first_day`` to ``last_day``."""

    warehouse: Warehouse
    export_folder: str
    first_day: date
    last_day: date
    deduplicate: bool = False
    eight_segments: bool = False
    bot_threshold: int = BOT_THRESHOLD

    @property
    def exports(self) -> CsvExports:
        """The CSV exports of the three metric tables."""
        rfm_table = "user_segments" if self.eight_segments else "user_rfm"
        tables = {
            "user_rfm": rfm_table,
            "funnel_stats": "funnel_stats",
            "user_retention": "user_retention",
        }
        return CsvExports(self.warehouse.spark, self.export_folder, tables)

    def run(
        self, events_df: DataFrame, *, waive: bool = False, run_id: str | None = None
    ) -> GateRecord:
        """Stage the cleaned events, run row-level and then daily checks, and publish or raise :class:`GateFailed`.

        Each run writes its results to its own subfolder of the warehouse's ``audits`` folder.
        """
        warehouse = self.warehouse
        non_bot_df = drop_bots(events_df, self.bot_threshold)
        audit_folder = f"{warehouse.folder}/audits/{run_id or uuid.uuid4().hex}"
        cleaned_df = to_warehouse_detail(
            deduplicate_events(non_bot_df) if self.deduplicate else non_bot_df
        )
        staged_df = parquet.store(cleaned_df, f"{warehouse.folder}/candidate")

        detail_result = audits.run_detail_gate(
            events_df,
            staged_df,
            self.first_day,
            self.last_day,
            f"{audit_folder}/detail_gate.json",
        )
        record = GateRecord(detail_result.failures, None, waive)
        if detail_result.may_publish or waive:
            daily_result = audits.run_daily_metrics_gate(
                staged_df, f"{audit_folder}/metric_gate.json"
            )
            record = record._replace(failed_days=daily_result.failures)
        reports.write_json(
            warehouse.spark, f"{audit_folder}/run.json", record._asdict()
        )
        if (record.failed_checks or record.failed_days) and not waive:
            raise GateFailed(record, audit_folder)

        self._publish(staged_df)
        record = record._replace(published=True)
        reports.write_json(
            warehouse.spark, f"{audit_folder}/run.json", record._asdict()
        )
        return record

    def summary(self) -> DataFrame:
        """Return the row count, exported row count and control total of each published table."""
        warehouse, exports = self.warehouse, self.exports
        rfm_total = (
            F.count_if(F.col("rfm_segment") == "Champions")
            if self.eight_segments
            else F.sum("frequency")
        )
        control_totals = {
            "dwd": (None, F.sum("price_is_illegal")),
            "rfm": ("user_rfm", rfm_total),
            "funnel": ("funnel_stats", F.sum("session_count")),
            "retention": ("user_retention", F.sum("retention_count")),
        }
        table_summaries = []
        for table_name, (export_name, control_total) in control_totals.items():
            table_df = (
                warehouse.read(exports.tables[export_name])
                if export_name
                else warehouse.detail()
            )
            exported_count = (
                exports.read(export_name).agg(F.count("*")).scalar()
                if export_name
                else F.lit(None).cast("bigint")
            )
            totals_df = table_df.agg(
                F.count("*").alias("row_count"),
                F.zeroifnull(control_total).alias("control_total"),
            )
            table_summaries.append(
                totals_df.select(
                    F.lit(table_name), "row_count", exported_count, "control_total"
                )
            )
        return union_all(table_summaries).toDF(
            "table_name", "row_count", "exported_rows", "control_total"
        )

    def _publish(self, staged_df: DataFrame) -> None:
        warehouse = self.warehouse
        as_of = self.last_day + timedelta(days=1)
        mark_all_stale(warehouse)
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.replace_detail(staged_df),
                lambda: refresh_warehouse_buyers(
                    staged_df, warehouse, as_of, with_segments=self.eight_segments
                ),
                lambda: refresh_stage_funnel(staged_df, warehouse),
                lambda: refresh_retention(staged_df, warehouse, RETENTION_WINDOW_DAYS),
            ],
        )
        self.exports.export(warehouse, force=True)
