"""Daily warehouse batch: load the raw and detail tables, then refresh the RFM, funnel and retention tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.reshape import union_all
from clickmill.operators.bots import BOT_THRESHOLD
from clickmill.operators.retention import RETENTION_WINDOW_DAYS
from clickmill.plans.buyers import refresh_warehouse_buyers
from clickmill.plans.metrics import refresh_retention, refresh_stage_funnel
from clickmill.plans.month_loads import load_days_since, load_months
from clickmill.session import run_concurrently
from clickmill.sources import reports
from clickmill.sources.raw_tables import RawTable
from clickmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OK = "ok"
FAILED = "failed"
NOT_RUN = "not_run"
STARTED = "started"
LOAD_TASKS = ("ods", "dwd")
METRIC_TASKS = {
    "rfm": "user_rfm",
    "funnel": "funnel_stats",
    "retention": "user_retention",
}
TASKS = (*LOAD_TASKS, *METRIC_TASKS)


class TaskOutcome(NamedTuple):
    """A task's status, with the run ID and attempt number that produced it."""

    status: str
    run_id: str | None = None
    attempt: int | None = None


class BatchFailed(RuntimeError):
    """Raised when at least one task fails. ``outcomes`` holds the outcome of every task."""

    def __init__(self, outcomes: dict[str, TaskOutcome]) -> None:
        super().__init__(
            ", ".join(f"{task}: {outcome.status}" for task, outcome in outcomes.items())
        )
        self.outcomes = outcomes


@dataclass(frozen=True)
class DailyBatch:
    """Daily batch job for a single warehouse.

    ``arrivals``, if given, are written to the raw table first. The detail table is loaded from all
    months, or only for dates on or after ``since``. ``deduplicate`` drops duplicate events. The RFM
    task also writes the segment table if ``eight_segments`` is set or that table already exists.
    """

    raw: RawTable
    as_of: date
    arrivals: DataFrame | None = None
    since: date | None = None
    bot_threshold: int = BOT_THRESHOLD
    deduplicate: bool = False
    eight_segments: bool = False

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds the batch's tables."""
        return self.raw.warehouse

    def run(
        self, run_id: str | None = None, *, metrics_only: bool = False
    ) -> dict[str, TaskOutcome]:
        """Run all tasks, or only the metric tasks, and raise :class:`BatchFailed` if any fails.

        A failed load task aborts the batch; metric tasks run concurrently and fail independently.
        Outcomes are persisted in the warehouse, so a retry with the same ``run_id``, from any
        process, skips completed tasks. Without a ``run_id``, a new run starts from scratch.
        """
        run_id = run_id or uuid.uuid4().hex
        outcomes = self._resume(run_id, metrics_only)
        started_outcome = TaskOutcome(
            STARTED,
            run_id,
            1 + max(outcome.attempt or 0 for outcome in outcomes.values()),
        )
        self._create_tables()

        load_stages = [] if metrics_only else [[task] for task in LOAD_TASKS]
        for stage in [*load_stages, METRIC_TASKS]:
            pending = [task for task in stage if outcomes[task].status != OK]
            results = run_concurrently(
                self.warehouse.spark,
                [partial(self._attempt, task, started_outcome) for task in pending],
            )
            outcomes.update(zip(pending, results))
            if any(outcome.status != OK for outcome in results):
                raise BatchFailed(outcomes)
        return outcomes

    def summary(self, outcomes: dict[str, TaskOutcome]) -> DataFrame:
        """Return each task's outcome with the current row count and control total of its table."""
        warehouse = self.warehouse
        control_totals = {
            "ods": (self.raw.read(), F.count_distinct("dt_month")),
            "dwd": (warehouse.detail(), F.sum("price_is_illegal")),
            "rfm": (warehouse.read("user_rfm"), F.sum("frequency")),
            "funnel": (warehouse.read("funnel_stats"), F.sum("session_count")),
            "retention": (warehouse.read("user_retention"), F.sum("retention_count")),
        }
        task_summaries = [
            table_df.agg(
                F.lit(task).alias("task_name"),
                F.lit(order).alias("task_order"),
                F.lit(outcomes[task].status).alias("status"),
                F.lit(outcomes[task].attempt).cast("int").alias("attempt"),
                F.count("*").alias("row_count"),
                F.zeroifnull(control_total).alias("control_total"),
            )
            for order, (task, (table_df, control_total)) in enumerate(
                control_totals.items(), start=1
            )
        ]
        return union_all(task_summaries)

    def _resume(self, run_id: str, metrics_only: bool) -> dict[str, TaskOutcome]:
        """Restore each task's outcome from earlier attempts of this run."""
        recorded = {task: self._recorded(task) for task in TASKS}
        if metrics_only and recorded["dwd"].status in (STARTED, FAILED):
            raise RuntimeError(
                "The last load of the detail table did not finish; run the whole batch again."
            )
        outcomes = {
            task: last if last.run_id == run_id else TaskOutcome(NOT_RUN)
            for task, last in recorded.items()
        }
        if not metrics_only and outcomes["dwd"].status != OK:
            # Invalidate any metrics this run computed from an earlier version of the detail table.
            outcomes |= {
                task: self._record(task, TaskOutcome(NOT_RUN))
                for task in METRIC_TASKS
                if outcomes[task].run_id
            }
        return outcomes

    def _create_tables(self) -> None:
        self.warehouse.declare_detail()
        for table in METRIC_TASKS.values():
            self.warehouse.declare(table)

    def _work(self, task: str) -> Callable[[], object]:
        warehouse = self.warehouse
        return {
            "ods": self._register_raw,
            "dwd": self._load_detail,
            "rfm": self._refresh_buyers,
            "funnel": lambda: refresh_stage_funnel(warehouse.detail(), warehouse),
            "retention": lambda: refresh_retention(
                warehouse.detail(), warehouse, RETENTION_WINDOW_DAYS
            ),
        }[task]

    def _register_raw(self) -> None:
        if self.arrivals is not None:
            self.raw.store(self.arrivals)
        log.info("The raw table has the months %s", self.raw.register())

    def _load_detail(self) -> None:
        if self.since is None:
            load_months(
                self.raw, bot_threshold=self.bot_threshold, deduplicate=self.deduplicate
            )
        else:
            load_days_since(
                self.raw, self.since, self.bot_threshold, deduplicate=self.deduplicate
            )

    def _refresh_buyers(self) -> None:
        refresh_warehouse_buyers(
            self.warehouse.detail(),
            self.warehouse,
            self.as_of,
            with_segments=self.eight_segments,
        )

    def _attempt(self, task: str, started_outcome: TaskOutcome) -> TaskOutcome:
        self._record(task, started_outcome)
        try:
            self._work(task)()
        except Exception:
            log.exception("The task %s failed", task)
            return self._record(task, started_outcome._replace(status=FAILED))
        log.info("The task %s is finished", task)
        return self._record(task, started_outcome._replace(status=OK))

    def _record(self, task: str, outcome: TaskOutcome) -> TaskOutcome:
        reports.write_json(
            self.warehouse.spark, self._record_path(task), outcome._asdict()
        )
        return outcome

    def _recorded(self, task: str) -> TaskOutcome:
        record = reports.read_json(self.warehouse.spark, self._record_path(task))
        return (
            TaskOutcome(*(record[name] for name in TaskOutcome._fields))
            if record
            else TaskOutcome(NOT_RUN)
        )

    def _record_path(self, task: str) -> str:
        return f"{self.warehouse.folder}/task_outcomes/{task}.json"
