"""The end-of-day job, run on weekdays: land, check freshness, stage, compare, publish, run quality checks and alert."""

import logging
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tieout import labels
from tieout.functions.clock import timestamp_lit
from tieout.functions.grading import alert_level
from tieout.jobs import desk, intake, publishing
from tieout.jobs.comparing import compare_staged
from tieout.operators import loads, reports, tracker
from tieout.plans.frames import concat_columns
from tieout.plans.parallel import parallel_map
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.dataset import Dataset
from tieout.sources.tables import make_run_tag
from tieout.sources.warehouse import OutOfOrderError, Warehouse

logger = logging.getLogger(__name__)

# Phases run in order. Steps within a phase are independent and run in parallel.
PHASES = (
    ("land",),
    ("freshness", "stage_broker", "stage_exchange"),
    ("compare", "sla_report"),
    ("break_report", "summary"),
    ("checks",),
    ("record",),
)
STEPS = tuple(step for phase in PHASES for step in phase)


def run_end_of_day(
    inputs: Dataset,
    warehouse: Warehouse,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    until: str = STEPS[-1],
) -> DataFrame:
    """Run the job for ``as_of`` and return its run record, in which ``succeeded`` is false if any check failed.

    Failed checks suppress the alert, but the reports stay published. Each step checks storage to skip completed work,
    so a rerun resumes a run that crashed or that ``until`` stopped after one of the ``STEPS``, and is a no-op for a
    completed run. An incomplete run has no record and cannot be resumed after a later run completes, as it would
    overwrite newer results with stale ones. A rerun must receive the same delivery or an empty one.
    """
    if until not in STEPS:
        raise ValueError(f"unknown step {until!r}; the steps are {', '.join(STEPS)}")
    run = _EndOfDayRun(inputs, warehouse, as_of, rules, make_run_tag(as_of))
    steps_to_run = STEPS[: STEPS.index(until) + 1]
    if warehouse.runs.has(run.tag):
        intake.require_same_delivery(warehouse, inputs.inbound_lines(), as_of)
    elif any(completed_tag > run.tag for completed_tag in warehouse.runs.tags()):
        raise OutOfOrderError(
            f"a run later than {as_of} has already finished in {warehouse.folder}"
        )
    else:
        for phase in PHASES:
            parallel_map(
                warehouse.spark,
                [step for step in phase if step in steps_to_run],
                run.perform,
            )
    return warehouse.runs.written_by(run.tag)


@dataclass(frozen=True)
class _EndOfDayRun:
    """A single end-of-day run, with one method for each step in ``STEPS``."""

    inputs: Dataset
    warehouse: Warehouse
    as_of: datetime
    rules: Rules
    tag: str

    def perform(self, step: str) -> None:
        self.warehouse.spark.sparkContext.setJobDescription(
            f"end of day {self.as_of}: {step}"
        )
        start_time = time.monotonic()
        getattr(self, step)()
        logger.info(
            "step %s of the run at %s took %.1f s",
            step,
            self.as_of,
            time.monotonic() - start_time,
        )

    def land(self) -> None:
        intake.land_files(
            self.warehouse, self.inputs.inbound_lines(), self.as_of, replace=True
        )

    def freshness(self) -> None:
        freshness_df = loads.source_freshness(
            self.warehouse.landed_feeds(), self.as_of, self.rules
        )
        self.warehouse.freshness.replace(freshness_df, self.tag)
        # Safe to collect: there is only one row per feed.
        for feed in (
            self.warehouse.freshness.read()
            .filter(col("status") != labels.FRESH)
            .collect()
        ):
            logger.warning(
                "the %s feed's freshness is %s; newest load: %s",
                feed.source,
                feed.status,
                feed.newest_load,
            )

    def stage_broker(self) -> None:
        intake.stage_new_loads(self.warehouse, labels.BROKER, tag=self.tag)

    def stage_exchange(self) -> None:
        intake.stage_new_loads(self.warehouse, labels.EXCHANGE, tag=self.tag)

    def compare(self) -> None:
        if not self.warehouse.outcomes.has(self.tag):
            self.warehouse.outcomes.replace(
                compare_staged(self.warehouse, self.rules).condensed_outcomes(),
                self.tag,
            )

    def sla_report(self) -> None:
        if not self.warehouse.sla_report.has(self.tag):
            log = desk.current_log(self.warehouse, self.inputs)
            self.warehouse.sla_report.replace(
                tracker.sla_report(log, self.as_of, self.rules), self.tag
            )

    def break_report(self) -> None:
        self.warehouse.break_report.replace(
            reports.break_report(publishing.read_stored_breaks(self.warehouse)),
            self.tag,
        )

    def summary(self) -> None:
        summary = reports.match_summary(
            self.warehouse.outcomes.read(), self.as_of, self.rules
        )
        self.warehouse.summary.replace(summary, self.tag)

    def checks(self) -> None:
        if publishing.run_checks(
            self.warehouse, self.inputs.listed_symbols(), self.rules, self.tag
        ):
            publishing.write_alert(
                self.warehouse,
                self.warehouse.break_report.read(),
                self.as_of,
                self.rules,
            )

    def record(self) -> None:
        warehouse = self.warehouse
        freshness_aggs = [
            F.max(when(col("source") == source, col("status"))).alias(
                f"{source}_freshness"
            )
            for source in labels.SOURCES
        ]
        metrics_df = concat_columns(
            warehouse.summary.read(),
            warehouse.break_report.read().agg(
                count_if(col("priority") == labels.HIGH).alias("high_breaks")
            ),
            warehouse.sla_report.read().agg(
                count_if(col("sla_status") == labels.BREACHED).alias("sla_breached")
            ),
            warehouse.freshness.read().agg(*freshness_aggs),
            warehouse.check_results.read().agg(
                count_if(~col("passed")).alias("failed_checks")
            ),
        )
        succeeded = col("failed_checks") == 0
        level = alert_level(col("high_breaks"), col("total_breaks"), self.rules)
        status_columns = {
            "alert_level": when(succeeded, level),
            "run_at": timestamp_lit(self.as_of),
            "succeeded": succeeded,
        }
        warehouse.runs.append(metrics_df.withColumns(status_columns), self.tag)
