"""End-to-end reconciliation runs, from raw tables to published outputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tieout.functions.clock import timestamp_lit
from tieout.functions.counting import PAIR_COUNT_COLUMN, count_pairs
from tieout.jobs import day_close, intake, publishing, recovery
from tieout.jobs.comparing import compare_staged, snapshot_tag
from tieout.jobs.end_of_day import run_end_of_day
from tieout.labels import BROKER
from tieout.operators import reports
from tieout.operators.outcomes import is_break
from tieout.plans.frames import union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.queries.inputs import DEFAULT_AS_OF, compare_dataset
from tieout.sources.dataset import Dataset
from tieout.sources.warehouse import Warehouse

# By default, roll back the feed's latest load before this time.
DEFAULT_ROLLBACK_BEFORE = datetime(2024, 3, 27)


def _build_staged_warehouse(dataset: Dataset) -> Warehouse:
    """Build a scratch warehouse with the full history of the raw feeds staged."""
    warehouse = Warehouse.scratch(dataset.spark)
    intake.stage_history(warehouse, dataset.raw_feeds())
    return warehouse


def _build_warehouse_with_reports(dataset: Dataset, as_of: datetime) -> Warehouse:
    """Build a staged warehouse and publish its break report and summary."""
    warehouse = _build_staged_warehouse(dataset)
    publishing.publish_comparison(warehouse, as_of)
    return warehouse


def end_of_day_run(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the end-of-day job on the day's inbound files and return its summary metrics.

    The raw feeds represent data staged by earlier runs. Returns a single status row for a scheduler or supervisor.
    Its ``alert_level`` is null if a check failed, to avoid alerting on metrics computed from bad data.
    """
    dataset = Dataset(spark, folder)
    return run_end_of_day(dataset, _build_staged_warehouse(dataset), as_of).drop(
        "run_at", "succeeded"
    )


def end_of_day_restart(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the end-of-day job in three parts, resuming from persisted state only, and return its break report.

    The job stops at the riskiest failure points: between the two staged tables and between two reports. The report
    matches that of an uninterrupted run, so this also serves as a recovery test.
    """
    dataset = Dataset(spark, folder)
    warehouse_path = _build_staged_warehouse(dataset).folder
    for last_step in ("stage_broker", "break_report", "record"):
        run_end_of_day(
            dataset, Warehouse(spark, warehouse_path), as_of, until=last_step
        )
    return Warehouse(spark, warehouse_path).break_report.read()


def first_run_full_build(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build every table and view from scratch and count the rows and distinct trade ids in each.

    Returns one row per relation, for validating an initial load or full refresh. Each feed is processed as a single
    batch, so unlike the daily job this keeps superseded rows and rows with no ingestion timestamp.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    relations = publishing.full_build(
        warehouse, dataset.raw_feeds(), dataset.resolution_log(), as_of
    )
    # The tally gives the same count as the view while avoiding a join explosion on heavily duplicated ids.
    relations["matched_trades"] = compare_staged(warehouse).tally().filter(~is_break())
    count_dfs = []
    for name, df in relations.items():
        id_count = (
            count_distinct("trade_id")
            if "trade_id" in df.columns
            else lit(None).cast("long")
        )
        count_dfs.append(
            df.agg(lit(name), count_pairs(df), id_count).toDF(
                "relation_name", "row_count", "trade_ids"
            )
        )
    return union_all(count_dfs)


def break_report_merge(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the day's inbound files into the published break report and return the trades whose breaks changed.

    Returns one row per NEW, CHANGED or CLEARED trade, so the desk can review the changes instead of the full report.
    Only the incoming trades are compared again.
    """
    dataset = Dataset(spark, folder)
    warehouse = _build_staged_warehouse(dataset)
    warehouse.break_report.replace(
        reports.break_report(compare_staged(warehouse).outcomes()),
        snapshot_tag(warehouse),
    )
    return publishing.merge_load(warehouse, dataset.inbound_lines(), as_of)


def quality_report(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the standard data quality checks on the staged tables, comparison views and reports.

    Returns one row per check with its failure count. Every check runs even if others fail, so a single run reports all
    issues.
    """
    dataset = Dataset(spark, folder)
    warehouse = _build_warehouse_with_reports(dataset, as_of)
    publishing.run_checks(warehouse, dataset.listed_symbols())
    return warehouse.check_results.read()


def failed_check_rows(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Store and return the rows that failed each check, plus raw rows with an out-of-range quantity or price.

    Returns one row per check and failing row, including the invalid value, so failure counts can be traced to specific
    records.
    """
    dataset = Dataset(spark, folder)
    return publishing.store_failed_rows(
        _build_warehouse_with_reports(dataset, as_of),
        dataset.listed_symbols(),
        dataset.raw_feeds(),
    )


def desk_day_close(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Close the day: apply the desk's actions, run the end-of-day job and publish the next shift's work queue.

    Returns one row per pending queue item, most urgent first, with its page number, pagination counts and whether the
    day's load introduced the break.
    """
    dataset = Dataset(spark, folder)
    return day_close.close_day(
        dataset, _build_warehouse_with_reports(dataset, as_of), as_of
    )


def quarantine_and_release(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stage the day's inbound files, quarantine trades that fail the checks, and publish reports on the rest.

    Returns one row with the published metrics and quarantine counts. This prevents a few invalid trades from blocking
    the desk's alert.
    """
    dataset = Dataset(spark, folder)
    warehouse = _build_staged_warehouse(dataset)
    run_end_of_day(dataset, warehouse, as_of, until="stage_exchange")
    return recovery.quarantine_and_release(warehouse, dataset.listed_symbols(), as_of)


def back_out_load(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    source: str = BROKER,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Roll back a load that was ingested in error and republish the reports without it.

    Returns one row per trade in the load, with its break counts before and after. Each trade is REMOVED, RESTORED to
    an earlier version, or UNCHANGED because a later load had superseded it.
    """
    dataset = Dataset(spark, folder)
    warehouse = _build_warehouse_with_reports(dataset, as_of)
    history = dict(dataset.raw_feeds().items())[source]
    if loaded_at is None:
        before_cutoff_df = history.filter(
            col("ingested_at") < timestamp_lit(DEFAULT_ROLLBACK_BEFORE)
        )
        loaded_at = before_cutoff_df.agg(F.max("ingested_at")).first()[0]
    if loaded_at is None:
        return warehouse.back_out_effects.read()
    return recovery.back_out_load(warehouse, source, loaded_at, as_of, history)


def alert_digest(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the summary, store the desk's daily alert and return its metrics and message.

    Returns one row even when there are no breaks, so a missing alert always means the job did not run. No notification
    is sent.
    """
    warehouse = Warehouse.scratch(spark)
    tally = checkpoint_to_storage(
        compare_dataset(spark, folder)
        .tally()
        .groupBy("outcome", "priority")
        .agg(F.sum(PAIR_COUNT_COLUMN).alias(PAIR_COUNT_COLUMN))
    )
    warehouse.summary.replace(reports.match_summary(tally, as_of))
    return publishing.write_alert(warehouse, tally.filter(is_break()), as_of)
