"""Feed ingestion, staging and load monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tieout.feeds import Feeds
from tieout.functions.clock import timestamp_lit, week_start
from tieout.jobs import intake
from tieout.operators import controls, landing, loads, staging
from tieout.operators.schedule import Schedule
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.parallel import parallel_map, run_in_parallel
from tieout.queries.inputs import DEFAULT_AS_OF, compare_trades
from tieout.schemas import INBOUND_LINES, RAW_TRADES
from tieout.sources.dataset import Dataset
from tieout.sources.external import read_source, write_copy
from tieout.sources.folders import make_temp_folder
from tieout.sources.warehouse import Warehouse


def _build_landed_warehouse(dataset: Dataset) -> Warehouse:
    """Create a scratch warehouse with the raw feeds loaded into its landing tables."""
    warehouse = Warehouse.scratch(dataset.spark)
    landing_dfs = dict(
        dataset.raw_feeds().map(lambda df: df.withColumn("line_id", lit(None))).items()
    )
    parallel_map(
        dataset.spark,
        landing_dfs,
        lambda source: warehouse.landing[source].replace(landing_dfs[source]),
    )
    return warehouse


def _read_landed_rows(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.landed_feeds()
        .stacked()
        .select(col("source").alias("feed"), *RAW_TRADES.names)
    )


def land_feeds_replace(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive the day's files as text, overwrite the landing tables from the archive and return both tables.

    One row per line of an accepted file, typed and timestamped but not cleaned. A file with any invalid line is
    rejected entirely, because a partial load would produce false breaks.
    """
    dataset = Dataset(spark, folder)
    archive_path = f"{make_temp_folder(spark, 'archive')}/deliveries_{as_of:%Y%m%d}"
    warehouse, _ = run_in_parallel(
        spark,
        lambda: _build_landed_warehouse(dataset),
        lambda: write_copy(dataset.inbound_lines(), archive_path, "csv"),
    )
    intake.land_files(
        warehouse,
        read_source(spark, archive_path, INBOUND_LINES, "csv"),
        as_of,
        replace=True,
    )
    return _read_landed_rows(warehouse)


def land_feeds_append(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append the day's accepted files to the existing loads and return both landing tables.

    For deployments that use the landing tables as an audit trail of received data. No rows are cleaned, merged or
    dropped.
    """
    dataset = Dataset(spark, folder)
    warehouse = _build_landed_warehouse(dataset)
    intake.land_files(warehouse, dataset.inbound_lines(), as_of)
    return _read_landed_rows(warehouse)


def land_typed_rows(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest the raw feeds as typed batches, prior weeks first and then the rest, and return both landing tables.

    For sources that deliver structured data instead of text. Accepted rows are unchanged, except that batches without
    an ingestion timestamp are assigned one. A batch with a null or over-length value is rejected entirely.
    """
    warehouse = Warehouse.scratch(spark)
    incoming_dfs = dict(Dataset(spark, folder).offered_trades().items())
    is_backlog = (
        week_start(col("ingested_at")) < week_start(timestamp_lit(as_of))
    ).eqNullSafe(True)

    def land_feed(source: str) -> None:
        for predicate in (is_backlog, ~is_backlog):
            intake.land_batches(
                warehouse, source, incoming_dfs[source].filter(predicate), as_of
            )

    parallel_map(spark, incoming_dfs, land_feed)
    return _read_landed_rows(warehouse)


def inbound_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List inbound lines that fail landing table validation.

    One row per invalid line, with the first rule it violates, for reporting back to the sender.
    """
    return landing.get_invalid_lines(Dataset(spark, folder).inbound_lines()).drop(
        "line_text"
    )


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's acceptance status, rule violations and total value of valid lines.

    One row per file. A single invalid line rejects the whole file, and the blocked value helps prioritize resends.
    """
    return controls.audit_deliveries(Dataset(spark, folder).inbound_lines())


def refused_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trades blocked by each rejected file and the open breaks that resending it would clear.

    One row per rejected file with valid lines. This saves the desk from investigating missing trades that have
    already been delivered.
    """
    blocked_df = checkpoint_to_storage(
        landing.get_withheld_trades(Dataset(spark, folder).inbound_lines())
    )
    return controls.refused_file_impact(
        blocked_df, compare_trades(spark, folder, blocked_df).merged_outcomes()
    )


def staged_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each feed in two runs, a backfill followed by its latest load, and return both staging tables.

    The tables hold the cleaned, valid rows from each trade's latest load and are the source for every report.
    Duplicates within a load are retained so that data quality checks can detect them.
    """
    warehouse = Warehouse.scratch(spark)
    raw_dfs = dict(_read_raw_feeds(spark, folder).items())

    def stage_feed(source: str) -> None:
        latest_ts = raw_dfs[source].agg(F.max("ingested_at")).first()[0]
        if latest_ts is not None:
            intake.stage_new_loads(
                warehouse,
                source,
                raw_dfs[source].filter(col("ingested_at") < timestamp_lit(latest_ts)),
            )
        intake.stage_new_loads(warehouse, source, raw_dfs[source])

    parallel_map(spark, raw_dfs, stage_feed)
    return warehouse.staged_feeds().stacked()


def rejected_trades(spark: SparkSession, folder: str) -> DataFrame:
    """List raw rows rejected during staging, with the rejection reason.

    A rejected row makes its trade appear missing or uncorrected, so rows are returned with their original values.
    """
    return staging.rejected_trades(_read_raw_feeds(spark, folder))


def staging_proof(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row count, quantity and value control totals for staged, superseded and rejected rows.

    One row per feed and staging outcome. The totals reconcile to the raw feed, as audit evidence that no data was lost.
    """
    return controls.staging_proof(_read_raw_feeds(spark, folder))


def source_freshness(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each feed's freshness status based on the age of its latest load.

    One row per feed. Check this first, because a stalled feed turns all new trades in the other feed into breaks.
    """
    return loads.source_freshness(_read_raw_feeds(spark, folder), as_of)


def freshness_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's freshness status as of every scheduled run.

    One row per run and feed, to show whether a late feed explains a day's poor results.
    """
    dataset = Dataset(spark, folder)
    return loads.freshness_by_run(dataset.raw_feeds(), dataset.scheduled_runs())


def volume_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Check each feed's row count per run against its recent runs.

    One row per run and feed. Detects truncated or duplicate loads, which would still pass a freshness check.
    """
    dataset = Dataset(spark, folder)
    return controls.volume_by_run(
        dataset.raw_feeds(), Schedule(dataset.scheduled_runs())
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each load's control totals and its effect on staging.

    One row per feed and load, for reconciling against the sender's totals. Distinguishes new IDs from resent IDs.
    """
    return loads.load_audit(_read_raw_feeds(spark, folder))


def trade_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of every trade in each feed.

    One row per price or quantity change, with its validity interval. Staging keeps only the latest version, but
    resolving a dispute requires knowing what each feed reported and when.
    """
    return loads.trade_version_history(_read_raw_feeds(spark, folder))


def correction_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatched trades by which feed corrected them, to show which source has data quality issues.

    One row per break type and correction outcome, based on each feed's first and latest version of a trade.
    """
    return loads.correction_scorecard(_read_raw_feeds(spark, folder))


def counterpart_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Count trades by the arrival lag in days between the two feeds.

    One row per lag, with the cumulative share of trades, to help decide how long to wait for a missing trade.
    """
    return loads.counterpart_lag(_read_raw_feeds(spark, folder))


def _read_raw_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Dataset(spark, folder).raw_feeds()
