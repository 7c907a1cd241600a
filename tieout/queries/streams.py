"""Streaming jobs backfilled from a dataset. Each query returns its job's output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.clock import timestamp_lit
from tieout.jobs.desk import bootstrap_log
from tieout.jobs.publishing import refresh_breaks
from tieout.operators import reports
from tieout.queries.inputs import DEFAULT_AS_OF, compare_dataset
from tieout.schemas import TRADE
from tieout.sources.dataset import Dataset
from tieout.sources.warehouse import Warehouse
from tieout.streaming import deadlines, intake
from tieout.streaming.comparison import start_staging_stream, refresh_half_hour_rates
from tieout.streaming.desk import start_actions_stream
from tieout.streaming.replay import replay, replay_feeds


def _open(spark: SparkSession, folder: str) -> tuple[Dataset, Warehouse]:
    return Dataset(spark, folder), Warehouse.scratch(spark)


def stream_land_feeds(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest inbound lines into the landing tables as they arrive, rejecting invalid ones.

    Returns one row per landed line. Lines are validated individually because their file may still be incomplete.
    """
    dataset, warehouse = _open(spark, folder)
    replay(
        dataset.inbound_lines(),
        lambda lines: intake.start_landing_stream(lines, warehouse, lambda: as_of),
    )
    return (
        warehouse.landed_feeds()
        .stacked()
        .select("line_id", col("source").alias("feed"), *TRADE.names)
    )


def stream_staged_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the staged tables from the two feeds.

    The latest load of each trade is kept regardless of arrival order, so the final tables match ``staged_trades``.
    """
    dataset, warehouse = _open(spark, folder)
    replay_feeds(
        dataset.raw_feeds(),
        lambda raw: start_staging_stream(raw, warehouse),
        "ingested_at",
    )
    return warehouse.staged_feeds().stacked()


def stream_break_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the break report, removing breaks cleared by late-arriving rows or corrections.

    This gives the desk intraday results. Each micro-batch compares only its own trades, and the final report matches
    ``break_report``.
    """
    dataset, warehouse = _open(spark, folder)
    replay_feeds(
        dataset.raw_feeds(),
        lambda raw: start_staging_stream(raw, warehouse, [refresh_breaks]),
        "ingested_at",
    )
    return warehouse.break_report.read()


def stream_match_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Update the match rate and evaluate the alert threshold for each 30-minute trading window.

    Returns one row per window with trades, to detect ongoing outages. Late rows update a window regardless of its age.
    """
    dataset, warehouse = _open(spark, folder)
    replay_feeds(
        dataset.raw_feeds(),
        lambda raw: start_staging_stream(raw, warehouse, [refresh_half_hour_rates]),
        "ingested_at",
    )
    return warehouse.half_hour_rates.read()


def stream_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two streams' volumes by symbol and hour, deduplicating resent rows.

    Returns one row per symbol and hour. Unbalanced totals give an early warning without trade-level matching.
    """
    dataset, warehouse = _open(spark, folder)
    replay_feeds(
        dataset.raw_feeds(),
        lambda raw: intake.start_control_totals_stream(raw, warehouse),
        "ingested_at",
    )
    return warehouse.control_totals.read()


def stream_feed_gaps(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect gaps in a feed that exceed the freshness thresholds.

    Returns one row per gap, including nights and weekends. An ongoing gap has a null end time.
    """
    dataset, warehouse = _open(spark, folder)
    replay_feeds(
        dataset.raw_feeds(),
        lambda raw: intake.monitor_feed_gaps(raw, warehouse, lambda: as_of),
        "ingested_at",
    )
    return warehouse.feed_gaps.read()


def stream_overdue_counterparts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Emit a notice for each trade whose counterpart has not arrived within four hours.

    Returns one row per trade. A late counterpart is added to the notice, which is kept as a record of the delay.
    """
    dataset, warehouse = _open(spark, folder)
    ingested_feeds = dataset.raw_feeds().map(
        lambda raw: raw.filter(col("ingested_at") <= timestamp_lit(as_of))
    )
    replay_feeds(
        ingested_feeds,
        lambda raw: deadlines.monitor_counterparts(raw, warehouse),
        "ingested_at",
    )
    deadlines.counterpart_watch(warehouse).release_due(as_of)
    return warehouse.counterpart_notices.read().drop("deadline")


def stream_sla_breaches(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Emit one notice for each logged break that breaches its SLA.

    Returns one row per entry with its deadline and whether it is still open, so a supervisor is notified only once.
    """
    dataset, warehouse = _open(spark, folder)
    replay(
        dataset.resolution_log(),
        lambda log: deadlines.monitor_sla(log, warehouse, lambda: as_of),
    )
    return warehouse.sla_notices.read()


def stream_break_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the desk's actions to the stored resolution log as they arrive.

    Each micro-batch sees the results of earlier ones, so the final log matches ``apply_break_actions``, including
    newly assigned ids.
    """
    dataset, warehouse = _open(spark, folder)
    warehouse.break_report.replace(
        reports.break_report(compare_dataset(spark, folder).outcomes())
    )
    bootstrap_log(warehouse, dataset.resolution_log)
    replay(
        dataset.actions(),
        lambda actions: start_actions_stream(actions, warehouse),
        "acted_at",
    )
    return warehouse.resolution_log.read()
