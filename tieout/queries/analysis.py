"""Break trends, financial exposure and root cause analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.publishing import backfill_summaries
from tieout.operators import (
    controls,
    diagnostics,
    exposure,
    history,
    hotspots,
    staging,
    trends,
)
from tieout.operators.schedule import Schedule
from tieout.plans.lineage import checkpoint_to_storage
from tieout.queries.inputs import DEFAULT_AS_OF, compare_dataset, desk_log
from tieout.sources.dataset import Dataset
from tieout.sources.warehouse import Warehouse


def summary_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the summary history with one row per scheduled run and return the stored table.

    The published summary is overwritten daily. This rebuilds each run's point-in-time summary from the loads
    available to it, excluding later corrections.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    backfill_summaries(warehouse, dataset.raw_feeds(), dataset.scheduled_runs())
    return warehouse.summary_history.read()


def break_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the runs in which each break appeared, cleared and reopened.

    One row per trade and sequence of consecutive runs with a break. Distinguishes self-clearing timing differences
    from persistent breaks.
    """
    dataset = Dataset(spark, folder)
    return history.break_lifecycle(
        dataset.raw_feeds(), Schedule(dataset.scheduled_runs())
    )


def break_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Roll forward the count of trades with breaks between runs, with new, reopened and cleared counts.

    One row per run. The movements show whether a stable total reflects high turnover or a stagnant backlog.
    """
    return controls.break_rollforward(
        break_lifecycle(spark, folder), Dataset(spark, folder).scheduled_runs()
    )


def logging_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each run's new breaks were logged and the delay before logging.

    The SLA clock only starts when a break is logged, so no SLA metric includes this delay.
    """
    return history.logging_delay(
        break_lifecycle(spark, folder), desk_log(spark, folder)
    )


def backlog_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the desk's open and overdue backlog as of each scheduled run.

    One row per run and priority, to show whether the desk is keeping up. Uses the log's timestamps because status
    history is not stored.
    """
    dataset = Dataset(spark, folder)
    return history.backlog_by_run(
        dataset.resolution_log(), Schedule(dataset.scheduled_runs())
    )


def match_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the match rate by trade date.

    One row per date, with the change from the previous date and a trailing weekly rate to smooth low-volume days.
    """
    return trends.match_rate_trend(compare_dataset(spark, folder).tally())


def break_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of closely spaced breaks for each symbol.

    One row per burst of at least three trades. These breaks usually share a root cause, such as an outage, and are
    best investigated together.
    """
    return trends.find_break_bursts(
        checkpoint_to_storage(compare_dataset(spark, folder).break_tally())
    )


def break_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the symbols, days, hours and trade sizes with a significantly higher break rate than the rest.

    One row per flagged segment, to guide root cause analysis. The same statistical test applies to all segment sizes.
    """
    return hotspots.find_break_hotspots(compare_dataset(spark, folder).tally())


def forecast_symbol_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each symbol's break count for the next trading day.

    One row per symbol, based on a linear fit of its daily counts, for planning the desk's workload.
    """
    return trends.forecast_symbol_breaks(compare_dataset(spark, folder).tally())


def break_exposure_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate break counts and exposure by symbol, type and priority, including all subtotals.

    Rolled-up dimensions have the value ``all``. Priority ignores trade size, so this shows where exposure is highest.
    """
    return exposure.break_exposure_cube(
        compare_dataset(spark, folder).merged_outcomes()
    )


def top_breaks_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three trades by break exposure for each symbol.

    A few large trades usually account for most of the risk and should be raised with the counterparty.
    """
    return exposure.top_breaks_per_symbol(
        compare_dataset(spark, folder).merged_outcomes()
    )


def break_aging(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Group unresolved breaks by priority and days since the trade.

    One row per priority and age, with a running total starting from the oldest. Age is measured from the trade to
    align with the settlement cycle.
    """
    return exposure.break_aging(
        compare_dataset(spark, folder).merged_outcomes(), desk_log(spark, folder), as_of
    )


def price_tolerance_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the match rate under different price tolerances.

    One row per tolerance, with the exposure it would accept, to assess a rule change before applying it.
    """
    return exposure.price_tolerance_what_if(
        compare_dataset(spark, folder).merged_outcomes()
    )


def net_position_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find the symbols and dates where net shares or cash differ between the feeds.

    Trade IDs are ignored, so offsetting breaks net out, and a trade booked in the wrong direction is detected even
    if it matched.
    """
    return exposure.net_position_differences(
        staging.stage(Dataset(spark, folder).raw_feeds())
    )


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find broker-only trades that duplicate a matched trade under a different ID.

    One row per duplicate, with its original trade. The fix is to cancel the duplicate, not to contact the exchange.
    """
    return diagnostics.find_double_bookings(
        checkpoint_to_storage(compare_dataset(spark, folder).tally())
    )


def missing_trade_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each missing trade as never sent or rejected during staging.

    One row per missing ID. Unsent trades need a resend, and rejected trades need a correction.
    """
    return diagnostics.missing_trade_causes(
        compare_dataset(spark, folder).missing(), Dataset(spark, folder).raw_feeds()
    )


def attribute_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find matched trades whose symbol, direction or timestamp differs between the feeds.

    One row per affected pair. Matching compares only price and quantity, so a BUY against a SELL raises no break.
    """
    return diagnostics.find_attribute_mismatches(
        compare_dataset(spark, folder).agreeing_pairs()
    )


def mismatch_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count price and quantity mismatches by likely error pattern.

    One row per field and pattern, to distinguish system faults from manual entry errors.
    """
    return diagnostics.mismatch_patterns(
        compare_dataset(spark, folder).merged_outcomes()
    )


def price_break_context(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each price break with the last agreed price for its symbol.

    One row per price break. The feed closer to the market price is more likely to be correct.
    """
    return diagnostics.price_break_context(
        compare_dataset(spark, folder).merged_outcomes()
    )
