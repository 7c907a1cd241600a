"""Reconciliation of the two feeds and the reports derived from it."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout import labels
from tieout.jobs import exporting
from tieout.operators import browse, outcomes, reports
from tieout.queries.inputs import DEFAULT_AS_OF, compare_dataset, compute_current_breaks
from tieout.schemas import BREAK_REPORT
from tieout.sources.exports import Export, export_csv
from tieout.sources.external import read_source
from tieout.sources.folders import make_temp_folder
from tieout.sources.warehouse import Warehouse

# Named filters for the daily break report exports.
DAILY_EXPORTS = {
    "all": {},
    "high": {"priority": [labels.HIGH]},
    "missing_one_symbol": {"break_type": labels.MISSING_TYPES, "symbol": ["ZORVAK"]},
    "nothing": {"priority": []},
}

MATCH_RATE_BY_SYMBOL = """
    WITH outcomes AS (
        SELECT symbol, 'matched' AS kind FROM matched_trades
        UNION ALL SELECT symbol, 'mismatched' FROM mismatched_trades
        UNION ALL SELECT symbol, 'missing' FROM missing_trades
    )
    SELECT
        symbol,
        count_if(kind = 'matched') AS matched_count,
        count_if(kind = 'mismatched') AS mismatched_count,
        count_if(kind = 'missing') AS missing_count,
        count_if(kind <> 'matched') AS total_breaks,
        count(*) AS total_trades,
        CAST((20000 * count_if(kind = 'matched') + count(*)) DIV (2 * count(*)) * 0.01 AS DECIMAL(5, 2)) AS match_rate
    FROM outcomes
    GROUP BY symbol
"""


def trade_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """List every paired and unpaired trade with both feeds' values, its outcome and its exposure.

    Every report is a subset or aggregate of this result. A duplicate ID produces one row per pairing.
    """
    return compare_dataset(spark, folder).outcomes()


def matched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """List trades with the same price and quantity in both feeds.

    One row per matched pair, using the broker's values. These require no action.
    """
    return outcomes.matched(compare_dataset(spark, folder).agreeing_pairs())


def mismatched_trades(spark: SparkSession, folder: str) -> DataFrame:
    """List trades whose price or quantity differs between the feeds.

    One row per mismatched pair, with both feeds' values. Priority depends only on the price difference.
    """
    return outcomes.mismatched(compare_dataset(spark, folder).outcomes())


def missing_trades(spark: SparkSession, folder: str) -> DataFrame:
    """List trades that appear in only one feed.

    One row per staged row without a counterpart. All are HIGH priority because these trades may fail to settle.
    """
    return compare_dataset(spark, folder).missing()


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched, mismatched and missing trades, and derive the totals and match rate.

    Returns a single row of control totals that the three trade lists and the summary must reconcile to.
    """
    return reports.outcome_counts(compare_dataset(spark, folder).tally())


def sql_over_views(
    spark: SparkSession, folder: str, sql: str = MATCH_RATE_BY_SYMBOL
) -> DataFrame:
    """Run SQL against the matched, mismatched and missing trades. Defaults to the match rate per symbol.

    The views ``matched_trades``, ``mismatched_trades`` and ``missing_trades`` are available for ad hoc queries.
    They are not materialized, so only the columns that the statement references are read.
    """
    return outcomes.sql_over_views(compare_dataset(spark, folder).views(), sql)


def break_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the break report and return the stored table.

    One row per mismatched pair or unpaired row, in a common schema. The operations desk works from this table.
    """
    table = Warehouse.scratch(spark).break_report
    table.replace(reports.break_report(compare_dataset(spark, folder).outcomes()))
    return table.read()


def match_summary(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the match rate and its health status, and return the stored table.

    A single row covers all staged history, not just the day's trades, so an old break counts until it is cleared.
    """
    table = Warehouse.scratch(spark).summary
    table.replace(reports.match_summary(compare_dataset(spark, folder).tally(), as_of))
    return table.read()


def breaks_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Count breaks by priority.

    One row per priority present in the data, to show how much of the day's workload is urgent.
    """
    return reports.breaks_by_priority(compare_dataset(spark, folder).break_tally())


def breaks_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count breaks by type, with each type's share of the total.

    One row per type present in the data. A shift in the distribution helps identify the kind of upstream fault.
    """
    return reports.breaks_by_type(compare_dataset(spark, folder).break_tally())


def export_break_report_csv(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    priorities: Collection[str] | None = (labels.HIGH, labels.MEDIUM),
    break_types: Collection[str] | None = None,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Export the filtered breaks to CSV and read them back. A filter set to None allows all values.

    The export is for consumers outside the desk. Reading it back shows that the round trip is lossless, including
    the distinction between nulls and empty strings.
    """
    facets = {"priority": priorities, "break_type": break_types, "symbol": symbols}
    filtered_df = browse.filter_facets(
        reports.break_report(compare_dataset(spark, folder).outcomes()), facets
    )
    return read_source(
        spark,
        export_csv(filtered_df, make_temp_folder(spark, "export"), as_of),
        BREAK_REPORT,
        "csv",
    )


def daily_export_manifest(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    selections: Mapping[str, browse.Facets] | None = None,
    interrupted: Collection[str] = ("high",),
    repeated: Collection[str] = ("all",),
) -> DataFrame:
    """Write several filtered break exports to one folder and return a manifest of their control totals.

    One row per selection, computed from its files. To exercise recovery and idempotency, ``interrupted`` exports are
    first left incomplete and ``repeated`` exports are run twice. Neither may change the totals.
    """
    selections = DAILY_EXPORTS if selections is None else selections
    report_df = compute_current_breaks(spark, folder)
    export_dir = make_temp_folder(spark, "export")
    for name in selections.keys() & interrupted:
        Export.of_report(spark, export_dir, as_of, name).write(
            browse.filter_facets(report_df, selections[name]), finish=False
        )
    for names in (selections, selections.keys() & repeated):
        exporting.export_selections(
            report_df, {name: selections[name] for name in names}, export_dir, as_of
        )
    return exporting.write_manifest(spark, selections, export_dir, as_of).drop(
        "export_name"
    )
