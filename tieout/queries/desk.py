"""Operations desk queries and actions: break lists, the work queue, the resolution log and SLAs."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout import labels
from tieout.jobs import desk
from tieout.operators import actions, browse, queue, tracker
from tieout.plans.lineage import checkpoint_to_storage
from tieout.queries.inputs import (
    DEFAULT_AS_OF,
    compare_dataset,
    compare_trades,
    compute_current_breaks,
    desk_log,
)
from tieout.schemas import RESOLUTION_LOG
from tieout.sources.dataset import Dataset
from tieout.sources.external import read_source, write_copy
from tieout.sources.folders import make_temp_folder
from tieout.sources.tables import make_run_tag
from tieout.sources.warehouse import Warehouse

# The desk's saved work queue filters.
SAVED_SELECTIONS = {
    "default": {"status": queue.PENDING_STATUSES},
    "open": {"status": [labels.OPEN]},
    "high_one_symbol": {
        "status": queue.PENDING_STATUSES,
        "priority": [labels.HIGH],
        "symbol": ["ZORVAK"],
    },
    "nothing": {"priority": []},
}


def recent_breaks(
    spark: SparkSession,
    folder: str,
    priorities: Collection[str] = labels.PRIORITIES,
    break_types: Collection[str] = labels.MISMATCH_TYPES,
    symbols: Collection[str] | None = None,
    columns: Sequence[str] = queue.DISPLAY_COLUMNS,
) -> DataFrame:
    """Rank the filtered breaks by trade time, newest first. ``symbols`` defaults to the listed symbols.

    Used to monitor current issues. Tied rows share a ``list_rank``, and unknown ``columns`` are ignored.
    """
    allowed_symbols = (
        Dataset(spark, folder).listed_symbols() if symbols is None else symbols
    )
    facets = {
        "priority": priorities,
        "break_type": break_types,
        "symbol": allowed_symbols,
    }
    return browse.recent_breaks(compute_current_breaks(spark, folder), facets, columns)


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the break types and symbols that the report can be filtered by.

    One row per distinct value in the data, sorted, so that no single filter option returns an empty result.
    """
    return browse.facet_values(
        compare_dataset(spark, folder).break_tally(), ["break_type", "symbol"]
    )


def work_queue(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List every break with its log entries, owner and remaining SLA time.

    One row per break and log entry for its trade. An unlogged break is UNASSIGNED and its SLA clock has not started.
    """
    return queue.work_queue(
        compute_current_breaks(spark, folder), desk_log(spark, folder), as_of
    )


def queue_page(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    number: int = 2,
    statuses: Collection[str] | None = queue.PENDING_STATUSES,
    priorities: Collection[str] | None = None,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Return one page of the filtered work queue, most urgent first. A filter set to None allows all values.

    The sort order is deterministic, so pagination returns each row exactly once. ``row_no`` continues across pages.
    """
    facets = {"status": statuses, "priority": priorities, "symbol": symbols}
    filtered_df = browse.filter_facets(work_queue(spark, folder, as_of), facets)
    return browse.page(filtered_df, queue.urgency_sort_keys(), number).select(
        *("row_no", "priority", "symbol", "side", "break_type", "status"),
        *("hours_open", "sla_remaining_hours", "urgency", "resolved_by", "trade_id"),
    )


def triage_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pending breaks by priority, then by oldest trade.

    Unlike the urgency ordering, this also ranks breaks whose SLA clock has not started.
    """
    entries_df = queue.with_log_entries(
        compute_current_breaks(spark, folder), desk_log(spark, folder)
    )
    display_df = entries_df.select(
        "trade_id",
        "symbol",
        "side",
        "break_type",
        "priority",
        "traded_at",
        "status",
        "break_id",
    )
    return browse.rank_for_triage(
        browse.filter_facets(display_df, {"status": queue.PENDING_STATUSES})
    )


def queue_kpis(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count work queue rows by status, along with the number of SLA breaches.

    Returns a single row for the queue page header. No filters are applied, so it always reflects the full workload.
    """
    return queue.queue_kpis(_build_queue_counts(spark, folder, as_of))


def selection_counts(
    spark: SparkSession,
    folder: str,
    selections: Mapping[str, Mapping[str, Collection[str]]] | None = None,
) -> DataFrame:
    """Count the queue rows and pages for each selection. Defaults to the saved selections.

    One row per selection, so that pagination controls can show totals without fetching the rows.
    """
    return browse.selection_counts(
        _build_queue_counts(spark, folder, DEFAULT_AS_OF),
        selections or SAVED_SELECTIONS,
    )


def break_detail(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top-ranked queue row and the allowed actions for each trade with a break.

    One row per trade, combining the break and the log entry that an action on the trade would use.
    """
    return queue.break_detail(
        compare_dataset(spark, folder).break_tally(), desk_log(spark, folder), as_of
    )


def sla_verdict_conflicts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List logged breaks whose SLA status differs between the work queue and the SLA report.

    The queue uses the break report's priority and rounded hours, and keeps counting after resolution. This helps
    the desk see why a row is overdue in one view but not the other.
    """
    log_df = desk_log(spark, folder)
    return queue.sla_verdict_conflicts(
        compare_trades(spark, folder, log_df).break_tally(), log_df, as_of
    )


def apply_break_actions(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the day's actions into the stored resolution log and return the updated log.

    Actions are applied in chronological order. The first action on an unlogged break creates its entry, RESOLVED is
    a terminal status, and invalid actions are ignored.
    """
    dataset, warehouse = _build_warehouse_with_log(spark, folder)
    actions_df = dataset.actions()
    desk.apply_actions(
        warehouse,
        compare_trades(spark, folder, actions_df).break_tally(),
        actions_df,
        make_run_tag(as_of),
    )
    return warehouse.resolution_log.read()


def action_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each action inserted a log entry, updated one or was rejected.

    One row per action, evaluated after all earlier actions, to explain why a user's action had no effect.
    """
    actions_df = Dataset(spark, folder).actions()
    return actions.action_audit(
        desk_log(spark, folder),
        compare_trades(spark, folder, actions_df).break_tally(),
        actions_df,
    )


def log_new_breaks(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Insert a resolution log entry for every unlogged break and return the updated log.

    The SLA clock only starts when a break is logged, so an ignored break would otherwise never become overdue.
    """
    _, warehouse = _build_warehouse_with_log(spark, folder)
    desk.log_new_breaks(warehouse, compare_dataset(spark, folder).break_tally(), as_of)
    return warehouse.resolution_log.read()


def stale_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List log entries that are no longer consistent with the feeds.

    The log is maintained manually and can drift from the feeds. Each row has a ``finding``: the trade is unknown,
    is resolved but still has a break, has cleared but is still open, or now has a different break type.
    """
    log_df = desk_log(spark, folder)
    return tracker.stale_log_entries(
        log_df, compare_trades(spark, folder, log_df).tally()
    )


def read_resolution_log(
    spark: SparkSession, folder: str, file_format: str = "csv"
) -> DataFrame:
    """Copy the resolution log to external storage and read it back with its declared schema.

    Used to exchange the log with other systems. Free-text notes and microsecond precision are preserved, and a
    malformed record fails the read.
    """
    path = f"{make_temp_folder(spark, 'outside')}/break_resolutions"
    write_copy(desk_log(spark, folder), path, file_format)
    return read_source(spark, path, RESOLUTION_LOG, file_format)


def sla_report(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish each logged break's hours open, SLA limit and SLA status, and return the stored table.

    One row per log entry, ranked by priority and then latest detection. Desk performance is measured on this status.
    """
    table = Warehouse.scratch(spark).sla_report
    table.replace(tracker.sla_report(desk_log(spark, folder), as_of))
    return table.read()


def resolution_tracker(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank active log entries, newest first.

    Unlike the work queue, this reads only the log, so it includes entries whose break has already cleared.
    """
    return tracker.resolution_tracker(desk_log(spark, folder), as_of)


def tracker_kpis(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count log entries by status and compute the mean resolution time in hours.

    Returns a single row. The mean uses the rounded hours shown in the tracker so that users can reproduce it.
    """
    return tracker.tracker_kpis(desk_log(spark, folder), as_of)


def resolution_time_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean resolution time in hours for each break type.

    One row per type with at least one resolved entry, to show which types take the desk the longest.
    """
    return tracker.resolution_time_by_type(desk_log(spark, folder))


def sla_compliance_by_week(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the SLA compliance rate and median resolution hours by week and priority.

    Weeks are based on detection time and start on Monday. Breaks that are still on track are excluded from the rate.
    """
    return tracker.sla_compliance_by_week(desk_log(spark, folder), as_of)


def resolution_survival(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the fraction of breaks still open after each hour, accounting for unresolved breaks.

    One row per priority and hour in which a break was resolved. Unlike a mean over resolved breaks, this survival
    curve does not exclude the slowest cases.
    """
    return tracker.resolution_survival(desk_log(spark, folder), as_of)


def owner_workload(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each owner's assigned, resolved and overdue breaks.

    One row per normalized owner name, for workload balancing. Unassigned entries are grouped under an empty name.
    """
    return tracker.owner_workload(desk_log(spark, folder), as_of)


def ownership_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades claimed by multiple desk members within 30 minutes of each other.

    One row per trade and session of accepted claims. The log keeps only the latest claim, so earlier claimants may
    be duplicating work.
    """
    actions_df = Dataset(spark, folder).actions()
    validated_df = actions.validate_actions(
        desk_log(spark, folder),
        compare_trades(spark, folder, actions_df).break_tally(),
        actions_df,
    )
    return tracker.ownership_clashes(
        checkpoint_to_storage(validated_df.drop("entry", "note"))
    )


def _build_queue_counts(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    return queue.queue_tally(
        compare_dataset(spark, folder).break_tally(), desk_log(spark, folder), as_of
    )


def _build_warehouse_with_log(
    spark: SparkSession, folder: str
) -> tuple[Dataset, Warehouse]:
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    desk.bootstrap_log(warehouse, dataset.resolution_log)
    return dataset, warehouse
