"""Intraday dashboard views for the operations desk, read from published tables without rerunning reconciliation."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tieout.operators import browse, queue, reports, tracker
from tieout.plans.frames import concat_columns
from tieout.plans.ordering import SortKey
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import RESOLUTION_LOG
from tieout.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Board:
    """Dashboard views over a warehouse, evaluated at ``as_of``.

    Listings return one ``page`` of the rows that match the ``facets`` filters. Aggregate views are never filtered.
    """

    warehouse: Warehouse
    as_of: datetime
    facets: browse.Facets = field(default_factory=dict)
    page: int = 1
    page_size: int = browse.PAGE_SIZE
    rules: Rules = DEFAULT_RULES

    def summary(self) -> DataFrame:
        """Return the latest match rate with its totals and health status."""
        return reports.latest_summary(self.warehouse.summary.read())

    def breaks_by_priority(self) -> DataFrame:
        """Count breaks by priority."""
        return reports.breaks_by_priority(self._report())

    def breaks_by_type(self) -> DataFrame:
        """Return the count and share of breaks by type."""
        return reports.breaks_by_type(self._report()).orderBy("list_rank", "break_type")

    def facet_values(self) -> DataFrame:
        """Return the break types and symbols available as listing filters."""
        return browse.facet_values(self._report(), ["break_type", "symbol"]).orderBy(
            "facet", "list_rank"
        )

    def breaks(self) -> DataFrame:
        """Return a page of breaks, latest trade first."""
        sort_keys = [
            SortKey(col("traded_at"), descending=True),
            *_ascending(queue.DISPLAY_COLUMNS),
        ]
        return self._listing(self._report().select(*queue.DISPLAY_COLUMNS), sort_keys)

    def queue_kpis(self) -> DataFrame:
        """Return work queue counts by status and the number of SLA breaches."""
        return queue.queue_kpis(
            queue.queue_tally(self._report(), self._log(), self.as_of, self.rules)
        )

    def work_queue(self) -> DataFrame:
        """Return a page of the work queue, most urgent first. The status filter defaults to pending statuses."""
        queue_df = queue.work_queue(self._report(), self._log(), self.as_of, self.rules)
        return self._listing(
            queue_df, queue.urgency_sort_keys(), queue.PENDING_STATUSES
        )

    def triage(self) -> DataFrame:
        """Return a page of the work queue sorted by priority, then oldest trade first."""
        queue_df = queue.with_log_entries(self._report(), self._log())
        sort_keys = [
            *browse.triage_sort_keys(),
            *_ascending([*queue.DISPLAY_COLUMNS, "break_id"]),
        ]
        return self._listing(queue_df, sort_keys, queue.PENDING_STATUSES)

    def details(self) -> DataFrame:
        """Return a page of trades with breaks and their allowed actions. Filter by ``trade_id`` for a single trade."""
        details_df = queue.break_detail(
            self._report(), self._log(), self.as_of, self.rules
        )
        return self._listing(details_df, _ascending(["trade_id"]))

    def tracker_kpis(self) -> DataFrame:
        """Return resolution log counts by status and the mean resolution time in hours."""
        return tracker.tracker_kpis(self._log(), self.as_of)

    def tracked_entries(self) -> DataFrame:
        """Return a page of the resolution log, latest first. The status filter defaults to active statuses."""
        sort_keys = [
            SortKey(col("detected_at"), descending=True),
            SortKey(col("break_id")),
        ]
        return self._listing(
            tracker.with_sla_verdict(self._log(), self.as_of, self.rules),
            sort_keys,
            tracker.ACTIVE_STATUSES,
        )

    def resolution_times(self) -> DataFrame:
        """Return the mean resolution time in hours for each break type."""
        return tracker.resolution_time_by_type(self._log()).orderBy("break_type")

    def _report(self) -> DataFrame:
        return self.warehouse.published_breaks()

    def _log(self) -> DataFrame:
        """Read the stored resolution log, falling back to the last run's snapshot of an externally managed log."""
        log_table = self.warehouse.resolution_log
        return (
            log_table.read()
            if log_table.exists()
            else self.warehouse.sla_report.read().select(*RESOLUTION_LOG.names)
        )

    def _listing(
        self,
        df: DataFrame,
        sort_keys: Sequence[SortKey],
        default_statuses: Collection[str] | None = None,
    ) -> DataFrame:
        filtered_df = browse.filter_facets(df, self._selection(default_statuses))
        return browse.page(filtered_df, sort_keys, self.page, self.page_size).orderBy(
            "row_no"
        )

    def _selection(self, default_statuses: Collection[str] | None) -> browse.Facets:
        filters = [("status", default_statuses), *self.facets.items()]
        return {column: values for column, values in filters if values is not None}

    def extent(self, listing: Callable[["Board"], DataFrame]) -> DataFrame:
        """Return one row with ``selected_rows``, ``total_rows`` and ``page_count`` for a view in ``LISTINGS``."""
        return listing(_CountsBoard(**vars(self)))


class _CountsBoard(Board):
    """A board whose listings return row and page counts instead of a page of rows."""

    def _listing(
        self,
        df: DataFrame,
        sort_keys: Sequence[SortKey],
        default_statuses: Collection[str] | None = None,
    ) -> DataFrame:
        filtered_count_df = browse.filter_facets(
            df, self._selection(default_statuses)
        ).agg(count("*").alias("selected_rows"))
        counts_df = concat_columns(
            filtered_count_df, df.agg(count("*").alias("total_rows"))
        )
        return browse.with_page_count(counts_df, self.page_size)


def _ascending(columns: Sequence[str]) -> list[SortKey]:
    return [SortKey(col(column)) for column in columns]


VIEWS: dict[str, Callable[[Board], DataFrame]] = {
    "summary": Board.summary,
    "by-priority": Board.breaks_by_priority,
    "by-type": Board.breaks_by_type,
    "facets": Board.facet_values,
    "breaks": Board.breaks,
    "queue-kpis": Board.queue_kpis,
    "queue": Board.work_queue,
    "triage": Board.triage,
    "details": Board.details,
    "tracker-kpis": Board.tracker_kpis,
    "tracker": Board.tracked_entries,
    "resolution-times": Board.resolution_times,
}

# Paginated views.
LISTINGS = (
    Board.breaks,
    Board.work_queue,
    Board.triage,
    Board.details,
    Board.tracked_entries,
)
