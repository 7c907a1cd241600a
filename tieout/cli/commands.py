"""Subcommand handlers. Each handler's docstring is its help text, and its return value is the exit status."""

import argparse
import inspect
import json
import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tieout.board import LISTINGS, VIEWS, Board
from tieout.jobs import (
    day_close,
    desk,
    exporting,
    intake,
    maintenance,
    publishing,
    recovery,
)
from tieout.jobs.end_of_day import run_end_of_day
from tieout.operators import browse, loads
from tieout.operators.actions import ACCEPTED_VERDICTS
from tieout.operators.outcomes import register_views
from tieout.queries.catalog import get_all_queries
from tieout.settings import open_session
from tieout.sources.dataset import Dataset
from tieout.sources.exports import export_csv
from tieout.sources.external import write_copy
from tieout.sources.tables import make_run_tag
from tieout.sources.warehouse import Warehouse
from tieout.streaming import deadlines
from tieout.streaming.jobs import STREAMS

CHECKS_FAILED = 3
ACTION_REFUSED = 4

FACET_COLUMNS = ("priority", "break_type", "symbol", "status", "trade_id")


class CommandContext(argparse.Namespace):
    """Parsed arguments for one CLI invocation, with accessors for the resources they refer to."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session, started on first use."""
        return open_session()

    @property
    def inputs(self) -> Dataset:
        """The tables under ``--input``."""
        return Dataset(self.spark, self.input, self.input_format, self.inbox)

    @property
    def tables(self) -> Warehouse:
        """The tables under ``--warehouse``."""
        return Warehouse(self.spark, self.warehouse)

    @property
    def facets(self) -> dict[str, Collection[str] | None]:
        """The filter values for each facet column, or None where no filter was given."""
        return {column: getattr(self, column, None) for column in FACET_COLUMNS}

    def emit(self, df: DataFrame) -> None:
        """Write ``df`` to ``--output`` if set, otherwise print its first rows."""
        if self.output is None:
            df.show(self.rows, truncate=False)
        else:
            write_copy(df, self.output, self.output_format)


def end_of_day(call: CommandContext) -> int:
    """Run or resume the end-of-day job. The exit status is 3 if a data quality check failed."""
    run_record = run_end_of_day(
        call.inputs, call.tables, call.as_of, call.rules, call.until
    ).first()
    if run_record is None:
        print(f"stopped after {call.until}")
        return 0
    print(json.dumps(run_record.asDict(), default=str))
    return 0 if run_record.succeeded else CHECKS_FAILED


def close_day(call: CommandContext) -> None:
    """Apply desk actions, run the end-of-day job, then publish the next shift's queue and show one page of it."""
    day_close.close_day(call.inputs, call.tables, call.as_of, call.rules)
    call.emit(day_close.read_published_page(call.tables, call.page))


def release(call: CommandContext) -> int:
    """Quarantine the trades that fail the checks and publish the rest. The exit status is 3 if a check still fails."""
    release_record = recovery.quarantine_and_release(
        call.tables, call.inputs.listed_symbols(), call.as_of, call.rules
    ).first()
    print(json.dumps(release_record.asDict(), default=str))
    return CHECKS_FAILED if release_record.failed_checks else 0


def back_out(call: CommandContext) -> None:
    """Roll back a load that was ingested in error, publish the corrected reports and list the load's trades."""
    history_df = (
        None
        if call.history is None
        else dict(Dataset(call.spark, call.history).raw_feeds().items())[call.feed]
    )
    call.emit(
        recovery.back_out_load(
            call.tables, call.feed, call.loaded_at, call.as_of, history_df, call.rules
        )
    )


def stage_history(call: CommandContext) -> None:
    """Stage the raw feed loads that are newer than the latest staged load."""
    intake.stage_history(call.tables, call.inputs.raw_feeds())


def full_build(call: CommandContext) -> None:
    """Rebuild the staging tables and reports from scratch, processing each raw feed as one batch."""
    publishing.full_build(
        call.tables,
        call.inputs.raw_feeds(),
        call.inputs.resolution_log(),
        call.as_of,
        call.rules,
    )


def merge_load(call: CommandContext) -> None:
    """Merge an incoming load into the published break report between runs, and list the trades that changed."""
    call.emit(
        publishing.merge_load(
            call.tables, call.inputs.inbound_lines(), call.as_of, call.rules
        )
    )


def land(call: CommandContext) -> None:
    """Validate the inbound files and add the accepted ones to the landing tables."""
    intake.land_files(
        call.tables, call.inputs.inbound_lines(), call.as_of, call.replace
    )


def land_typed(call: CommandContext) -> None:
    """Validate the raw feeds as batches of typed rows and add the accepted ones to the landing tables."""
    for source, trades_df in call.inputs.offered_trades().items():
        intake.land_batches(call.tables, source, trades_df, call.as_of)


def freshness(call: CommandContext) -> None:
    """Report the freshness of the latest load in each landing table."""
    call.emit(
        loads.source_freshness(call.tables.landed_feeds(), call.as_of, call.rules)
    )


def stage(call: CommandContext) -> None:
    """Stage the landing table loads that are newer than the latest staged load."""
    intake.stage_history(call.tables, call.tables.landed_feeds())


def publish(call: CommandContext) -> None:
    """Reconcile the staging tables and replace the break report, the summary and the SLA report."""
    publishing.publish_reports(
        call.tables, desk.current_log(call.tables, call.inputs), call.as_of, call.rules
    )


def check(call: CommandContext) -> int:
    """Run data quality checks on the published tables and list the failures. The exit status is 3 if any fail."""
    passed = publishing.run_checks(
        call.tables, call.inputs.listed_symbols(), call.rules
    )
    call.emit(call.tables.check_results.read().filter("NOT passed"))
    return 0 if passed else CHECKS_FAILED


def failed_rows(call: CommandContext) -> None:
    """Store the rows that fail any data quality check and list them, optionally filtered by check."""
    failed_df = publishing.store_failed_rows(
        call.tables, call.inputs.listed_symbols(), call.inputs.raw_feeds(), call.rules
    )
    check_filters = {
        "relation_name": call.relation,
        "column_name": call.column,
        "check_kind": call.kind,
    }
    call.emit(browse.filter_facets(failed_df, check_filters))


def backfill_summaries(call: CommandContext) -> None:
    """Replace the summary history with one row per scheduled run, computed from the raw feeds as of that run."""
    publishing.backfill_summaries(
        call.tables, call.inputs.raw_feeds(), call.inputs.scheduled_runs(), call.rules
    )


def show(call: CommandContext) -> None:
    """Show a dashboard view of the published tables. Paginated views also print their row and page counts."""
    board = Board(
        call.tables, call.as_of, call.facets, call.page, call.rows, call.rules
    )
    view = VIEWS[call.view]
    call.emit(view(board))
    if view in LISTINGS:
        selected_rows, total_rows, page_count = board.extent(view).first()
        print(
            f"Page {call.page} of {page_count}; {selected_rows} of {total_rows} rows are selected."
        )


def export(call: CommandContext) -> None:
    """Export the published break report as CSV, optionally filtered."""
    filtered_df = browse.filter_facets(call.tables.published_breaks(), call.facets)
    print(export_csv(filtered_df, call.folder, call.as_of, call.name))


def manifest(call: CommandContext) -> None:
    """Write the manifest of the day's named exports, with control totals read back from their files."""
    call.emit(exporting.write_manifest(call.spark, call.names, call.folder, call.as_of))


def sql(call: CommandContext) -> None:
    """Run SQL against the warehouse tables and the matched, mismatched and missing trades."""
    register_views(
        publishing.open_relations(
            call.tables, re.findall(r"\w+", call.statement.lower()), call.rules
        )
    )
    call.emit(call.spark.sql(call.statement))


def act(call: CommandContext) -> int:
    """Assign, resolve or escalate one break, and print the result. The exit status is 4 if the action is rejected."""
    desk.bootstrap_log(call.tables, call.inputs.resolution_log)
    action = desk.Action(call.trade, call.action, call.as_of, call.actor, call.note)
    verdict = desk.submit_action(
        call.tables, action, call.request_id or uuid.uuid4().hex
    )
    print(verdict)
    return 0 if verdict in ACCEPTED_VERDICTS else ACTION_REFUSED


def apply_actions(call: CommandContext) -> None:
    """Merge the desk actions table into the stored resolution log, once per --as-of timestamp."""
    desk.bootstrap_log(call.tables, call.inputs.resolution_log)
    desk.apply_actions(
        call.tables,
        call.tables.published_breaks(),
        call.inputs.actions(),
        make_run_tag(call.as_of),
    )


def log_new_breaks(call: CommandContext) -> None:
    """Create a resolution log entry for every published break that has none."""
    desk.bootstrap_log(call.tables, call.inputs.resolution_log)
    desk.log_new_breaks(call.tables, call.tables.published_breaks(), call.as_of)


def stream(call: CommandContext) -> None:
    """Run a streaming job on the files that arrive in the input tables' folders."""
    STREAMS[call.job](
        call.inputs, call.tables, call.rules, call.every
    ).awaitTermination()


def release_notices(call: CommandContext) -> None:
    """Emit the notices that have become due since the counterpart and SLA streams stopped."""
    for create_monitor in (deadlines.counterpart_watch, deadlines.sla_watch):
        create_monitor(call.tables).release_due(call.as_of)


def compact(call: CommandContext) -> None:
    """Compact the upserts into their tables, and list the folders that a retention policy may remove."""
    for folder in maintenance.compact(call.tables):
        print(folder)


def query(call: CommandContext) -> None:
    """Run a predefined query directly against the input tables."""
    query_fn = get_all_queries()[call.name]
    pass_as_of = (
        call.as_of is not None and "as_of" in inspect.signature(query_fn).parameters
    )
    call.emit(
        query_fn(
            call.spark, call.input, **({"as_of": call.as_of} if pass_as_of else {})
        )
    )


def queries(_: CommandContext) -> None:
    """List the predefined queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
