"""Publish and refresh the reports, run their data quality checks and write the alert."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.feeds import Feeds
from tieout.functions.counting import PAIR_COUNT_COLUMN
from tieout.jobs.comparing import StagedChange, compare_staged, snapshot_tag
from tieout.jobs.intake import land_files, require_same_delivery, stage_new_loads
from tieout.labels import SOURCES
from tieout.operators import history, quality, reports, staging, tracker
from tieout.operators.matching import Comparison
from tieout.operators.outcomes import (
    LEDGER_VIEWS,
    comparison_views,
    is_break,
    register_views,
)
from tieout.operators.schedule import Schedule
from tieout.plans.frames import create_literal_df, union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.parallel import parallel_map, run_in_parallel
from tieout.plans.skew import repeat_rows
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import CHECK_NAME, FAILED_ROWS, TRADE
from tieout.sources.tables import make_run_tag
from tieout.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def open_relations(
    warehouse: Warehouse, names: Collection[str], rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Resolve ``names`` to tables and comparison views. Views reflect the current staged tables, not the last run."""
    relations = {
        name: table.read()
        for name, table in warehouse.tables().items()
        if name in names
    }
    if any(name in LEDGER_VIEWS for name in names):
        relations |= compare_staged(warehouse, rules).views()
    return relations


def published_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the inputs to the quality checks: the staged tables, the stored condensed comparison and the reports."""
    return {
        **{f"staged_{source}": df for source, df in warehouse.counted_feeds().items()},
        **comparison_views(warehouse.outcomes.read()),
        "break_report": warehouse.published_breaks(),
        "match_summary": warehouse.summary.read(),
        "sla_report": warehouse.sla_report.read(),
    }


def get_staged_check_candidates(
    warehouse: Warehouse, listed_symbols: DataFrame, rules: Rules = DEFAULT_RULES
) -> Feeds:
    """Return each staged table's rows that may fail a check, so a job sorts the history only once for all checks."""
    suite = quality.standard_suite(listed_symbols, rules)
    staged_dfs = dict(warehouse.counted_feeds().items())

    def filter_candidates(source: str) -> DataFrame:
        return quality.filter_suspect_rows(
            staged_dfs[source].select(*TRADE.names, staging.ROWS_SENT),
            suite[f"staged_{source}"],
        )

    return Feeds(*parallel_map(warehouse.spark, SOURCES, filter_candidates))


def read_stored_breaks(warehouse: Warehouse) -> DataFrame:
    """Read the breaks from the last stored comparison, expanded to one row per pair."""
    return repeat_rows(warehouse.outcomes.read().filter(is_break()), PAIR_COUNT_COLUMN)


def get_pair_level_views(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the comparison views with one row per pair. Matched pairs aren't stored, so their view joins the feeds."""
    matched_view = {
        "matched_trades": compare_staged(warehouse, rules).views()["matched_trades"]
    }
    return comparison_views(read_stored_breaks(warehouse)) | matched_view


def full_build(
    warehouse: Warehouse,
    raw_feeds: Feeds,
    log: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Build the staged tables and the three reports from scratch, and register them and the comparison as views.

    Each raw feed is treated as one batch, so every valid row is staged, including all versions of a trade id and rows
    with no ingestion timestamp.
    """
    cleaned_dfs = dict(staging.clean(raw_feeds, keep=staging.is_valid()).items())
    parallel_map(
        warehouse.spark,
        SOURCES,
        lambda source: warehouse.staged[source].replace_as_one_batch(
            cleaned_dfs[source]
        ),
    )
    publish_reports(warehouse, log, as_of, rules)
    relations = published_relations(warehouse) | get_pair_level_views(warehouse, rules)
    register_views(relations)
    return relations


def publish_reports(
    warehouse: Warehouse, log: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Rebuild the break report and the summary from the staged tables, and the SLA report from ``log``."""
    run_in_parallel(
        warehouse.spark,
        lambda: publish_comparison(warehouse, as_of, rules),
        lambda: warehouse.sla_report.replace(tracker.sla_report(log, as_of, rules)),
    )


def publish_comparison(
    warehouse: Warehouse,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    tag: str = "",
    comparison: Comparison | None = None,
) -> None:
    """Rebuild the break report and the summary in one pass over ``comparison`` (default: compare the staged tables)."""
    tag = tag or snapshot_tag(warehouse)
    warehouse.outcomes.replace(
        (comparison or compare_staged(warehouse, rules)).condensed_outcomes(), tag
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.break_report.replace(
            reports.break_report(read_stored_breaks(warehouse)), tag
        ),
        lambda: warehouse.summary.replace(
            reports.match_summary(warehouse.outcomes.read(), as_of, rules), tag
        ),
    )


def backfill_summaries(
    warehouse: Warehouse,
    raw_feeds: Feeds,
    runs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite the summary history with one point-in-time summary row for each of the scheduled ``runs``."""
    warehouse.summary_history.replace(
        history.summary_by_run(raw_feeds, Schedule(runs), rules)
    )


def run_checks(
    warehouse: Warehouse,
    listed_symbols: DataFrame,
    rules: Rules = DEFAULT_RULES,
    tag: str = "",
    relations: Mapping[str, DataFrame] | None = None,
) -> bool:
    """Run the standard quality suite, store the results and return whether all checks passed.

    ``relations`` defaults to the published relations.
    """
    table = warehouse.check_results
    if not table.has(tag):
        suite = quality.standard_suite(listed_symbols, rules)
        table.replace(
            quality.quality_report(relations or published_relations(warehouse), suite),
            tag,
        )
    # Safe to collect: there is only one row per check.
    failed_checks = (
        table.read()
        .filter("NOT passed")
        .select("check_kind", "relation_name", "column_name", "failures")
        .collect()
    )
    for check in failed_checks:
        logger.warning("the %s check on %s.%s has %d failures", *check)
    return not failed_checks


def store_failed_rows(
    warehouse: Warehouse,
    listed_symbols: DataFrame,
    raw_feeds: Feeds | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the checks, then overwrite and return the failed rows table, including range violations in ``raw_feeds``.

    Counting violations is much cheaper than listing them, so rows are fetched only for checks that failed. The staged
    tables are read once, because both steps use the same candidate rows.
    """
    relations = published_relations(warehouse)
    relations |= {
        f"staged_{source}": df
        for source, df in get_staged_check_candidates(
            warehouse, listed_symbols, rules
        ).items()
    }
    run_checks(warehouse, listed_symbols, rules, relations=relations)
    failed_checks = set(
        warehouse.check_results.read()
        .filter("NOT passed")
        .select(*CHECK_NAME.names)
        .collect()
    )
    suite = {
        relation: [
            check
            for check in checks
            if (relation, check.column, check.kind) in failed_checks
        ]
        for relation, checks in quality.standard_suite(listed_symbols, rules).items()
    }
    if any(suite[name] for name in LEDGER_VIEWS):
        relations |= get_pair_level_views(warehouse, rules)
    if raw_feeds is not None:
        suite |= quality.raw_feed_suite()
        relations |= {f"raw_{source}_trades": df for source, df in raw_feeds.items()}
    relation_names = [name for name, checks in suite.items() if checks]
    violation_dfs = parallel_map(
        warehouse.spark,
        relation_names,
        lambda name: quality.find_violating_rows(relations[name], name, suite[name]),
    )
    warehouse.failed_rows.replace(
        union_all([create_literal_df(warehouse.spark, [], FAILED_ROWS), *violation_dfs])
    )
    return warehouse.failed_rows.read()


def write_alert(
    warehouse: Warehouse,
    breaks: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Store the day's alert as a JSON payload for a chat webhook and return its digest. Nothing is sent."""
    digest = checkpoint_to_storage(
        reports.alert_digest(breaks, warehouse.summary.read(), as_of, rules)
    )
    warehouse.alerts.append(
        digest.select(col("message").alias("text")), make_run_tag(as_of)
    )
    return digest


def refresh_breaks(change: StagedChange) -> None:
    """Incrementally refresh the break report from the current staged rows of the trades in ``change``.

    Only those trades are compared and written. Falls back to a full rebuild if the report was never published or may
    have missed an earlier write to the staged tables.
    """
    report = change.warehouse.break_report
    if report.has(change.tag):
        return
    if change.is_next_for(report):
        report.upsert(
            reports.break_report(change.after.outcomes()),
            change.tag,
            withdrawn=change.known_trades(),
        )
    else:
        report.replace(
            reports.break_report(
                compare_staged(change.warehouse, change.rules).outcomes()
            ),
            change.tag,
        )


def refresh_summary(change: StagedChange, as_of: datetime) -> None:
    """Incrementally refresh the published summary, or rebuild it in full if it may have missed an earlier change."""
    table = change.warehouse.summary
    if table.has(change.tag):
        return
    if change.is_next_for(table):
        summary = reports.apply_summary_changes(
            table.read(), change.net_tally(), as_of, change.rules
        )
    else:
        summary = reports.match_summary(
            compare_staged(change.warehouse, change.rules).tally(), as_of, change.rules
        )
    table.replace(summary, change.tag)


def merge_load(
    warehouse: Warehouse,
    lines: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Land and stage a delivery, refresh the break report and any published summary, and return the changed trades."""
    tag = make_run_tag(as_of)
    if warehouse.report_changes.has(tag):
        require_same_delivery(warehouse, lines, as_of)
        return warehouse.report_changes.written_by(tag)

    land_files(warehouse, lines, as_of, replace=True)
    parallel_map(
        warehouse.spark,
        SOURCES,
        lambda source: stage_new_loads(warehouse, source, tag=tag),
    )
    change = StagedChange(warehouse, tag, rules)
    refresh_breaks(change)
    if warehouse.summary.exists():
        refresh_summary(change, as_of)
    report = warehouse.break_report
    previous_breaks = (
        report.read_matching(change.known_trades(), tag)
        if change.is_next_for(report)
        else report.read(tag)
    )
    warehouse.report_changes.replace(
        reports.report_changes(previous_breaks, report.written_by(tag)), tag
    )
    return warehouse.report_changes.written_by(tag)
