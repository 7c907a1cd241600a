"""Recovery jobs for bad data: quarantine invalid trades and release the reports, or roll back an incorrect load.

Like the weekday job, both are idempotent: they can be rerun after an interruption, and are no-ops once complete.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from tieout.feeds import Feeds
from tieout.functions.clock import timestamp_lit
from tieout.functions.counting import count_pairs
from tieout.jobs import intake, publishing
from tieout.jobs.comparing import compare_staged, get_trade_versions
from tieout.operators import quality, reports, staging
from tieout.operators.matching import Comparison
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.frames import concat_columns, union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import with_group_totals
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.staged import StagedTable
from tieout.sources.tables import make_run_tag
from tieout.sources.warehouse import OutOfOrderError, Warehouse


def quarantine_and_release(
    warehouse: Warehouse,
    listed_symbols: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine trades that fail the checks, publish and validate the rest, and return the stored release record.

    All of a trade's rows in both feeds are quarantined together, so this creates no new breaks. The staged tables stay
    complete, and the next run reports on all trades again. The alert is written only if every check now passes.
    """
    tag = f"release-{make_run_tag(as_of)}"
    if warehouse.releases.has(tag):
        return warehouse.releases.written_by(tag)
    if any(run_tag > make_run_tag(as_of) for run_tag in warehouse.runs.tags()):
        raise OutOfOrderError(
            f"a run later than {as_of} has already finished in {warehouse.folder}"
        )

    candidates = publishing.get_staged_check_candidates(
        warehouse, listed_symbols, rules
    ).stacked()
    if not warehouse.quarantine.has(tag):
        reasons = checkpoint_to_storage(
            quality.find_quarantined_trades(candidates, listed_symbols)
        )
        staged = _get_staged_rows(warehouse, reasons.select("trade_id"))
        warehouse.quarantine.replace(
            broadcast_join_if_small(staged, reasons, ["trade_id"]), tag
        )
    quarantined = warehouse.quarantine.written_by(tag)
    quarantined_ids = quarantined.select("trade_id").distinct()

    publishing.publish_comparison(
        warehouse,
        as_of,
        rules,
        tag,
        compare_staged(warehouse, rules).without(quarantined_ids),
    )
    # The other released rows have already passed the staged tables' checks, and quarantining cannot change that.
    released = Feeds.split(
        broadcast_join_if_small(candidates, quarantined_ids, ["trade_id"], "left_anti")
    )
    relations = publishing.published_relations(warehouse) | {
        f"staged_{name}": df for name, df in released.items()
    }
    report = relations["break_report"]
    if publishing.run_checks(warehouse, listed_symbols, rules, tag, relations):
        alert = publishing.write_alert(warehouse, report, as_of, rules)
    else:
        alert = reports.alert_digest(report, relations["match_summary"], as_of, rules)
        alert = alert.withColumn("alert_level", lit(None).cast("string"))

    quarantined_breaks = Comparison.of_staged(
        Feeds.split(quarantined), rules
    ).break_tally()
    record = concat_columns(
        relations["match_summary"],
        quarantined.agg(
            count_distinct("trade_id").alias("held_ids"), count("*").alias("held_rows")
        ),
        quarantined_breaks.agg(count_pairs(quarantined_breaks).alias("held_breaks")),
        warehouse.check_results.read().agg(
            count_if(~col("passed")).alias("failed_checks")
        ),
        alert.select("high_count", "alert_level"),
    )
    warehouse.releases.append(record, tag)
    return warehouse.releases.written_by(tag)


def _get_staged_rows(warehouse: Warehouse, trade_ids: DataFrame) -> DataFrame:
    """Return both feeds' current rows for distinct, checkpointed ``trade_ids``. Only their versions are sorted."""
    versions = checkpoint_to_storage(
        get_trade_versions(
            [table.versions() for table in warehouse.staged.values()], trade_ids
        )
    )
    with_max_version = with_group_totals(
        versions, ["source", "trade_id"], {"newest": F.max(staging.VERSION)}
    )
    return with_max_version.filter(col(staging.VERSION) == col("newest"))


def back_out_load(
    warehouse: Warehouse,
    source: str,
    loaded_at: datetime,
    as_of: datetime,
    history: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Roll back one feed's load, publish the corrected reports, and return the effect on each trade in the load.

    ``history`` is the feed's raw rows and defaults to its whole landing table. It supplies the rows for the audit table
    and any superseded versions that compaction has since dropped from the staged table. If it does not contain the
    load, nothing changes. The feed's staged table is rewritten, and the load is excluded from all future staging.
    """
    tag = f"back-out-{source}-{make_run_tag(loaded_at)}"
    table = warehouse.staged[source]
    audit = warehouse.withdrawn_trades
    effects = warehouse.back_out_effects
    if history is None:
        history = warehouse.landing[source].scan(warehouse.landing[source].writes())
    load = history.filter(col("ingested_at") == timestamp_lit(loaded_at))
    if effects.has(tag) or (not audit.has(tag) and load.isEmpty()):
        return effects.written_by(tag)

    audit.append(
        load.withColumns({"source": lit(source), "withdrawn_at": timestamp_lit(as_of)}),
        tag,
    )
    trade_ids = checkpoint_to_storage(
        staging.filter_valid_trades(audit.written_by(tag)).select("trade_id").distinct()
    )
    if not table.has(tag):
        prior_rows = intake.exclude_withdrawn_loads(
            warehouse,
            source,
            history.filter(col("ingested_at") < timestamp_lit(loaded_at)),
        )
        prior_rows = staging.with_version(
            staging.standardise(staging.filter_valid_trades(prior_rows), source)
        )
        table.replace_versions(
            _get_versions_excluding_load(table, loaded_at, trade_ids, prior_rows), tag
        )
    publishing.publish_comparison(warehouse, as_of, rules, tag)
    effects.append(
        _compute_rollback_effects(warehouse, source, loaded_at, trade_ids, tag), tag
    )
    return effects.written_by(tag)


def _get_versions_excluding_load(
    table: StagedTable, loaded_at: datetime, trade_ids: DataFrame, prior_rows: DataFrame
) -> DataFrame:
    """Return the stored versions from all other loads, restoring ``prior_rows`` for trades left with no version."""
    versions = table.versions()
    is_other_load = ~col("ingested_at").eqNullSafe(timestamp_lit(loaded_at))
    retained_ids = (
        get_trade_versions([versions], trade_ids)
        .filter(is_other_load)
        .select("trade_id")
        .distinct()
    )
    restored = broadcast_join_if_small(
        prior_rows,
        trade_ids.join(retained_ids, "trade_id", "left_anti"),
        ["trade_id"],
        "left_semi",
    )
    return union_all(
        df for df in (versions.bucketed, versions.loose, restored) if df is not None
    ).filter(is_other_load)


def _compute_rollback_effects(
    warehouse: Warehouse,
    source: str,
    loaded_at: datetime,
    trade_ids: DataFrame,
    tag: str,
) -> DataFrame:
    versions = get_trade_versions(
        [warehouse.staged[source].versions()], trade_ids
    ).groupBy("trade_id", staging.VERSION)
    load_stats = struct(
        F.max("ingested_at").alias("staged_at"), count("*").alias("staged_rows")
    )
    current = (
        versions.agg(load_stats.alias("load"))
        .groupBy("trade_id")
        .agg(max_by("load", staging.VERSION).alias("load"))
    )
    trades = trade_ids.join(current.select("trade_id", "load.*"), "trade_id", "left")
    for name, before_tag in (("breaks_before", tag), ("breaks_after", "")):
        break_counts = (
            warehouse.break_report.read(before_tag)
            .groupBy("trade_id")
            .agg(count("*").alias(name))
        )
        trades = trades.join(break_counts, "trade_id", "left")
    staged_at = col("staged_at")
    effect = when(staged_at.isNull(), "REMOVED").when(
        staged_at < timestamp_lit(loaded_at), "RESTORED"
    )
    return trades.withColumn("effect", effect.otherwise("UNCHANGED")).fillna(0)
