"""Incremental updates of the staged tables and their derived tables from both streaming feeds.

A stream-stream join would have to drop late counterparts and could not retract a break. Instead, each micro-batch
is upserted into the staged tables, and only the affected trades are compared again.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import Feeds
from tieout.functions.clock import period_start
from tieout.functions.grading import needs_action
from tieout.jobs.comparing import StagedChange, compare_staged
from tieout.operators import reports, staging
from tieout.plans.parallel import parallel_map
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.warehouse import Warehouse
from tieout.streaming.batches import start_stream

HALF_HOUR = timedelta(minutes=30)

_COUNT_COLUMNS = ("total_trades", "matched_count", "high_count")


def start_staging_stream(
    raw_feeds: Feeds,
    warehouse: Warehouse,
    callbacks: Sequence[Callable[[StagedChange], None]] = (),
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the raw feed streams into both staged tables, and pass each batch's change to every callback.

    Rows may arrive out of order: the staged tables keep the latest load of a trade, not the last to arrive.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        cleaned = dict(staging.clean(Feeds.split(batch_df)).items())
        parallel_map(
            warehouse.spark,
            cleaned,
            lambda source: warehouse.staged[source].upsert(cleaned[source], tag),
        )
        change = StagedChange(warehouse, tag, rules)
        for callback in callbacks:
            callback(change)

    return start_stream(
        raw_feeds.stacked(), warehouse, "follow_feeds", process_batch, every
    )


def _count_by_half_hour(tally_df: DataFrame) -> DataFrame:
    window_start = period_start(col("traded_at"), HALF_HOUR).alias("window_start")
    return reports.outcome_counts(tally_df, window_start).select(
        "window_start", *_COUNT_COLUMNS
    )


def refresh_half_hour_rates(change: StagedChange) -> None:
    """Update the match rate of each half-hour trading window by applying the changed trades' count deltas.

    The first batch triggers a full recompute, as does any batch that follows another job's write to the staged tables.
    """
    table = change.warehouse.half_hour_rates
    if table.has(change.tag):
        return
    if change.is_next_for(table):
        delta_df = _count_by_half_hour(change.net_tally())
        combined_df = table.read().select(*delta_df.columns).unionByName(delta_df)
        counts_df = combined_df.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    else:
        counts_df = _count_by_half_hour(
            compare_staged(change.warehouse, change.rules).tally()
        )
    rates_df = reports.with_match_rate(counts_df.filter(col("total_trades") > 0))
    table.replace(
        rates_df.withColumn(
            "action_required", needs_action(col("high_count"), change.rules)
        ),
        change.tag,
    )
