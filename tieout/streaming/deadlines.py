"""Deadline monitoring: notices for overdue counterparts and for breaks that breach their SLA.

Rows that are not yet due are kept in a pending table, which every batch re-evaluates. Deadlines also expire when no
batch arrives, so ``release_due`` can be called directly while the stream is stopped, for example at market close.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tieout import labels
from tieout.feeds import Feeds
from tieout.functions import sla
from tieout.functions.clock import timestamp_lit
from tieout.operators.loads import first_arrivals
from tieout.plans.lineage import checkpoint_to_storage
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.tables import KeyedTable, Table
from tieout.sources.warehouse import Warehouse
from tieout.streaming.batches import start_stream, use_rocksdb_state_store

COUNTERPART_TIMEOUT = timedelta(hours=4)


@dataclass(frozen=True)
class DeadlineMonitor:
    """Tracks one row per key, and moves it from ``waiting`` to ``notices`` once its ``deadline`` has passed."""

    waiting: Table
    notices: KeyedTable

    def release_due(
        self, now: datetime, updates_df: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Write a notice for each row that is overdue at ``now``.

        Rows in ``updates_df`` replace pending rows by key. A null deadline removes the row without a notice.
        """
        pending_df = self.waiting.read()
        if updates_df is not None:
            pending_df = pending_df.join(
                updates_df, list(self.notices.key), "left_anti"
            ).unionByName(updates_df)
        is_due = col("deadline") < timestamp_lit(now)
        # Write notices first: after a failure between the two writes, the old pending rows reproduce the same result.
        self.notices.upsert(pending_df.filter(is_due), tag)
        self.waiting.replace(pending_df.filter(~is_due), tag)


def counterpart_watch(warehouse: Warehouse) -> DeadlineMonitor:
    """Return the deadline monitor for trades awaiting their counterpart."""
    return DeadlineMonitor(warehouse.counterpart_waits, warehouse.counterpart_notices)


def sla_watch(warehouse: Warehouse) -> DeadlineMonitor:
    """Return the deadline monitor for logged breaks with a pending SLA deadline."""
    return DeadlineMonitor(warehouse.sla_deadlines, warehouse.sla_notices)


def monitor_counterparts(
    raw_feeds: Feeds,
    warehouse: Warehouse,
    timeout: timedelta = COUNTERPART_TIMEOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one notice per trade whose counterpart did not arrive within ``timeout``. A late arrival updates it.

    The feeds must stream in ``ingested_at`` order, because the latest timestamp seen is used as the current time.
    """
    broker_ts = col("broker_seen")
    exchange_ts = col("exchange_seen")
    first_ts = least(broker_ts, exchange_ts)
    counterpart_ts = when(
        broker_ts.isNotNull() & exchange_ts.isNotNull(),
        greatest(broker_ts, exchange_ts),
    )
    deadline = first_ts + lit(timeout)
    deadlines_df = first_arrivals(raw_feeds).select(
        "trade_id",
        when(broker_ts == first_ts, labels.BROKER)
        .otherwise(labels.EXCHANGE)
        .alias("first_source"),
        first_ts.alias("first_seen"),
        counterpart_ts.alias("counterpart_seen"),
        when(counterpart_ts <= deadline, None).otherwise(deadline).alias("deadline"),
        "last_seen",
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = checkpoint_to_storage(batch_df)
        now = updates_df.agg(F.max("last_seen")).first()[0]
        if now is not None:
            counterpart_watch(warehouse).release_due(
                now, updates_df.drop("last_seen"), tag
            )

    with use_rocksdb_state_store(warehouse.spark):
        return start_stream(
            deadlines_df, warehouse, "counterparts", process_batch, every, "update"
        )


def monitor_sla(
    log_df: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one notice per entry of a streaming resolution log that breaches its SLA.

    Entries may arrive in any order. An entry updated by the desk may arrive again, in the same batch or a later one.
    """
    deadlines_df = log_df.select(
        *("break_id", "trade_id", "priority"),
        when(~sla.resolved_in_time(rules), sla.deadline(rules)).alias("deadline"),
        (~sla.is_resolved()).alias("still_open"),
    )

    # A resolution is final and an escalation only moves the deadline earlier, so the min struct is the latest version.
    latest = F.min(struct("still_open", "deadline", "priority", "trade_id")).alias(
        "latest"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = (
            batch_df.groupBy("break_id").agg(latest).select("break_id", "latest.*")
        )
        sla_watch(warehouse).release_due(
            clock(), checkpoint_to_storage(updates_df), tag
        )

    return start_stream(deadlines_df, warehouse, "sla", process_batch, every)
