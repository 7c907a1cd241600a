"""Compare the staged tables, either in full or incrementally for the trades changed by one write."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tieout.feeds import Feeds
from tieout.functions.counting import PAIR_COUNT_COLUMN
from tieout.labels import SOURCES
from tieout.operators.matching import Comparison
from tieout.plans.broadcasts import fits_broadcast, estimate_lookup_bytes
from tieout.plans.frames import union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import HotKeys, find_hot_join_keys, salted_lookup_join
from tieout.rules import DEFAULT_RULES, Rules
from tieout.settings import get_broadcast_bytes, get_shuffle_partitions
from tieout.sources.staged import StoredVersions
from tieout.sources.tables import VersionedTable, Write
from tieout.sources.warehouse import Warehouse

# Maximum number of ids to push down as a scan filter, which prunes buckets and row groups.
_MAX_PUSHDOWN_IDS = 1_000


def compare_staged(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> Comparison:
    """Compare the staged tables with a bucketed join. Only loads since the last full write are shuffled."""
    return Comparison.of_versions(*warehouse.routed_versions(), rules)


def get_trade_versions(
    stored_versions: Iterable[StoredVersions], trade_ids: DataFrame
) -> DataFrame:
    """Return all stored versions of the given trades without shuffling the bucketed rows.

    ``trade_ids`` must be distinct and checkpointed.
    """
    feeds = list(stored_versions)
    bucketed_dfs = [feed.bucketed for feed in feeds if feed.bucketed is not None]
    unbucketed_df = union_all(feed.loose for feed in feeds)
    if len(id_rows := trade_ids.take(_MAX_PUSHDOWN_IDS + 1)) <= _MAX_PUSHDOWN_IDS:
        return union_all([*bucketed_dfs, unbucketed_df]).filter(
            col("trade_id").isin([row.trade_id for row in id_rows])
        )
    spark = trade_ids.sparkSession
    lookup_bytes = estimate_lookup_bytes(trade_ids)
    if fits_broadcast(trade_ids, lookup_bytes):
        return union_all([*bucketed_dfs, unbucketed_df]).join(
            broadcast(trade_ids), "trade_id", "left_semi"
        )
    filtered_dfs = (df.join(trade_ids, "trade_id", "left_semi") for df in bucketed_dfs)
    if lookup_bytes / get_shuffle_partitions(spark) <= get_broadcast_bytes(spark):
        # A shuffle hash join avoids sorting the rows, and AQE splits skewed partitions, so no hot key scan is needed.
        # Use an inner join because a semi join would be repeated for each feed.
        return union_all(
            [
                *filtered_dfs,
                unbucketed_df.join(trade_ids.hint("shuffle_hash"), "trade_id"),
            ]
        )
    return union_all(
        [
            *filtered_dfs,
            salted_lookup_join(unbucketed_df, trade_ids, ["trade_id"], "left_semi"),
        ]
    )


def _last_writes(warehouse: Warehouse, before: str = "") -> list[Write]:
    return [
        write
        for table in warehouse.staged.values()
        for write in table.live_writes(before)[-1:]
    ]


def _snapshot_prefix(last_writes: list[Write]) -> str:
    return "staged-" + "".join(f"{write.number}-" for write in last_writes)


def snapshot_tag(warehouse: Warehouse) -> str:
    """Generate a unique tag for a full rebuild of a derived table, encoding each staged table's latest write number."""
    return _snapshot_prefix(_last_writes(warehouse)) + uuid.uuid4().hex


@dataclass(frozen=True)
class StagedChange:
    """The change made to the staged tables by the write tagged ``tag``, scoped to the trades in that write.

    Looking up their previous versions takes at most one scan of the staged tables. All other work scales with the size
    of the write.
    """

    warehouse: Warehouse
    tag: str
    rules: Rules = DEFAULT_RULES

    def known_trades(self) -> DataFrame:
        """Return the distinct trade ids in this write that were already staged in either feed."""
        return self._earlier.select("trade_id").distinct()

    @cached_property
    def before(self) -> Comparison:
        """The comparison of the affected trades before the write."""
        return self._compare(Feeds.split(self._earlier))

    @cached_property
    def after(self) -> Comparison:
        """The comparison of the affected trades after the write."""
        return self._compare(self._all_versions)

    def net_tally(self) -> DataFrame:
        """Return this write's delta to the overall tally: the new pair counts plus the negated previous counts."""
        return self.after.tally().unionByName(
            self.before.tally().withColumn(PAIR_COUNT_COLUMN, -col(PAIR_COUNT_COLUMN))
        )

    def is_next_for(self, derived_table: VersionedTable) -> bool:
        """Return whether ``derived_table`` is known to reflect all earlier writes, allowing an incremental update."""
        applied_tags = [
            tag
            for tag in takewhile(lambda tag: tag != self.tag, derived_table.tags())
            if tag
        ]
        previous_writes = _last_writes(self.warehouse, before=self.tag)
        if not applied_tags or len(previous_writes) < len(SOURCES):
            return False
        return applied_tags[-1].startswith(_snapshot_prefix(previous_writes)) or all(
            write.tag == applied_tags[-1] for write in previous_writes
        )

    def _compare(self, versions: Feeds) -> Comparison:
        return Comparison.of_versions(*map(self._flooding.route, versions), self.rules)

    @cached_property
    def _arrived(self) -> Feeds:
        return Feeds.build(
            lambda source: self.warehouse.staged[source].versions_written_by(self.tag)
        )

    @cached_property
    def _earlier(self) -> DataFrame:
        trade_ids = checkpoint_to_storage(
            union_all(self._arrived).select("trade_id").distinct()
        )
        stored_versions = (
            table.versions(before=self.tag) for table in self.warehouse.staged.values()
        )
        return checkpoint_to_storage(get_trade_versions(stored_versions, trade_ids))

    @cached_property
    def _all_versions(self) -> Feeds:
        existing = Feeds.split(self._earlier)
        incoming = self._arrived
        return Feeds(
            existing.broker.unionByName(incoming.broker),
            existing.exchange.unionByName(incoming.exchange),
        )

    @cached_property
    def _flooding(self) -> HotKeys:
        return find_hot_join_keys(*self._all_versions, "trade_id")
