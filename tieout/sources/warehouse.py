"""The warehouse tables maintained by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout import schemas
from tieout.feeds import Feeds
from tieout.labels import SOURCES
from tieout.operators.staging import current_rows
from tieout.plans.parallel import parallel_map
from tieout.plans.skew import HotKeySplit, find_hot_join_keys
from tieout.sources.folders import make_temp_folder
from tieout.sources.staged import StagedTable
from tieout.sources.tables import KeyedTable, VersionedTable, Table, Write


class OutOfOrderError(RuntimeError):
    """A job was called before its inputs were published, or after a later run superseded it."""


class Warehouse:
    """All tables of one reconciliation, under a single root folder. Constructing it performs no I/O."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._routed: tuple[list[list[Write]], list[HotKeySplit]] | None = None

        self.deliveries = self._table("deliveries", schemas.VALIDATED_LINES)
        self.landing = {
            source: self._table(f"landed_{source}", schemas.LANDED_TRADES)
            for source in SOURCES
        }
        self.rejected_lines = self._table("rejected_lines", schemas.REJECTED_LINES)
        self.rejected_batches = self._table("rejected_batches", schemas.REJECTED_TRADES)
        self.freshness = self._table("source_freshness", schemas.FRESHNESS)
        self.staged = {
            source: StagedTable(
                spark, f"{self.folder}/staged_{source}", schemas.STAGED_TRADES
            )
            for source in SOURCES
        }

        self.outcomes = self._table("condensed_outcomes", schemas.CONDENSED_OUTCOMES)
        self.break_report = self._keyed(
            "break_report", schemas.BREAK_REPORT, "trade_id", unique=False
        )
        self.report_changes = self._table("report_changes", schemas.REPORT_CHANGES)
        self.summary = self._table("match_summary", schemas.SUMMARY)
        self.summary_history = self._table("summary_history", schemas.SUMMARY_HISTORY)
        self.daily_sketches = self._table("daily_sketches", schemas.DAILY_SKETCHES)

        self.resolution_log = self._keyed(
            "resolution_log", schemas.RESOLUTION_LOG, "break_id"
        )
        self.action_audit = self._table("action_audit", schemas.VALIDATED_ACTIONS)
        self.sla_report = self._table("sla_report", schemas.SLA_REPORT)
        self.paged_queue = self._table("paged_queue", schemas.PAGED_QUEUE)

        self.check_results = self._table("check_results", schemas.CHECK_RESULTS)
        self.failed_rows = self._table("failed_rows", schemas.FAILED_ROWS)
        self.alerts = self._table("alerts", schemas.ALERT_PAYLOAD, "json")
        self.runs = self._table("runs", schemas.RUN_RECORD)

        self.quarantine = self._table("quarantine", schemas.QUARANTINED_TRADES)
        self.releases = self._table("releases", schemas.RELEASE_RECORD)
        self.withdrawn_trades = self._table(
            "withdrawn_trades", schemas.WITHDRAWN_TRADES
        )
        self.back_out_effects = self._table(
            "back_out_effects", schemas.ROLLBACK_EFFECTS
        )

        self.half_hour_rates = self._table("half_hour_rates", schemas.HALF_HOUR_RATES)
        self.control_totals = self._keyed(
            "control_totals", schemas.CONTROL_TOTALS, "symbol", "hour_start"
        )
        self.feed_gaps = self._table("feed_gaps", schemas.FEED_GAPS)
        self.counterpart_waits = self._table(
            "counterpart_waits", schemas.COUNTERPART_WAITS
        )
        self.counterpart_notices = self._keyed(
            "counterpart_notices", schemas.COUNTERPART_WAITS, "trade_id"
        )
        self.sla_deadlines = self._table("sla_deadlines", schemas.SLA_DEADLINES)
        self.sla_notices = self._keyed("sla_notices", schemas.SLA_DEADLINES, "break_id")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse on shared storage that lasts as long as the application."""
        return cls(spark, make_temp_folder(spark, "warehouse"))

    def tables(self) -> dict[str, VersionedTable]:
        """Return all tables keyed by folder name, including those not yet written."""
        members = [*self.landing.values(), *self.staged.values(), *vars(self).values()]
        return {
            table.path.rpartition("/")[2]: table
            for table in members
            if isinstance(table, VersionedTable)
        }

    def landed_feeds(self) -> Feeds:
        """Read both landing tables."""
        return Feeds.build(lambda source: self.landing[source].read())

    def staged_feeds(self) -> Feeds:
        """Read both staged tables."""
        return self.counted_feeds().map(
            lambda df: df.select(*schemas.STAGED_TRADES.names)
        )

    def counted_feeds(self) -> Feeds:
        """Read both staged tables, including each trade's ``rows_sent`` count on its rows."""
        return Feeds(*map(current_rows, self.routed_versions()))

    def routed_versions(self) -> list[HotKeySplit]:
        """Return the versions of both staged tables, split by the same hot keys and cached until either table changes.

        Each feed stores its frequent ids outside its buckets, so the unbucketed rows suffice to find the hot join keys.
        """
        cache_key = [table.live_writes() for table in self.staged.values()]
        if self._routed is None or self._routed[0] != cache_key:
            broker, exchange = parallel_map(
                self.spark, self.staged.values(), StagedTable.versions
            )
            hot_keys = find_hot_join_keys(broker.loose, exchange.loose, "trade_id")
            self._routed = cache_key, [
                broker.routed(hot_keys),
                exchange.routed(hot_keys),
            ]
        return self._routed[1]

    def require_report(self) -> None:
        """Raise if the break report was never published, because an empty read would be mistaken for no breaks."""
        if not self.break_report.exists():
            raise OutOfOrderError(
                f"no break report has been published in {self.folder}"
            )

    def published_breaks(self) -> DataFrame:
        """Read the break report, raising if it has not been published."""
        self.require_report()
        return self.break_report.read()

    def stream_state(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Offsets and state are stored with the tables that they describe."""
        return f"{self.folder}/streams/{stream_name}"

    def _table(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, file_format)

    def _keyed(
        self, name: str, schema: StructType, *key: str, unique: bool = True
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key=key, unique=unique
        )
