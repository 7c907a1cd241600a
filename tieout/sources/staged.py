"""The staged table of one feed, which holds its full history and is by far the largest table.

A full write is bucketed by trade id. Incremental loads are stored unbucketed, and only they are shuffled on read, so
neither deduplicating versions nor joining the two feeds reshuffles the history. The few hot keys of a feed are stored
outside the buckets, where their rows or their join output would skew a single bucket.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tieout.functions.clock import timestamp_lit
from tieout.operators.staging import with_version, current_rows
from tieout.plans.frames import union_all
from tieout.plans.skew import (
    HotKeys,
    HotKeySplit,
    find_frequent_values,
    find_hot_values,
)
from tieout.schemas import STAGED_VERSIONS
from tieout.settings import get_staged_buckets
from tieout.sources.external import conform_to_schema
from tieout.sources.folders import glob, qualify_path, writer_with_success_marker
from tieout.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

# Partition column of a full write. It holds the bucket count, or 0 for the hot keys.
_BUCKETS = "buckets"


class StoredVersions(NamedTuple):
    """All stored versions of a feed's trades: those in the ``bucket_count`` buckets, if any, and unbucketed ones."""

    bucketed: DataFrame | None
    bucket_count: int
    loose: DataFrame

    def routed(self, hot_keys: HotKeys) -> HotKeySplit:
        """Split all versions by ``hot_keys``, partitioning the non-hot rows to match the buckets."""
        unbucketed = hot_keys.route(self.loose)
        if self.bucketed is None:
            return unbucketed
        bucketed = hot_keys.route(self.bucketed)
        non_hot_df = bucketed.ordinary.unionByName(
            unbucketed.ordinary.repartition(self.bucket_count, "trade_id")
        )
        return HotKeySplit(
            non_hot_df, bucketed.hot.unionByName(unbucketed.hot) if hot_keys else None
        )


class StagedTable(VersionedTable):
    """Cleaned trades, upserted by trade id. The latest load takes precedence, regardless of write order."""

    @property
    def _stored_schema(self) -> StructType:
        return STAGED_VERSIONS

    def replace(self, loads_df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with the result of upserting ``loads_df`` into an empty table."""
        self.replace_versions(with_version(loads_df), tag)

    def replace_as_one_batch(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``. Its rows share one version, which any later load supersedes."""
        self.replace_versions(with_version(df, timestamp_lit(datetime.min)), tag)

    def replace_versions(self, versions_df: DataFrame, tag: str = "") -> None:
        """Overwrite all stored versions with ``versions_df``, which may be derived from the table itself."""
        self._save_in_buckets(
            versions_df, find_frequent_values(versions_df, "trade_id"), tag
        )

    def upsert(self, loads_df: DataFrame, tag: str = "") -> None:
        """Upsert complete or partial loads, writing only the incoming rows."""
        self._save(
            conform_to_schema(with_version(loads_df), STAGED_VERSIONS),
            self._next_write(False, tag),
        )
        if self._is_due_for_compaction():
            self.compact()

    def compact(self) -> None:
        """Merge the incremental loads into the buckets and drop superseded versions."""
        if not all(write.full for write in self.live_writes()):
            stored = self.versions()
            hot_keys = find_frequent_values(stored.loose, "trade_id")
            self._save_in_buckets(current_rows(stored.routed(hot_keys)), hot_keys)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        stored = self.versions()
        return current_rows(
            stored.routed(find_hot_values(stored.loose, "trade_id"))
        ).select(*self.schema.names)

    def versions(self, before: str = "") -> StoredVersions:
        """Return the stored versions, optionally as they were prior to the write tagged ``before``."""
        bucketed_df = None
        bucket_count = 0
        unbucketed_folders = []
        for write in self.live_writes(before):
            for folder in (
                glob(self.spark, f"{write.folder}/{_BUCKETS}=*")
                if write.full
                else [write.folder]
            ):
                if write.full and (count := int(folder.rpartition("=")[2])):
                    bucketed_df = self._scan_buckets(folder, count)
                    bucket_count = count
                else:
                    unbucketed_folders.append(folder)
        return StoredVersions(bucketed_df, bucket_count, self._scan(unbucketed_folders))

    def versions_written_by(self, tag: str) -> DataFrame:
        """Return the versions written with ``tag``, or an empty DataFrame if there is no such write."""
        return self.scan(self._tagged(tag))

    def _save_in_buckets(
        self, versions_df: DataFrame, hot_keys: HotKeys, tag: str = ""
    ) -> None:
        if self.has(tag):
            return
        count = get_staged_buckets(self.spark)
        non_hot_df, hot_df = hot_keys.route(
            conform_to_schema(versions_df, STAGED_VERSIONS)
        )
        dfs = [
            non_hot_df.repartition(count, "trade_id").withColumn(_BUCKETS, lit(count))
        ]
        if hot_df is not None:
            dfs.append(hot_df.withColumn(_BUCKETS, lit(0)))
        writer = (
            writer_with_success_marker(union_all(dfs))
            .partitionBy(_BUCKETS)
            .bucketBy(count, "trade_id")
            .sortBy("trade_id")
        )
        # Qualify the path, because the catalog would resolve a relative one against its own directory.
        folder = qualify_path(self.spark, self._next_write(True, tag).folder)
        with _temp_table_name(self.spark) as table_name:
            writer.saveAsTable(table_name, self.file_format, path=folder)
        logger.info("wrote %s in %d buckets", folder, count)

    def _scan_buckets(self, folder: str, bucket_count: int) -> DataFrame:
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({STAGED_VERSIONS.toDDL()}) USING {self.file_format} "
                f"CLUSTERED BY (trade_id) INTO {bucket_count} BUCKETS LOCATION {{folder}}",
                folder=folder,
            )
            return self.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit without deleting its files.

    The table is needed because Spark keeps bucketing metadata only in its catalog.
    """
    table_name = f"tieout_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
