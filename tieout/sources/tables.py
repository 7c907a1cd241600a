"""Atomic, idempotent writes on plain Parquet.

Spark cannot overwrite files that it is reading, and an overwrite that fails midway leaves neither the old table nor
the new one. Each write therefore goes to a new numbered folder, and is committed once Spark writes ``_SUCCESS`` there.
A write may have a tag, and is skipped if that tag is already committed, which makes the jobs idempotent.
Nothing is ever deleted. A table supports one writer at a time and any number of readers.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tieout.plans.frames import create_literal_df, union_all
from tieout.plans.skew import HotKeys, find_hot_groups, salted_lookup_join, no_hot_keys
from tieout.schemas import BOOLEAN, LONG
from tieout.sources.external import conform_to_schema
from tieout.sources.folders import glob, get_size_in_bytes, writer_with_success_marker

logger = logging.getLogger(__name__)

# A table is compacted every COMPACTION_INTERVAL upserts, but only once their size reaches COMPACTION_SHARE of the last
# full write. This keeps the cost of compaction proportional to the upserted volume, regardless of table size.
COMPACTION_INTERVAL = 32
COMPACTION_SHARE = 0.2

RUN_PREFIX = "run-"


def make_run_tag(as_of: datetime) -> str:
    """Return the write tag for the run at ``as_of``. Run tags sort chronologically."""
    return f"{RUN_PREFIX}{as_of:%Y%m%dT%H%M%S%f}"


class Write(NamedTuple):
    """One numbered folder of a table. A ``full`` write supersedes all earlier writes."""

    number: int
    full: bool
    tag: str
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """Base class for tables stored as a sequence of numbered, optionally tagged folders."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.writes())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self._tagged(tag))

    def tags(self) -> list[str]:
        """Return the tags of the committed writes, oldest first."""
        return [write.tag for write in self.writes()]

    def scan(self, writes: list[Write]) -> DataFrame:
        """Read the rows of the given writes as stored, without merging them."""
        return self._scan([write.folder for write in writes])

    def expired_folders(self) -> list[str]:
        """Return the folders that precede the latest full write, for a retention policy to remove."""
        live = self.live_writes()
        return [
            write.folder
            for write in self.writes(completed=False)
            if live and write.number < live[0].number
        ]

    @property
    def _stored_schema(self) -> StructType:
        return self.schema

    def writes(self, completed: bool = True) -> list[Write]:
        """List the committed writes, oldest first. Include uncommitted ones if ``completed`` is false."""
        marker = "/_SUCCESS" if completed else ""
        writes = []
        for match in glob(self.spark, f"{self.path}/[0-9]*-*-*{marker}"):
            name = match.removesuffix(marker).rpartition("/")[2]
            number, kind, tag = name.split("-", 2)
            writes.append(
                Write(int(number), kind == "full", unquote(tag), f"{self.path}/{name}")
            )
        return sorted(writes)

    def _tagged(self, tag: str) -> list[Write]:
        return [write for write in self.writes() if write.tag == tag] if tag else []

    def live_writes(self, before: str = "") -> list[Write]:
        """Return the latest full write and those after it, ignoring the write tagged ``before`` and all later ones."""
        live: list[Write] = []
        for write in self.writes():
            if before and write.tag == before:
                break
            live = [write] if write.full else [*live, write]
        return live

    def _is_due_for_compaction(self) -> bool:
        live = self.live_writes()
        if sum(not write.full for write in live) % COMPACTION_INTERVAL:
            return False
        sizes = [get_size_in_bytes(self.spark, write.folder) for write in live]
        base_size = sizes[0] if live[0].full else 0
        return sum(sizes) - base_size >= COMPACTION_SHARE * base_size

    def _next_write(self, full: bool, tag: str) -> Write:
        number = (
            max((write.number for write in self.writes(completed=False)), default=0) + 1
        )
        return Write(
            number,
            full,
            tag,
            f"{self.path}/{number:08d}-{'full' if full else 'part'}-{quote(tag, safe='')}",
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self._stored_schema)
        return self.spark.read.load(
            folders, self.file_format, self._stored_schema, recursiveFileLookup=True
        )

    def _save(self, rows: DataFrame, write: Write) -> None:
        if self.has(write.tag):
            logger.info("%s already has %s", self.path, write.tag)
        else:
            writer_with_success_marker(rows).save(write.folder, self.file_format)
            logger.info("wrote %s", write.folder)


class Table(VersionedTable):
    """A table that supports full overwrites and appends."""

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._save(conform_to_schema(rows, self.schema), self._next_write(True, tag))

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows`` atomically."""
        self._save(conform_to_schema(rows, self.schema), self._next_write(False, tag))

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        return self.scan(self.live_writes())

    def written_by(self, tag: str) -> DataFrame:
        """Return the rows written with ``tag``, or an empty DataFrame if there is no such write."""
        return self.scan(self._tagged(tag))


@dataclass(frozen=True, kw_only=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table in which an upsert replaces all rows of each incoming ``key``.

    An upsert writes only the incoming rows, and reads keep the rows from the latest write of each key. Keys are never
    null. ``unique`` means that no write contains duplicate keys, so there can be no hot keys either.
    """

    key: tuple[str, ...]
    unique: bool = True

    @property
    def _stored_schema(self) -> StructType:
        # Only upsert files have these columns: the write number, and whether the row is a tombstone for its key.
        return StructType(
            [
                *self.schema,
                StructField("_upsert", LONG),
                StructField("_withdrawn", BOOLEAN),
            ]
        )

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._save(conform_to_schema(rows, self.schema), self._next_write(True, tag))

    def upsert(
        self, rows: DataFrame, tag: str = "", withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, and delete the previously stored rows of the keys in ``withdrawn``."""
        changes_df = conform_to_schema(rows, self.schema)
        if withdrawn is not None:
            changes_df = union_all(
                [changes_df, withdrawn.select(*self.key, lit(True).alias("_withdrawn"))]
            )
        write = self._next_write(False, tag)
        self._save(
            changes_df.withColumn("_upsert", lit(write.number).cast(LONG)), write
        )
        if self._is_due_for_compaction():
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a full write, so that reads are a plain scan again."""
        if not all(write.full for write in self.live_writes()):
            self.replace(self.read())

    def read(self, before: str = "") -> DataFrame:
        """Return the current rows, or the rows as they were prior to the write tagged ``before``.

        Small upserts are merged without shuffling the rest of the table.
        """
        writes = self.live_writes(before)
        df = self._scan([write.folder for write in writes if write.full])
        if upsert_folders := [write.folder for write in writes if not write.full]:
            delta_df = self._scan(upsert_folders)
            hot_keys = self._hot_keys(df.unionByName(delta_df))
            unchanged_df = salted_lookup_join(
                df,
                delta_df.select(*self.key).distinct(),
                self.key,
                "left_anti",
                hot_keys,
            )
            df = unchanged_df.unionByName(self._latest(delta_df, hot_keys))
        return df.select(*self.schema.names)

    def read_matching(self, lookup_df: DataFrame, before: str = "") -> DataFrame:
        """Return the current rows that match the distinct rows of ``lookup_df``, on columns that no upsert changes.

        ``before`` reads the table as it was prior to the write with that tag, so a retried step sees the same snapshot.
        """
        writes = self.live_writes(before)
        stored_df = self.scan(writes)
        matched_df = salted_lookup_join(
            stored_df, lookup_df, lookup_df.columns, "left_semi"
        )
        if not all(write.full for write in writes):
            matched_df = self._latest(matched_df, self._hot_keys(stored_df))
        return matched_df.select(*self.schema.names)

    def written_by(self, tag: str) -> DataFrame:
        """Return the rows written with ``tag``, even if since superseded. Empty if there is no such write."""
        df = self.scan(self._tagged(tag))
        return df.filter("_withdrawn IS NULL").select(*self.schema.names)

    def _hot_keys(self, stored_df: DataFrame) -> HotKeys:
        return no_hot_keys() if self.unique else find_hot_groups(stored_df, self.key)

    def _latest(self, rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        with_latest_df = hot_keys.route(rows).with_totals(
            self.key, {"_latest": F.max("_upsert")}
        )
        return with_latest_df.filter("_upsert <=> _latest AND _withdrawn IS NULL").drop(
            "_latest"
        )
