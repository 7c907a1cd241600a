"""Readers for the reconciliation's input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tieout import schemas
from tieout.feeds import Feeds
from tieout.sources.external import (
    INBOX_TEXT,
    parse_inbox_lines,
    read_source,
    stream_source,
)


@dataclass(frozen=True)
class Dataset:
    """A directory with one file or subdirectory per input table, named ``<table>.<format>``.

    If ``inbox`` is set, the day's inbound lines are read from its text files instead of the ``inbound_lines`` table.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    inbox: str | None = None
    streaming: bool = False

    def as_streams(self) -> Dataset:
        """Return a copy that reads each table as a streaming file source. The tables must be directories."""
        return replace(self, streaming=True)

    def _open(
        self, location: str, schema: StructType, file_format: str, **options: str
    ) -> DataFrame:
        return (stream_source if self.streaming else read_source)(
            self.spark, location, schema, file_format, **options
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self._open(
            f"{self.folder}/{table}.{self.file_format}", schema, self.file_format
        )

    def raw_feeds(self) -> Feeds:
        """Read the full load history of each feed."""
        return Feeds.build(
            lambda source: self._read(f"raw_{source}_trades", schemas.RAW_TRADES)
        )

    def offered_trades(self) -> Feeds:
        """Read the raw feeds as unvalidated rows, allowing nulls in every column."""
        nullable_schema = StructType(
            [StructField(field.name, field.dataType) for field in schemas.RAW_TRADES]
        )
        return Feeds.build(
            lambda source: self._read(f"raw_{source}_trades", nullable_schema)
        )

    def inbound_lines(self) -> DataFrame:
        """Read the lines of inbound files that have not been ingested yet."""
        if self.inbox is not None:
            return parse_inbox_lines(
                self._open(self.inbox, INBOX_TEXT, "text", recursiveFileLookup="true")
            )
        return self._read("inbound_lines", schemas.INBOUND_LINES)

    def resolution_log(self) -> DataFrame:
        """Read the desk's resolution log, which has one row per logged break."""
        return self._read("break_resolutions", schemas.RESOLUTION_LOG)

    def actions(self) -> DataFrame:
        """Read the desk actions not yet applied to the resolution log."""
        return self._read("break_actions", schemas.ACTIONS)

    def listed_symbols(self) -> DataFrame:
        """Read the accepted ticker symbols."""
        return self._read("listed_symbols", schemas.LISTED_SYMBOLS)

    def scheduled_runs(self) -> DataFrame:
        """Read the scheduled time of each end-of-day run."""
        return self._read("scheduled_runs", schemas.SCHEDULED_RUNS)
