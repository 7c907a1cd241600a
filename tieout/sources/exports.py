"""CSV exports of the break report, supporting multiple exports per directory per day.

Existing exports are never overwritten, because a consumer may be reading them. Repeated exports are written alongside
earlier ones as ``<name>.2``, ``<name>.3`` and so on. The latest attempt with a ``_SUCCESS`` marker is the current one.
"""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.sources.external import read_source, write_copy
from tieout.sources.folders import SUCCESS_MARKER_OPTION, glob, escape_glob


@dataclass(frozen=True)
class Export:
    """A named export in a directory, including all its write attempts."""

    spark: SparkSession
    folder: str
    name: str

    @classmethod
    def of_report(
        cls, spark: SparkSession, folder: str, as_of: datetime, selection: str = ""
    ) -> "Export":
        """Return the daily export for the break report or a named selection of it."""
        if not re.fullmatch(r"[\w-]*", selection):
            raise ValueError(
                f"a selection is named with letters, digits, hyphens and underscores, not {selection!r}"
            )
        return cls(
            spark,
            folder,
            f"break_report_{as_of:%Y%m%d}{'_' if selection else ''}{selection}",
        )

    def write(self, rows: DataFrame, finish: bool = True) -> str:
        """Write ``rows`` as the next attempt and return its path. If ``finish`` is false, omit ``_SUCCESS``."""
        location = self._location(self._last_attempt() + 1)
        write_copy(
            rows, location, "csv", **{SUCCESS_MARKER_OPTION: str(finish).lower()}
        )
        return location

    def location(self) -> str:
        """Return the path of the latest successful attempt."""
        if not (attempt := self._last_attempt("/_SUCCESS")):
            raise FileNotFoundError(f"{self.folder} has no complete export {self.name}")
        return self._location(attempt)

    def read(self, schema: StructType) -> DataFrame:
        """Read the latest successful attempt."""
        return read_source(self.spark, escape_glob(self.location()), schema, "csv")

    def _location(self, attempt: int) -> str:
        return f"{self.folder}/{self.name}" + (f".{attempt}" if attempt > 1 else "")

    def _last_attempt(self, marker: str = "") -> int:
        paths = glob(self.spark, f"{escape_glob(self.folder)}/{self.name}*{marker}")
        matches = (
            re.search(rf"/{re.escape(self.name)}(?:\.(\d+))?{marker}$", path)
            for path in paths
        )
        return max((int(match[1] or 1) for match in matches if match), default=0)


def export_csv(
    report: DataFrame, folder: str, as_of: datetime, selection: str = ""
) -> str:
    """Write a break report as a date-stamped CSV export in ``folder`` and return its path."""
    return Export.of_report(report.sparkSession, folder, as_of, selection).write(report)
