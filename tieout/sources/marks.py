"""High-water marks: a column's maximum value in each table write, used to skip old writes without scanning them.

Committed writes are immutable, so a mark is computed once on first access unless the writer supplies it. It is stored
in the name of an empty subdirectory of the write's directory, which Spark's readers ignore.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tieout.functions.clock import as_micros
from tieout.plans.frames import union_all
from tieout.schemas import TIMESTAMP
from tieout.sources.folders import glob, make_folder
from tieout.sources.tables import VersionedTable, Write

_MARK_PREFIX_TEMPLATE = "_max-{}-"

# Sentinel for a write with no non-null values in the column.
_NO_MARK_SENTINEL = -(2**63)


def set_high_water_mark(
    table: VersionedTable, write: Write, column: str, mark: int
) -> None:
    """Store the high-water mark of a committed write."""
    make_folder(
        table.spark, f"{write.folder}/{_MARK_PREFIX_TEMPLATE.format(column)}{mark}"
    )


def _get_marks_by_write(
    table: VersionedTable, writes: list[Write], column: str
) -> dict[Write, int]:
    prefix = _MARK_PREFIX_TEMPLATE.format(column)
    path_parts = (
        path.rsplit("/", 2)[1:]
        for path in glob(table.spark, f"{table.path}/*/{prefix}*")
    )
    marks = {
        int(write_dir.partition("-")[0]): int(mark_dir.removeprefix(prefix))
        for write_dir, mark_dir in path_parts
    }
    if unmarked_writes := [write for write in writes if write.number not in marks]:
        max_expr = (
            as_micros(F.max(column))
            if table.schema[column].dataType == TIMESTAMP
            else F.max(column)
        )
        scans = (
            table.scan([write]).select(lit(write.number).alias("write"), column)
            for write in unmarked_writes
        )
        computed_marks = dict(
            union_all(scans)
            .groupBy("write")
            .agg(max_expr.alias("mark"))
            .dropna()
            .collect()
        )
        for write in unmarked_writes:
            marks[write.number] = computed_marks.get(write.number, _NO_MARK_SENTINEL)
            set_high_water_mark(table, write, column, marks[write.number])
    return {
        write: marks[write.number]
        for write in writes
        if marks[write.number] != _NO_MARK_SENTINEL
    }


def get_high_water_mark(table: VersionedTable, column: str) -> int | None:
    """Return the column's maximum stored value (in microseconds for timestamps), or None for an empty table."""
    return max(
        _get_marks_by_write(table, table.live_writes(), column).values(), default=None
    )


def read_writes_above_mark(
    table: VersionedTable, column: str, mark: int | None
) -> DataFrame:
    """Read all rows from writes whose high-water mark exceeds ``mark``, including superseded writes."""
    marks = _get_marks_by_write(table, table.writes(), column)
    return table.scan(
        [
            write
            for write, write_mark in marks.items()
            if mark is None or write_mark > mark
        ]
    )
