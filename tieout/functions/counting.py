"""Count expressions that work on both row-level and pre-aggregated DataFrames.

Row-level data has one row per compared pair. Pre-aggregated data has a ``pairs`` column with the number of pairs each
row represents, so a heavily duplicated trade ID can be counted without materializing its pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

PAIR_COUNT_COLUMN = "pairs"


def total(value: Column, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``where``, returning 0 if there are none."""
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def pair_weight(df: DataFrame) -> Column:
    """Return the number of pairs each row represents: the ``pairs`` column if present, otherwise 1."""
    return col(PAIR_COUNT_COLUMN) if PAIR_COUNT_COLUMN in df.columns else lit(1)


def count_pairs(df: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate expression that counts the pairs in a row-level or pre-aggregated DataFrame."""
    return total(pair_weight(df), where)
