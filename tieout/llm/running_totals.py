"""Compute running totals over arbitrarily large groups using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tieout.settings import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4


def hash_range_bucket(spark: SparkSession, hash_col: Column | str) -> Column:
    """Map a 64-bit hash to equal-width, order-preserving range buckets, with a few buckets per shuffle partition."""
    return shiftright(
        hash_col,
        64 - (_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)).bit_length(),
    )


def with_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each group. ``group_col`` must be non-null.

    Rows are ordered by the bucket column ``stretch`` and then by ``order_cols``. One window sums within each bucket and
    another across the bucket totals, so a group is spread over as many tasks as it has buckets. ``df`` is scanned
    twice; the first scan reads only the columns needed for the totals.
    """
    keys = [group_col, "stretch"]
    totals = df.groupBy(*keys).agg(F.sum(amount).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("stretch")
    ) - col("total")
    bucket_offsets = totals.select(*keys, preceding_total.alias(output_col))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = df.join(bucket_offsets.hint("shuffle_hash"), keys)
    return with_offsets.withColumn(
        output_col, col(output_col) + F.sum(amount).over(window) - amount
    )
