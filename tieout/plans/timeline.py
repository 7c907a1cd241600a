"""As-of joins and sessionization that never process a key's entire history in a single task.

Rows are grouped into time buckets. Work within a bucket is partitioned by key and bucket, and the per-key window
sorts only one summary row per bucket, so its size is bounded by the time range regardless of key skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lit, max_by, shiftright, when

from tieout.functions.clock import period_number
from tieout.plans.frames import union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import salted_lookup_join

# Each time bucket in the as-of join spans 2**26 microseconds, a little over a minute.
_CELL_BITS = 26


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    micros_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest right row with the same key at or before each left row's timestamp.

    Both DataFrames store their timestamp in the integer column ``micros_col``. The lookback is unbounded, and
    timestamp ties resolve to the minimum value. A left row that precedes all right rows for its key gets null.
    """
    lookup_times_df = left_df.select(*keys, micros_col, lit(True).alias("_asked"))
    timeline_df = checkpoint_to_storage(
        union_all([right_df.select(*keys, micros_col, value_col), lookup_times_df])
        .groupBy(*keys, micros_col)
        .agg(F.min(value_col).alias(value_col), F.max("_asked").alias("_asked"))
        .withColumn("_cell", shiftright(micros_col, _CELL_BITS))
    )

    closing_value = max_by(value_col, when(col(value_col).isNotNull(), col(micros_col)))
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values_df = (
        timeline_df.groupBy(*keys, "_cell")
        .agg(closing_value.alias(value_col), F.max("_asked").alias("_needed"))
        .withColumn(
            value_col, last(value_col, ignorenulls=True).over(prior_buckets_window)
        )
        .filter("_needed")
        .drop("_needed")
    )

    # Opening values have a null timestamp, so they sort first in their bucket and seed the forward fill.
    fill_window = (
        Window.partitionBy(*keys, "_cell")
        .orderBy(micros_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lookup_df = (
        union_all([timeline_df, opening_values_df])
        .withColumn(value_col, last(value_col, ignorenulls=True).over(fill_window))
        .filter("_asked")
        .select(*keys, micros_col, value_col)
    )
    return salted_lookup_join(left_df, lookup_df, [*keys, micros_col], "left")


def with_session_start(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, output_col: str
) -> DataFrame:
    """Add each row's session start time. Consecutive rows of a key share a session if at most ``gap`` apart.

    The bucket width equals the gap, so session boundaries can only fall between buckets.
    """
    bucketed_df = df.withColumn("_cell", period_number(col(time_col), gap))
    key_window = Window.partitionBy(*keys).orderBy("_cell")
    is_same_session = col("_first") - lag("_last").over(key_window) <= lit(gap)
    session_starts_df = (
        bucketed_df.groupBy(*keys, "_cell")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn(output_col, when(is_same_session, None).otherwise(col("_first")))
        .select(*keys, "_cell", F.max(output_col).over(key_window).alias(output_col))
    )
    return salted_lookup_join(bucketed_df, session_starts_df, [*keys, "_cell"]).drop(
        "_cell"
    )
