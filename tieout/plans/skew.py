"""Skew-resistant window aggregations and joins.

Adaptive query execution (AQE) splits skewed partitions only for some joins: never for a window, a full outer join or
a join against an aggregate. These functions detect hot keys by sampling and handle their rows with salting or a
broadcast, while all other rows use the standard plan. Sampling affects only the plan, never the result.

Hot key detection scans the key columns an extra time, so pass stored or checkpointed DataFrames.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tieout.plans.frames import union_all
from tieout.settings import get_hot_key_rows, get_shuffle_partitions

# Bounds the data collected or broadcast for hot keys. A key beyond this limit uses the standard plan, which gives the
# same result, and accounts for under 1/10,000 of the work.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 25
_SALTS_PER_PARTITION = 4
_SALT_COLUMN = "_lane"
_REPEATS_PER_CHUNK = 10_000

Aggregates = Mapping[str, Column]


class HotKeySplit(NamedTuple):
    """A DataFrame split into ordinary rows and hot key rows. ``hot`` is None when there are no hot keys."""

    ordinary: DataFrame
    hot: DataFrame | None

    def with_totals(self, keys: Sequence[str], aggs: Aggregates) -> DataFrame:
        """Return all rows with their group's aggregates added."""
        ordinary_df = with_totals_by_window(self.ordinary, keys, aggs)
        return (
            ordinary_df
            if self.hot is None
            else ordinary_df.unionByName(with_totals_by_broadcast(self.hot, keys, aggs))
        )


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` hot values of a non-null key. ``lanes`` maps each value to its number of salt buckets."""

    key: Column
    lanes: Mapping[object, int]

    def __bool__(self) -> bool:
        return bool(self.lanes)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row's key is hot."""
        return self.key.isin(list(self.lanes)) if self else lit(False)

    @cached_property
    def lane_count(self) -> Column:
        """The number of salt buckets for a row's key, or 1 if the key is not hot."""
        keys_by_count = defaultdict(list)
        for value, count in self.lanes.items():
            keys_by_count[count].append(value)
        return coalesce(
            *(
                when(self.key.isin(values), count)
                for count, values in keys_by_count.items()
            ),
            lit(1),
        )

    def route(self, df: DataFrame) -> HotKeySplit:
        """Split ``df`` into ordinary rows and hot key rows."""
        if not self:
            return HotKeySplit(df, None)
        # A plain negation makes Spark infer that the key is not null, and a downstream union loses its partitioning.
        return HotKeySplit(
            df.filter(~self.is_hot.eqNullSafe(True)), df.filter(self.is_hot)
        )


def no_hot_keys() -> HotKeys:
    """Return an empty ``HotKeys``, for a key that is known to be unique."""
    return HotKeys(lit(None), {})


def _find_hot_keys_by_side(
    key: Column, *sides: DataFrame, power: int = 1
) -> list[HotKeys]:
    """Find the hot keys of a DataFrame or of a join's sides, assigning each to the side where it is most frequent.

    Join cost is the product of the row counts, so a key that is moderately frequent on both sides is also hot.
    """
    spark = sides[0].sparkSession
    threshold = min(get_hot_key_rows(spark), _SAMPLED_ROWS_PER_HOT_KEY)
    fraction = threshold / get_hot_key_rows(spark)
    sample_df = union_all(
        df.sample(fraction=fraction, seed=i).select(
            key.alias("key"), lit(i).alias("side")
        )
        for i, df in enumerate(sides)
    )
    counts_by_side = [count_if(col("side") == i) for i in range(len(sides))]
    cost = reduce(mul, (greatest(count, lit(1.0)) for count in counts_by_side)) ** power
    key_counts_df = sample_df.groupBy("key").agg(
        array(*counts_by_side).alias("hits"), cost.alias("work")
    )
    hot_keys_df = (
        key_counts_df.filter(col("work") >= threshold)
        .orderBy(desc("work"))
        .limit(MAX_HOT_KEYS)
    )

    max_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    buckets_by_side: list[dict[object, int]] = [{} for _ in sides]
    for value, counts, _ in hot_keys_df.collect():
        # Salt buckets scale with key frequency, so replicated rows stay a small fraction of the rows they join to.
        buckets_by_side[counts.index(max(counts))][value] = min(
            1 << max(counts).bit_length(), max_buckets
        )
    return [HotKeys(key, bucket_counts) for bucket_counts in buckets_by_side]


def find_hot_values(df: DataFrame, column: str) -> HotKeys:
    """Find the values of a non-null ``column`` that have too many rows for a single task."""
    return _find_hot_keys_by_side(col(column), df)[0]


def find_frequent_values(df: DataFrame, column: str) -> HotKeys:
    """Find the values that would be hot in a join, assuming the other side has the same key frequencies."""
    return _find_hot_keys_by_side(col(column), df, power=2)[0]


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot groups by hashing ``keys``, which may be nullable. Hash collisions affect only the plan."""
    return _find_hot_keys_by_side(xxhash64(*keys), df)[0]


def find_hot_join_keys(left: DataFrame, right: DataFrame, column: str) -> HotKeys:
    """Find the values of a non-null ``column`` that are hot on either side or would cause excessive join fan-out."""
    hot_left, hot_right = _find_hot_keys_by_side(col(column), left, right)
    return HotKeys(col(column), {**hot_left.lanes, **hot_right.lanes})


def with_totals_by_window(
    df: DataFrame, keys: Sequence[str], aggs: Aggregates
) -> DataFrame:
    """Add group aggregates to each row using a window, in one shuffle. Use only on data without hot keys."""
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggs.items()}
    )


def with_totals_by_broadcast(
    df: DataFrame, keys: Sequence[str], aggs: Aggregates
) -> DataFrame:
    """Broadcast group aggregates to each row without shuffling ``df``. Use only for few groups, such as hot keys."""
    totals_df = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggs.items())
    )
    # Join on a struct for null-safe equality, matching groupBy semantics.
    totals_df = totals_df.select(struct(*keys).alias("_group"), *aggs)
    return df.join(broadcast(totals_df), struct(*keys) == col("_group")).drop("_group")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], aggs: Aggregates
) -> DataFrame:
    """Compute ``aggregate OVER (PARTITION BY keys)`` for groups of any size."""
    return find_hot_groups(df, keys).route(df).with_totals(keys, aggs)


def transform_per_key(
    df: DataFrame, key: str, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform_fn``, which aggregates each key to a few rows and then applies a window to them.

    This normally takes two shuffles, and the first is wasted on keys that already have few rows. Only hot keys go
    through both; the rest are repartitioned by ``key`` up front, and every step reuses that partitioning.
    """
    ordinary_df, hot_df = find_hot_values(df, key).route(df)
    result_df = transform_fn(ordinary_df.repartition(key))
    return result_df if hot_df is None else result_df.unionByName(transform_fn(hot_df))


def row_salt_hash(df: DataFrame) -> Column:
    """Hash each row with its partition id, to distinguish identical rows in different partitions.

    Unlike ``rand``, this does not depend on row order, so a retried task assigns each row the same salt.
    """
    return xxhash64(spark_partition_id(), *df.columns)


def _add_salt(
    df: DataFrame, scatter: HotKeys | None = None, copy: HotKeys | None = None
) -> DataFrame:
    """Add a salt: rows of ``scatter`` keys hash to one bucket, rows of ``copy`` keys replicate to all, others get 0."""
    salt = (
        when(scatter.is_hot, pmod(row_salt_hash(df), scatter.lane_count)).otherwise(0)
        if scatter
        else lit(0)
    )
    salted_df = df.withColumn(_SALT_COLUMN, salt.cast("int"))
    if not copy:
        return salted_df
    return salted_df.withColumn(
        _SALT_COLUMN,
        explode_outer(sequence(_SALT_COLUMN, col(_SALT_COLUMN) + copy.lane_count - 1)),
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` of any size that has only a few rows per key, salting the hot keys."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if any(
        df.schema[key].simpleString() != lookup_df.schema[key].simpleString()
        for key in keys
    ):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    hot_keys = find_hot_groups(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    return (
        _add_salt(df, scatter=hot_keys)
        .join(_add_salt(lookup_df, copy=hot_keys), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on a non-null join key that may be skewed on either side.

    For each hot key, the larger side is spread across salt buckets and the smaller side is replicated to all of them.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"pairs cannot be joined as {how!r}")
    hot_left, hot_right = _find_hot_keys_by_side(col(key), left, right)
    if not hot_left and not hot_right:
        return left.join(right, key, how)
    # A small input can fan out to a large output, so fix the partition count instead of letting AQE size it.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = _add_salt(left, scatter=hot_left, copy=hot_right).repartition(
        num_partitions, key, _SALT_COLUMN
    )
    right = _add_salt(right, scatter=hot_right, copy=hot_left).repartition(
        num_partitions, key, _SALT_COLUMN
    )
    joined_df = left.join(
        right.withColumn("_paired", lit(True)), [key, _SALT_COLUMN], how
    )
    # Drop unmatched replicas: the right side is known to contain the key, so the row matches in another bucket.
    return joined_df.filter(col("_paired").isNotNull() | ~hot_right.is_hot).drop(
        _SALT_COLUMN, "_paired"
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row of a stored DataFrame ``count_column`` times. Large counts are split across tasks."""
    repeat_count = col(count_column)
    chunk_start = col("_first")
    chunked_df = df.filter(repeat_count > _REPEATS_PER_CHUNK).withColumn(
        "_first", explode(sequence(lit(1), repeat_count, lit(_REPEATS_PER_CHUNK)))
    )
    unchunked_df = df.filter(repeat_count.between(1, _REPEATS_PER_CHUNK)).withColumn(
        "_first", lit(1)
    )
    union_df = unchunked_df.unionByName(
        chunked_df.repartition(
            get_shuffle_partitions(df.sparkSession), *chunked_df.columns
        )
    )
    repeat_indices = sequence(
        chunk_start, least(chunk_start + (_REPEATS_PER_CHUNK - 1), repeat_count)
    )
    return union_df.withColumn("_first", explode(repeat_indices)).drop(
        "_first", count_column
    )
