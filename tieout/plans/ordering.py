"""Global row numbers and ranks, computed without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import row_salt_hash, with_group_totals

# monotonically_increasing_id stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


class SortKey(NamedTuple):
    """A sort expression and direction. Nulls sort last when ascending and first when descending."""

    value: Column
    descending: bool = False

    def order(self) -> Column:
        """Return the key as an ``orderBy`` expression."""
        return (
            self.value.desc_nulls_first()
            if self.descending
            else self.value.asc_nulls_last()
        )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order as column ``name``.

    Rows are range-sorted and numbered within each partition, then offset by the cumulative partition sizes. The
    checkpoint materialises the ids, so a recomputed task cannot assign them differently.
    """
    indexed_df = checkpoint_to_storage(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    # Pass the offsets as one JSON literal, so the plan does not need a literal for each of thousands of partitions.
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return indexed_df.withColumn(
        name,
        get(offset_array, partition_id) + col(name).bitwiseAND((1 << _ROW_BITS) - 1),
    )


def with_rank(
    df: DataFrame, keys: Sequence[SortKey], name: str = "list_rank"
) -> DataFrame:
    """Add a global rank with SQL ``RANK`` semantics. Scales to any number of tied rows."""
    key_columns = {f"_key{i}": key.value for i, key in enumerate(keys)}
    order_by = [
        SortKey(col(column), key.descending).order()
        for column, key in zip(key_columns, keys, strict=True)
    ]
    keyed_df = df.withColumns({**key_columns, "_scatter": row_salt_hash(df)})
    numbered_df = with_row_number(keyed_df, [*order_by, "_scatter"], "_place")
    return with_group_totals(
        numbered_df, list(key_columns), {name: F.min("_place")}
    ).select(*df.columns, name)
