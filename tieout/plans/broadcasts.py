"""Size-aware broadcast joins that avoid shuffling a large table when the other side is small.

Adaptive query execution (AQE) also detects this, but for a derived DataFrame only after the large shuffle has started.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import salted_lookup_join
from tieout.settings import get_broadcast_bytes

# Per-row hash table overhead, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def estimate_lookup_bytes(df: DataFrame) -> int:
    """Estimate the hash table size, in bytes, of a stored or checkpointed DataFrame."""
    row_bytes = octet_length(struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits within the session's ``BROADCAST_BYTES``, estimating ``size_bytes`` if not given."""
    size_bytes = estimate_lookup_bytes(df) if size_bytes is None else size_bytes
    return size_bytes <= get_broadcast_bytes(df.sparkSession)


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a typically small ``lookup_df``, by broadcast if it fits, else with ``salted_lookup_join``."""
    lookup_df = checkpoint_to_storage(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_lookup_join(df, lookup_df, keys, how)
