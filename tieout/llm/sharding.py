"""Assign documents to shards by consistent hashing with bounded loads, using only built-in Spark functions.

Each shard owns many virtual nodes on a 64-bit hash ring. Documents are processed in ring order, and each is assigned
to the first node clockwise from its hash whose shard is not full. No shard exceeds its capacity, and most assignments
are unchanged when a shard or some documents are added. See Mirrokni, Thorup and Zadimoghaddam, "Consistent
Hashing with Bounded Loads" (2018).

All documents on the arc before a node probe the same sequence of nodes. One count per arc therefore determines how many
go to each shard, and documents need ranking only in the few arcs where a shard reaches capacity.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    element_at,
    expr,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tieout.llm.corpus import pack_rows, stored, unpack_rows
from tieout.llm.running_totals import hash_range_bucket, with_exclusive_running_total
from tieout.plans.skew import find_hot_values

VIRTUAL_NODES = 256

_BUCKET_ROW_BITS = 16


def _nested_literal(value: object, schema: str) -> Column:
    """Encode a nested value as a single JSON literal to avoid thousands of literals in the query plan."""
    return from_json(lit(json.dumps(value)), schema)


@dataclass(frozen=True)
class Ring:
    """A consistent hash ring: the virtual nodes' ``points`` in ascending order, and the shard that owns each."""

    points: Sequence[int]
    owners: Sequence[int]

    @classmethod
    def build(
        cls, spark: SparkSession, num_shards: int, virtual_nodes: int = VIRTUAL_NODES
    ) -> "Ring":
        """Build a ring. A shard's points depend only on its index, so adding shards preserves all existing points."""
        nodes = spark.range(num_shards * virtual_nodes, numPartitions=1)
        hashed_nodes = nodes.select(
            xxhash64(lit("node"), "id"), expr(f"id div {virtual_nodes}")
        )
        return cls(*zip(*sorted(hashed_nodes.collect())))

    def arc_of(self, point: Column) -> Column:
        """Return the arc index of ``point``: the number of nodes before it. The last arc wraps to the first node.

        The point's leading bits select a range bucket, so it is compared only with the few nodes in that bucket.
        """
        prefix_bits = max(len(self.points).bit_length() - 3, 1)
        shift = 64 - prefix_bits
        offset = 1 << (prefix_bits - 1)
        buckets = [[] for _ in range(1 << prefix_bits)]
        for node in self.points:
            buckets[(node >> shift) + offset].append(node)
        bucket = (shiftright(point, shift) + offset).cast("int")
        preceding_count = get(
            _nested_literal([0, *accumulate(map(len, buckets))], "array<int>"), bucket
        )
        # Avoid a lambda here: Spark can miss a column reference inside one and infer a filter on rows without that column.
        sorted_points = sort_array(
            array_append(
                get(_nested_literal(buckets, "array<array<long>>"), bucket), point
            )
        )
        return preceding_count + array_position(sorted_points, point).cast("int") - 1

    def fill(
        self, arc_sizes: Mapping[int, int], capacities: Sequence[int]
    ) -> dict[int, list[dict]]:
        """Split each arc's rows into contiguous ranges, each with its ``shard`` and the rank of its ``first`` row."""
        remaining_capacity = list(capacities)
        ranges_by_arc = defaultdict(list)
        for arc, size in sorted(arc_sizes.items()):
            node, num_assigned = arc, 0
            while num_assigned < size:
                shard = self.owners[node % len(self.owners)]
                if range_size := min(remaining_capacity[shard], size - num_assigned):
                    ranges_by_arc[arc].append({"first": num_assigned, "shard": shard})
                remaining_capacity[shard] -= range_size
                node = node + 1
                num_assigned = num_assigned + range_size
        return ranges_by_arc


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row limit: ``1 + slack`` times the mean. With no slack, the limits sum to ``num_rows``."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _salt_hot_keys(df: DataFrame) -> DataFrame:
    """Salt hot keys so each row gets its own point, and materialize the points so task retries cannot change them."""
    hot_keys = find_hot_values(df, "point")
    if not hot_keys:
        return df
    salted_point = xxhash64("point", monotonically_increasing_id())
    return stored(
        df.withColumn(
            "point", when(hot_keys.is_hot, salted_point).otherwise(col("point"))
        )
    )


def _rank_by_ring_position(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add a zero-based rank within each group, ordered by ring position with a content hash as the tiebreaker."""
    sort_cols = {
        "stretch": hash_range_bucket(df.sparkSession, "point"),
        "content": xxhash64(col("row").cast("string")),
    }
    return with_exclusive_running_total(
        df.withColumns(sort_cols), group_col, ["point", "content"], lit(1), output_col
    ).drop(*sort_cols)


def _assign_shards(
    df: DataFrame, ring: Ring, num_shards: int, slack: float
) -> DataFrame:
    df = df.withColumn("arc", ring.arc_of(col("point")))
    arc_sizes = dict(df.groupBy("arc").count().collect())
    ranges_by_arc = ring.fill(
        arc_sizes, compute_shard_capacities(sum(arc_sizes.values()), num_shards, slack)
    )

    first_shards = [
        ranges_by_arc[arc][0]["shard"] if arc in ranges_by_arc else None
        for arc in range(len(ring.points) + 1)
    ]
    assigned = df.withColumn(
        "shard", get(_nested_literal(first_shards, "array<int>"), "arc")
    )
    split_arcs = {
        arc: ranges for arc, ranges in ranges_by_arc.items() if len(ranges) > 1
    }
    if not split_arcs:
        return assigned
    is_split = col("arc").isin(list(split_arcs))
    ranges = _nested_literal(
        split_arcs, "map<string, array<struct<first: long, shard: int>>>"
    )[col("arc").cast("string")]
    matching_range = element_at(
        F.filter(ranges, lambda row_range: row_range["first"] <= col("rank")), -1
    )
    ranked = _rank_by_ring_position(df.filter(is_split), "arc", "rank").withColumn(
        "shard", matching_range["shard"]
    )
    return assigned.filter(~is_split).unionByName(stored(ranked.drop("rank")))


def _file_position_columns(docs: DataFrame) -> dict[str, Column]:
    """Return ``file`` and ``line`` metadata columns if ``docs`` is read directly from Parquet, else an empty dict."""
    try:
        metadata = docs.metadataColumn("_metadata")
        position_cols = {"file": metadata["file_path"], "line": metadata["row_index"]}
        docs.select(*position_cols.values())
    except AnalysisException:
        return {}
    return position_cols


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    keep_order: bool = False,
) -> DataFrame:
    """Shard rows by ``doc_id``, adding a zero-based ``shard`` and a contiguous, zero-based ``slot`` within the shard.

    With no ``slack``, shard row counts differ by at most one. Otherwise a shard may exceed the mean by that fraction,
    and fewer rows move when the input or the number of shards changes. Slots follow ring order, which is pseudorandom.
    With ``keep_order``, rows read directly from Parquet are ordered by file name and row index instead.

    Rows with the same ID, or a null ID, hash to the same point and each take a slot. Hot keys with thousands of rows
    are salted across the ring; apart from that, assignments are independent of input partitioning. ``docs`` is scanned
    several times, mostly for IDs only, and shuffled once. Text is not part of the key, and empty input returns no rows.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    position_cols = _file_position_columns(docs) if keep_order else {}
    salted = _salt_hot_keys(
        pack_rows(docs, point=xxhash64(col("doc_id").cast("string")), **position_cols)
    )
    assigned = _assign_shards(
        salted,
        Ring.build(docs.sparkSession, num_shards, virtual_nodes),
        num_shards,
        slack,
    )
    if position_cols:
        # Sort by name length first; otherwise part-100000 would sort before part-99999.
        bucket = struct(length("file"), "file", shiftright("line", _BUCKET_ROW_BITS))
        with_slots = with_exclusive_running_total(
            assigned.withColumn("stretch", bucket), "shard", ["line"], lit(1), "slot"
        )
    else:
        with_slots = _rank_by_ring_position(assigned, "shard", "slot")
    return unpack_rows(with_slots, {"shard": col("shard"), "slot": col("slot")})


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new ``folder``, partitioned by ``shard`` and sorted by ``slot``."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(folder, partitionBy="shard")
