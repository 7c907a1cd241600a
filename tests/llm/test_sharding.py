import subprocess
import sys
import zlib
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    edge_case_texts,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset, final_plan, max_partition_rows
from tieout.llm import queries
from tieout.llm.sharding import (
    Ring,
    assign_shards,
    compute_shard_capacities,
    write_shards,
)


def assign_shards_sequentially(ring, doc_ids, capacities):
    shard_sizes, assignments = Counter(), Counter()
    for point, doc_id in sorted(
        (int.from_bytes(xxhash.xxh64_digest(b"%d" % n, 42), signed=True), n)
        for n in doc_ids
    ):
        node = bisect_left(ring.points, point)
        while (
            shard_sizes[shard := ring.owners[node % len(ring.owners)]]
            == capacities[shard]
        ):
            node += 1
        assignments[doc_id, shard, shard_sizes[shard]] += 1
        shard_sizes[shard] += 1
    return assignments


def assert_balanced_and_contiguous(sharded_df, num_rows, num_shards):
    capacities = enumerate(compute_shard_capacities(num_rows, num_shards, 0))
    assert row_multiset(sharded_df, "shard", "slot") == Counter(
        (shard, slot) for shard, size in capacities for slot in range(size)
    )


@pytest.mark.parametrize(
    ("shards", "slack", "virtual_nodes"), [(16, 0, 256), (5, 0.1, 1), (1, 0, 2)]
)
def test_assign_shards_matches_sequential_reference(
    spark, shards, slack, virtual_nodes
):
    sharded_df = assign_shards(
        spark.range(1_003).toDF("doc_id"), shards, slack, virtual_nodes
    )
    ring = Ring.build(spark, shards, virtual_nodes)
    assert row_multiset(sharded_df) == assign_shards_sequentially(
        ring, range(1_003), compute_shard_capacities(1_003, shards, slack)
    )


@pytest.mark.parametrize(("shards", "virtual_nodes"), [(1, 1), (3, 100)])
def test_arc_lookup_matches_bisect_at_node_boundaries(spark, shards, virtual_nodes):
    ring = Ring.build(spark, shards, virtual_nodes)
    points = [
        -(2**63),
        -1,
        0,
        2**63 - 1,
        *(node + offset for node in ring.points for offset in (-1, 0, 1)),
    ]
    points_df = make_texts_df(spark, [(point, None) for point in points])
    arcs_df = points_df.select("doc_id", ring.arc_of(col("doc_id")).alias("arc"))
    assert row_multiset(arcs_df) == Counter(
        (point, bisect_left(ring.points, point)) for point in points
    )


def test_sharding_runs_in_fresh_spark_application():
    script = """
from tieout.llm.corpus import stored
from tieout.llm.sharding import assign_shards
from tieout.settings import open_session

spark = open_session({"spark.master": "local[2]"})
docs = stored(spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text"))
assert assign_shards(docs, 16).select("shard", "slot").distinct().count() == 20_000
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=300,
    )


def test_adding_shard_reassigns_few_documents(spark):
    before, after = (
        row_multiset(
            assign_shards(spark.range(20_000).toDF("doc_id"), n), "doc_id", "shard"
        )
        for n in (16, 17)
    )
    assert (before - after).total() < 2 * 20_000 / 17


def test_skewed_key_is_spread_across_partitions(spark, as_on_a_cluster):
    sharded_df = assign_shards(
        spark.range(3_000).select(when(col("id") % 2 == 0, col("id")).alias("doc_id")),
        2,
    )
    assert_balanced_and_contiguous(sharded_df, 3_000, 2)
    assert max_partition_rows(sharded_df) < 900


def test_preserves_duplicate_rows_and_handles_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [(1, "a")] * 9 + [(None, None)] * 4 + [(1, "b")])
    )
    sharded_df = assign_shards(
        docs_df.withColumn("shard", lit("old")), 4, keep_order=True
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert row_multiset(sharded_df, *docs_df.columns) == row_multiset(docs_df)
    assert_balanced_and_contiguous(sharded_df, 14, 4)


def test_keep_order_preserves_input_order_in_written_shards(spark, tmp_path):
    spark.range(500, numPartitions=3).toDF("doc_id").write.parquet(f"{tmp_path}/in")
    sharded_df = assign_shards(spark.read.parquet(f"{tmp_path}/in"), 3, keep_order=True)
    assert_balanced_and_contiguous(sharded_df, 500, 3)
    write_shards(sharded_df, f"{tmp_path}/out")
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    rows = [row for file in files for row in spark.read.parquet(str(file)).collect()]
    assert [row.slot for row in rows] == list(range(167)) and rows == sorted(rows)


def test_report_handles_edge_case_texts(spark, tmp_path):
    folder = write_tables(
        tmp_path, documents=make_texts_df(spark, enumerate(edge_case_texts()))
    )
    report_df = queries.shard_assignments(spark, folder)
    encoded_texts = enumerate((text or "").encode() for text in edge_case_texts())
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts
    )
    assert (
        row_multiset(report_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(report_df, len(edge_case_texts()), 16)
    assert "Python" not in final_plan(report_df)
