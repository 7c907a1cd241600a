"""Tests for the skew-resistant query plans, comparing each with its naive equivalent."""

import random
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lit, rank, when

from tests.support import (
    NOON,
    row_multiset,
    final_plan,
    max_partition_rows,
    sorted_rows,
)
from tieout.plans import graphs, skew, timeline
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.frames import create_literal_df
from tieout.plans.lineage import checkpoint_to_storage, get_shared_folder
from tieout.plans.ordering import SortKey, with_rank, with_row_number
from tieout.plans.parallel import run_in_parallel
from tieout.settings import BROADCAST_BYTES, overridden

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return spark.range(4_000, numPartitions=8).select(key.alias("key"), "id")


def test_group_totals_match_window_aggregate_without_partition_skew(skewed):
    totals_df = skew.with_group_totals(skewed, ["key"], {"total": F.sum("id")})
    assert row_multiset(totals_df) == row_multiset(
        skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )
    assert max_partition_rows(totals_df) < 1_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join_without_partition_skew(
    spark, skewed, how
):
    lookup_df = create_literal_df(
        spark, [(0, "x"), (0, "y"), (3, "z"), (None, "n")], "key long, label string"
    ).hint("merge")
    joined_df = skew.salted_lookup_join(skewed, lookup_df, ["key"], how)
    assert row_multiset(joined_df) == row_multiset(skewed.join(lookup_df, "key", how))
    assert max_partition_rows(joined_df) < 1_500


@pytest.mark.parametrize(("label_length", "is_broadcast"), [(10, True), (1_000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, skewed, label_length, is_broadcast
):
    lookup_df = create_literal_df(
        spark, [(0, "x" * label_length), (3, None)], "key long, label string"
    )
    with overridden(
        spark, {BROADCAST_BYTES: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = broadcast_join_if_small(skewed, lookup_df, ["key"])
        assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast
        assert row_multiset(joined_df) == row_multiset(skewed.join(lookup_df, "key"))
        assert max_partition_rows(joined_df) < 1_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_with_hot_keys_on_either_side(spark, how):
    row_counts = {
        "left": (40, 2),
        "right": (1, 40),
        "both": (30, 20),
        "left only": (20, 0),
        "right only": (0, 20),
    }
    left_df, right_df = (
        create_literal_df(
            spark,
            [(key, n) for key in row_counts for n in range(row_counts[key][side])],
            f"key string, n{side} int",
        )
        for side in (0, 1)
    )
    assert row_multiset(skew.skew_join(left_df, right_df, "key", how)) == row_multiset(
        left_df.join(right_df, "key", how)
    )


def test_salted_lookup_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="cannot be joined"):
        skew.salted_lookup_join(skewed, skewed, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        skew.salted_lookup_join(skewed, skewed.withColumn("key", lit(1)), ["key"])


def test_rank_and_row_number_are_global_across_partitions(skewed):
    ranked_df = with_rank(skewed, [SortKey(col("key"), descending=True)])
    assert row_multiset(ranked_df) == row_multiset(
        skewed.withColumn("rank", rank().over(Window.orderBy(desc_nulls_first("key"))))
    )
    assert max_partition_rows(ranked_df) < 1_000
    numbered_df = with_row_number(skewed, [desc("id")], "number", start=-5)
    assert sorted_rows(numbered_df, "id", "number") == [
        (key, 3_994 - key) for key in range(4_000)
    ]


def test_as_of_join_finds_latest_quote_with_unbounded_lookback(spark):
    rng = random.Random(1)

    def generate_events(count):
        return [
            (rng.choice("aab"), rng.randrange(-40, 40) * 2**24, i) for i in range(count)
        ]

    def get_latest_quote(key, probe_ts):
        candidates = [
            (-quote_ts, value)
            for quote_key, quote_ts, value in quotes
            if quote_key == key and quote_ts <= probe_ts
        ]
        return min(candidates, default=(None, None))[1]

    probes = generate_events(200)
    quotes = generate_events(25) * 2
    joined_df = timeline.as_of_join(
        create_literal_df(spark, probes, "key string, micros long, probe int"),
        create_literal_df(spark, quotes, "key string, micros long, value int"),
        *(["key"], "micros", "value"),
    )
    assert sorted_rows(joined_df, "probe", "value") == [
        (probe_id, get_latest_quote(key, ts)) for key, ts, probe_id in probes
    ]


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    session_starts = {0: 0, 10: 0, 20: 0, 30.000001: 30.000001, 31: 30.000001, 99: 99}
    rows = [
        ("a", NOON + timedelta(seconds=offset), NOON + timedelta(seconds=start))
        for offset, start in session_starts.items()
    ]
    events_df = create_literal_df(
        spark, rows, "key string, at timestamp_ntz, expected timestamp_ntz"
    )
    sessions_df = timeline.with_session_start(
        events_df, ["key"], "at", timedelta(seconds=10), "start"
    )
    assert sorted_rows(sessions_df, "key", "at", "start") == rows


def make_edges_df(spark, edges, preserve_locality):
    positions = (
        range(len(edges))
        if preserve_locality
        else random.Random(0).sample(range(len(edges)), len(edges))
    )
    rows = [(*edge, position) for edge, position in zip(edges, positions, strict=True)]
    return checkpoint_to_storage(
        create_literal_df(spark, rows, "cost long, a long, b long, place long")
    )


@pytest.mark.parametrize(("length", "well_placed"), [(2_000, True), (24, False)])
def test_connected_components_of_long_chains(spark, length, well_placed):
    node_ids = random.Random(2).sample(range(10**6), 2 * length)
    chains = [node_ids[:length], node_ids[length:]]
    edges = [
        (0, a, b) for chain in chains for a, b in zip(chain, chain[1:], strict=False)
    ]
    components_df = graphs.connected_components(
        make_edges_df(spark, edges, well_placed)
    )
    assert row_multiset(components_df) == Counter(
        (node, min(chain)) for chain in chains for node in chain
    )


@pytest.mark.parametrize(
    ("shape", "block_edges"),
    [
        ("rising chain", graphs.BLOCK_EDGES),
        ("rising chain", 150),
        ("tangle", graphs.BLOCK_EDGES),
        ("tangle", 5),
    ],
)
def test_greedy_matching_equals_sequential_algorithm(spark, shape, block_edges):
    rng = random.Random(4)
    if shape == "rising chain":
        edges = [(i, i, i + 1) for i in range(500)]
    else:
        edges = [
            (rng.randrange(3), a, b)
            for a in range(12)
            for b in range(12, 24)
            if rng.random() < 0.3
        ]
    matched_nodes, expected = set(), []
    for cost, a, b in sorted(edges):
        if not {a, b} & matched_nodes:
            matched_nodes |= {a, b}
            expected.append((a, b, cost))
    matching_df = graphs.greedy_matching(
        make_edges_df(spark, edges, shape == "rising chain"), block_edges
    )
    assert sorted_rows(matching_df) == sorted(expected)


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_cluster_requires_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/shared"})
    )
    assert checkpoint_dirs == ["/shared"]
