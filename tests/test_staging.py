"""Tests for incremental staging and the bucketed staging tables."""

import os
import re
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LOADED_AT,
    row_multiset,
    make_feeds,
    final_plan,
    max_partition_rows,
    sorted_rows,
    make_raw_trades_df,
    trade,
)
from tieout import Comparison, Dataset, Warehouse
from tieout.functions.clock import timestamp_lit
from tieout.jobs import intake
from tieout.jobs.comparing import compare_staged, get_trade_versions
from tieout.operators import staging
from tieout.plans.lineage import checkpoint_to_storage
from tieout.schemas import STAGED_TRADES
from tieout.settings import BROADCAST_BYTES, STAGED_BUCKETS, overridden

LATER = LOADED_AT + timedelta(days=1)
EARLIER = LOADED_AT - timedelta(days=1)


def stage(warehouse, *trades):
    intake.stage_new_loads(
        warehouse, "broker", make_raw_trades_df(warehouse.spark, trades)
    )
    return [
        (trade_id, int(price))
        for trade_id, price in sorted_rows(
            warehouse.staged["broker"].read(), "trade_id", "price"
        )
    ]


@pytest.mark.parametrize(
    ("incoming", "expected"),
    [
        pytest.param(
            [trade("B", loaded=LATER)], [("A", 10), ("B", 10)], id="new trade"
        ),
        pytest.param([trade("A", "11", loaded=LATER)], [("A", 11)], id="correction"),
        pytest.param(
            [trade("A", "11", 0, loaded=LATER)], [("A", 10)], id="invalid correction"
        ),
        pytest.param(
            [trade("B", loaded=ts) for ts in (LOADED_AT, EARLIER, None)],
            [("A", 10)],
            id="not newer",
        ),
        pytest.param(
            [trade("B", loaded=LATER)] * 2,
            [("A", 10), ("B", 10), ("B", 10)],
            id="repeat in one load",
        ),
    ],
)
def test_incremental_run_upserts_only_newer_valid_rows(warehouse, incoming, expected):
    stage(warehouse, trade("A"))
    assert stage(warehouse, *incoming) == expected


def test_stages_all_loads_into_empty_table(warehouse):
    assert stage(warehouse) == []
    assert stage(
        warehouse, trade("A", loaded=EARLIER), trade("A", "11"), trade("B")
    ) == [("A", 11), ("B", 10)]


def test_rerun_writes_nothing(warehouse):
    assert stage(warehouse, trade("A")) == stage(warehouse, trade("A"))
    assert len(list(Path(warehouse.staged["broker"].path).iterdir())) == 1


@pytest.mark.parametrize(
    "spelled", [os.path.relpath, "file://{}/".format], ids=["relative", "with a scheme"]
)
def test_equivalent_paths_resolve_to_same_warehouse(spark, tmp_path, spelled):
    warehouse_dir = str(tmp_path / "it's 100% ours")
    assert stage(Warehouse(spark, spelled(warehouse_dir)), trade("A")) == [("A", 10)]
    assert stage(Warehouse(spark, warehouse_dir), trade("B", loaded=LATER)) == [
        ("A", 10),
        ("B", 10),
    ]


def test_standardise_trims_only_spaces_and_preserves_trade_id(spark):
    cleaned_df = staging.standardise(
        make_raw_trades_df(spark, [trade(" a ", symbol=" é\t ", side=" sell")]),
        "broker",
    )
    assert sorted_rows(cleaned_df, "trade_id", "symbol", "side", "source") == [
        (" a ", "É\t", "SELL", "broker")
    ]


def test_full_refresh_keeps_all_versions_until_next_load(spark, warehouse):
    table = warehouse.staged["broker"]
    history = [
        trade(trade_id, price, loaded=loaded_at)
        for trade_id in "AB"
        for price, loaded_at in (("8", None), ("9", LOADED_AT))
    ]
    table.replace_as_one_batch(
        staging.standardise(make_raw_trades_df(spark, history), "broker")
    )
    expected = [("A", 11), ("B", 8), ("B", 9)]
    assert stage(warehouse, trade("A", "11", loaded=LATER)) == expected
    table.compact()
    assert stage(warehouse) == expected


@pytest.mark.usefixtures("either_route")
def test_result_is_independent_of_batching_bucket_count_and_compaction(
    spark, warehouse, awkward
):
    raw_feeds = Dataset(spark, awkward).raw_feeds()
    load_times = sorted(
        {ts for (ts,) in row_multiset(raw_feeds.broker, "ingested_at") if ts}
    )
    for cutoff in (load_times[2], load_times[5], load_times[-1]):
        intake.stage_history(
            warehouse,
            raw_feeds.map(
                lambda df, ts=cutoff: df.filter(df.ingested_at <= timestamp_lit(ts))
            ),
        )
    with overridden(spark, {STAGED_BUCKETS: "3"}):
        warehouse.staged["exchange"].compact()

    assert row_multiset(warehouse.staged_feeds().stacked()) == row_multiset(
        staging.stage(raw_feeds), *STAGED_TRADES.names
    )
    assert row_multiset(compare_staged(warehouse).outcomes()) == row_multiset(
        Comparison.of_raw(raw_feeds).outcomes()
    )
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_comparison_shuffles_new_loads_but_not_history(spark, warehouse):
    history = [trade(f"t{i}") for i in range(50)]
    intake.stage_history(warehouse, make_feeds(spark, history, history))
    assert "Exchange" not in final_plan(compare_staged(warehouse).outcomes())

    intake.stage_history(
        warehouse,
        make_feeds(
            spark, [trade("t1", "11", loaded=LATER)], [trade("new", loaded=LATER)]
        ),
    )
    outcomes_df = compare_staged(warehouse).outcomes()
    plan = final_plan(outcomes_df)
    assert plan.count("Bucketed: true") == 2
    assert (
        re.findall(r"Exchange hashpartitioning\(.*?\), (\w+)", plan)
        == ["REPARTITION_BY_NUM"] * 2
    )
    assert sorted_rows(
        outcomes_df.filter("outcome != 'MATCHED'"), "trade_id", "exposure"
    ) == [
        ("new", Decimal(1000)),
        ("t1", Decimal(100)),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_does_not_trigger_history_shuffle(spark, warehouse):
    history = [trade(f"t{i}") for i in range(50)]
    intake.stage_history(
        warehouse, make_feeds(spark, history + [trade("flood")] * 20, history)
    )
    intake.stage_history(
        warehouse,
        make_feeds(
            spark, [trade("t1", "11", loaded=LATER)], [trade("new", loaded=LATER)]
        ),
    )
    plan = final_plan(compare_staged(warehouse).outcomes())
    assert (
        re.findall(r"Exchange hashpartitioning\(.*?\), (\w+)", plan)
        == ["REPARTITION_BY_NUM"] * 2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_does_not_skew_buckets(spark, warehouse):
    rows = [trade("flood" if i % 3 == 0 else f"t{i}", at=i) for i in range(3_000)]
    intake.stage_new_loads(
        warehouse, "broker", make_raw_trades_df(spark, rows).repartition(8)
    )
    assert max_partition_rows(warehouse.staged["broker"].read()) < 600


def test_join_fanout_of_moderately_frequent_key_is_spread_across_partitions(
    spark, warehouse
):
    rows = [trade("both", at=second) for second in range(3_000)]
    intake.stage_history(warehouse, make_feeds(spark, rows, rows))
    assert (
        max_partition_rows(compare_staged(warehouse).outcomes().select("traded_at"))
        < 3_000_000
    )


def test_staging_reads_only_new_landing_directories(spark, warehouse):
    for day, trade_id in enumerate("abc"):
        intake.land_trades(
            warehouse,
            "broker",
            make_raw_trades_df(spark, [trade(trade_id)]),
            LOADED_AT + timedelta(days=day),
        )
        intake.stage_new_loads(warehouse, "broker")
        for file in Path(warehouse.landing["broker"].path).glob("*/*.parquet"):
            file.write_bytes(b"made unreadable for the test")
    assert sorted_rows(warehouse.staged["broker"].read(), "trade_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_large_batch_version_lookup_avoids_sort_and_partition_skew(spark, warehouse):
    rows = [trade("flood" if i % 3 == 0 else f"t{i}", at=i) for i in range(6_000)]
    table = warehouse.staged["broker"]
    table.upsert(
        staging.standardise(make_raw_trades_df(spark, rows).repartition(8), "broker")
    )
    large_batch_conf = {
        BROADCAST_BYTES: "50000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, large_batch_conf):
        trade_ids_df = checkpoint_to_storage(
            make_raw_trades_df(spark, rows[:3_000]).select("trade_id").distinct()
        )
        versions_df = get_trade_versions([table.versions()], trade_ids_df)
        assert "Sort" not in final_plan(versions_df)
        assert versions_df.count() == 4_000 and max_partition_rows(versions_df) < 1_000


def test_small_batch_version_lookup_prunes_buckets(spark, warehouse):
    stage(warehouse, *(trade(f"t{i}") for i in range(50)))
    for file in Path(warehouse.staged["broker"].path).rglob("*.parquet"):
        if "t7" not in pq.read_table(file)["trade_id"].to_pylist():
            file.write_bytes(b"made unreadable for the test")
    versions_df = get_trade_versions(
        [warehouse.staged["broker"].versions()],
        make_raw_trades_df(spark, [trade("t7")]).select("trade_id"),
    )
    assert sorted_rows(versions_df, "trade_id") == [("t7",)]
