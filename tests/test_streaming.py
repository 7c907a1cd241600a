"""Tests for the streaming jobs with out-of-order data and injected failures."""

from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    AS_OF,
    LOADED_AT,
    NOON,
    row_multiset,
    make_log_entry,
    make_feeds,
    sorted_rows,
    run_sql,
    trade,
    write_dataset,
    write_table,
)
from tieout import Comparison, Dataset
from tieout.jobs.comparing import StagedChange
from tieout.jobs.desk import bootstrap_log
from tieout.jobs.intake import stage_history
from tieout.jobs.publishing import refresh_breaks, refresh_summary
from tieout.operators import reports, staging
from tieout.queries.catalog import build_reference_sql
from tieout.settings import BROADCAST_BYTES, overridden
from tieout.sources import tables
from tieout.sources.tables import KeyedTable, Table
from tieout.streaming import deadlines, intake
from tieout.streaming.comparison import start_staging_stream, refresh_half_hour_rates
from tieout.streaming.desk import start_actions_stream
from tieout.streaming.replay import replay, replay_feeds


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a stream's start function to fail once, right after a given write in its second micro-batch, then restart."""
    failed_tags = []

    def inject_failure(
        start_stream: Callable, table_class: type, method_name: str
    ) -> Callable:
        original_write = getattr(table_class, method_name)

        def write_then_fail_once(table, df, tag="", **options):
            original_write(table, df, tag, **options)
            if tag.endswith("-1") and not failed_tags:
                failed_tags.append(tag)
                raise OSError("lost the connection")

        def start_with_retry(*streams):
            query = start_stream(*streams)
            try:
                query.awaitTermination()
            except StreamingQueryException:
                return start_stream(*streams)
            return query

        monkeypatch.setattr(table_class, method_name, write_then_fail_once)
        return start_with_retry

    yield inject_failure
    assert failed_tags


def assert_matches_sql(df, data_dir, query_name):
    expected = run_sql(data_dir, build_reference_sql(query_name))
    assert row_multiset(df, *expected.column_names) == row_multiset(expected)


@pytest.mark.usefixtures("either_route")
def test_reports_match_sql_with_out_of_order_feeds(spark, warehouse, awkward, crashing):
    def start_stream(raw_feeds):
        return start_staging_stream(
            raw_feeds, warehouse, [refresh_breaks, refresh_half_hour_rates]
        )

    replay_feeds(
        Dataset(spark, awkward).raw_feeds(),
        crashing(start_stream, KeyedTable, "upsert"),
        deliveries=2,
    )
    assert_matches_sql(warehouse.staged_feeds().stacked(), awkward, "staged_trades")
    assert_matches_sql(warehouse.break_report.read(), awkward, "break_report")
    assert_matches_sql(
        warehouse.half_hour_rates.read(), awkward, "stream_match_rate_windows"
    )


def test_reports_match_sql_after_mid_stream_auto_compaction(
    spark, warehouse, awkward, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)
    refresh_callbacks = [refresh_breaks, lambda change: refresh_summary(change, AS_OF)]
    replay_feeds(
        Dataset(spark, awkward).raw_feeds(),
        lambda streams: start_staging_stream(streams, warehouse, refresh_callbacks),
        deliveries=4,
    )
    assert warehouse.staged["broker"].expired_folders()
    assert warehouse.break_report.expired_folders()
    assert_matches_sql(warehouse.staged_feeds().stacked(), awkward, "staged_trades")
    assert_matches_sql(warehouse.break_report.read(), awkward, "break_report")
    assert_matches_sql(warehouse.summary.read(), awkward, "match_summary")


@pytest.mark.parametrize(("limit", "history_reads"), [(20_000, 1), (1_000, 2)])
def test_large_batch_scans_history_once_if_partitioned_ids_fit_in_task_memory(
    spark, warehouse, staged_reads, limit, history_reads
):
    for tag, id_range in (("history", range(1_500)), ("batch", range(1_400, 2_600))):
        rows = [trade(f"t{i}") for i in id_range]
        for source, cleaned_df in staging.clean(make_feeds(spark, rows, rows)).items():
            warehouse.staged[source].upsert(cleaned_df, tag)
    with overridden(spark, {BROADCAST_BYTES: str(limit)}):
        assert StagedChange(warehouse, "batch").known_trades().count() == 100
    assert staged_reads.value == 2 * (1_200 + history_reads * 1_500)


def test_batches_too_large_to_broadcast_handle_duplicates_late_rows_and_corrections(
    spark, warehouse, tmp_path
):
    next_day = LOADED_AT + timedelta(days=1)
    matched_trades = [
        trade(f"t{i}", loaded=next_day if i % 2 else LOADED_AT) for i in range(2_400)
    ]
    # The blank trade IDs and the row with a null ingestion timestamp are synthetic edge cases.
    broker_trades = [
        trade("late"),
        *[trade("", "11")] * 2,
        trade("t0", "12", loaded=next_day),
        trade("t2", "12", loaded=None),
    ]
    exchange_trades = [
        trade("late", loaded=next_day),
        *[trade("", loaded=next_day)] * 3,
        trade("t4", "0", loaded=next_day),
        trade(" "),
    ]
    data_dir = write_dataset(
        tmp_path / "in",
        raw_broker_trades=matched_trades + broker_trades,
        raw_exchange_trades=matched_trades + exchange_trades,
    )
    raw_feeds = Dataset(spark, data_dir).raw_feeds()
    with overridden(spark, {BROADCAST_BYTES: "20000"}):
        replay_feeds(
            raw_feeds,
            lambda streams: start_staging_stream(streams, warehouse, [refresh_breaks]),
            "ingested_at",
        )
    assert row_multiset(warehouse.break_report.read(), "trade_id") == {
        ("",): 6,
        (" ",): 1,
        ("t0",): 1,
    }
    assert_matches_sql(warehouse.break_report.read(), data_dir, "break_report")


def test_running_stream_retracts_break_when_counterpart_arrives(
    spark, warehouse, tmp_path
):
    write_table(
        tmp_path / "raw_broker_trades.parquet" / "1.parquet",
        "raw_broker_trades",
        [trade("a")],
    )
    write_table(
        tmp_path / "raw_exchange_trades.parquet" / "1.parquet",
        "raw_exchange_trades",
        [],
    )
    write_table(tmp_path / "late.parquet", "raw_exchange_trades", [trade("a")])
    raw_feeds = Dataset(spark, str(tmp_path)).as_streams().raw_feeds()
    query = start_staging_stream(
        raw_feeds, warehouse, [refresh_breaks], every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert sorted_rows(warehouse.break_report.read(), "break_type") == [
            ("MISSING_FROM_EXCHANGE",)
        ]
        (tmp_path / "raw_exchange_trades.parquet" / "2.parquet").hardlink_to(
            tmp_path / "late.parquet"
        )
        query.processAllAvailable()
        assert warehouse.break_report.read().isEmpty()
    finally:
        query.stop()


def test_report_and_rates_include_load_staged_between_micro_batches(
    spark, warehouse, tmp_path
):
    def run_micro_batch(day, trade_id):
        for table_name in ("raw_broker_trades", "raw_exchange_trades"):
            rows = [trade(trade_id, loaded=LOADED_AT + timedelta(day))]
            write_table(
                tmp_path / f"{table_name}.parquet" / f"{day}.parquet", table_name, rows
            )
        streams = Dataset(spark, str(tmp_path)).as_streams()
        start_staging_stream(
            streams.raw_feeds(), warehouse, [refresh_breaks, refresh_half_hour_rates]
        ).awaitTermination()

    run_micro_batch(0, "a")
    stage_history(
        warehouse,
        make_feeds(
            spark,
            [trade(trade_id, loaded=LOADED_AT + timedelta(1)) for trade_id in "bc"],
        ),
    )
    run_micro_batch(2, "b")
    assert sorted_rows(
        warehouse.half_hour_rates.read(), "total_trades", "matched_count"
    ) == [(3, 2)]
    assert sorted_rows(warehouse.break_report.read(), "trade_id") == [("c",)]


def test_detects_feed_gaps_with_per_row_ingestion_timestamps(spark, warehouse):
    minute_offsets = [*range(-3_000, -2_000, 7), -1_285, -564, -20, 10, 900]
    raw_feeds = make_feeds(
        spark,
        [
            trade("a", loaded=AS_OF + timedelta(minutes=offset))
            for offset in minute_offsets
        ],
    )
    replay_feeds(
        raw_feeds,
        lambda streams: intake.monitor_feed_gaps(streams, warehouse, lambda: AS_OF),
        deliveries=2,
    )
    gaps = sorted_rows(warehouse.feed_gaps.read(), "gap_start", "gap_end")
    assert [[(ts - AS_OF) / timedelta(minutes=1) for ts in gap] for gap in gaps] == [
        [-2_006, -1_285],
        [-1_285, -564],
    ]


def test_each_line_is_landed_or_rejected_exactly_once(
    spark, warehouse, awkward, crashing
):
    lines_df = Dataset(spark, awkward).inbound_lines()
    replay(
        lines_df,
        crashing(
            lambda stream: intake.start_landing_stream(
                stream, warehouse, lambda: AS_OF
            ),
            Table,
            "append",
        ),
    )
    landed_df = warehouse.landed_feeds().stacked()
    rejected_df = warehouse.rejected_lines.read()
    assert row_multiset(landed_df, "line_id") + row_multiset(
        rejected_df, "line_id"
    ) == row_multiset(lines_df, "line_id")
    assert_matches_sql(rejected_df, awkward, "inbound_violations")


def test_control_totals_deduplicate_across_micro_batches(
    spark, warehouse, awkward, crashing
):
    start_stream = crashing(
        lambda streams: intake.start_control_totals_stream(streams, warehouse),
        KeyedTable,
        "upsert",
    )
    replay_feeds(Dataset(spark, awkward).raw_feeds(), start_stream)
    assert_matches_sql(
        warehouse.control_totals.read(), awkward, "stream_control_totals"
    )
    assert any(Path(warehouse.stream_state("control_totals")).rglob("*.changelog"))


def test_replayed_micro_batch_applies_actions_exactly_once(
    spark, warehouse, awkward, crashing
):
    inputs = Dataset(spark, awkward)
    warehouse.break_report.replace(
        reports.break_report(Comparison.of_raw(inputs.raw_feeds()).outcomes())
    )
    bootstrap_log(warehouse, inputs.resolution_log)
    start_stream = crashing(
        lambda actions: start_actions_stream(actions, warehouse), KeyedTable, "upsert"
    )
    replay(inputs.actions(), start_stream, in_order_of="acted_at", deliveries=2)
    assert_matches_sql(warehouse.resolution_log.read(), awkward, "apply_break_actions")


def test_notice_is_emitted_after_deadline_and_updated_by_late_counterpart(
    spark, warehouse, tmp_path
):
    def run_micro_batch(hours, broker_ids, exchange_ids):
        for source, trade_ids in (("broker", broker_ids), ("exchange", exchange_ids)):
            table_name = f"raw_{source}_trades"
            rows = [
                trade(trade_id, loaded=LOADED_AT + timedelta(hours=hours))
                for trade_id in trade_ids
            ]
            write_table(
                tmp_path / f"{table_name}.parquet" / f"{hours}.parquet",
                table_name,
                rows,
            )
        streams = Dataset(spark, str(tmp_path)).as_streams()
        deadlines.monitor_counterparts(
            streams.raw_feeds(), warehouse
        ).awaitTermination()
        return sorted_rows(
            warehouse.counterpart_notices.read(), "trade_id", "counterpart_seen"
        )

    assert run_micro_batch(0, ["late", "punctual"], []) == []
    assert run_micro_batch(4, [], ["punctual"]) == []
    assert run_micro_batch(5, ["other"], ["other"]) == [("late", None)]
    assert run_micro_batch(6, ["late"], ["late"]) == [
        ("late", LOADED_AT + timedelta(hours=6))
    ]


def test_sla_monitor_uses_latest_log_entry_version_in_micro_batch(
    spark, warehouse, tmp_path
):
    log_entries = [
        make_log_entry(1, status="RESOLVED", resolved=NOON),
        make_log_entry(1),
        make_log_entry(2),
        make_log_entry(2),
        make_log_entry(2, priority="LOW"),
    ]
    write_table(
        tmp_path / "break_resolutions.parquet" / "1.parquet",
        "break_resolutions",
        log_entries,
    )
    stream = Dataset(spark, str(tmp_path)).as_streams().resolution_log()
    deadlines.monitor_sla(
        stream, warehouse, lambda: NOON + timedelta(days=9)
    ).awaitTermination()
    assert sorted_rows(warehouse.sla_notices.read(), "break_id", "priority") == [
        (2, "HIGH")
    ]


def test_detects_sla_breach_between_micro_batches(spark, warehouse, tmp_path):
    log_entries = [
        make_log_entry(1),
        make_log_entry(2, priority="MEDIUM"),
        make_log_entry(3, status="RESOLVED", resolved=NOON),
    ]
    write_table(
        tmp_path / "break_resolutions.parquet" / "1.parquet",
        "break_resolutions",
        log_entries,
    )
    stream = Dataset(spark, str(tmp_path)).as_streams().resolution_log()
    deadlines.monitor_sla(
        stream, warehouse, lambda: NOON + timedelta(hours=5)
    ).awaitTermination()
    assert sorted_rows(warehouse.sla_notices.read(), "break_id") == [(1,)]
    for _ in range(2):
        deadlines.sla_watch(warehouse).release_due(NOON + timedelta(hours=25))
    assert sorted_rows(warehouse.sla_notices.read(), "break_id") == [(1,), (2,)]
