"""Closing a day, and recovering from bad rows and bad loads. The handles are made up for the tests."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    AS_OF,
    LOADED_AT,
    NOON,
    row_multiset,
    make_delivery,
    make_feeds,
    make_csv_line,
    sorted_rows,
    make_resolution_log_df,
    trade,
    write_dataset,
)
from tieout import Dataset
from tieout.jobs import day_close, desk, intake, publishing, recovery
from tieout.operators import staging
from tieout.plans.frames import create_literal_df
from tieout.schemas import CHECK_NAME, LISTED_SYMBOLS
from tieout.sources.tables import Table
from tieout.sources.writers import TableBusyError

BAD_LOAD_TIME = LOADED_AT + timedelta(hours=1)
TRADE_ACTIONS = [("old", "ESCALATE"), ("old", "OWN"), ("new00", "OWN")]


def publish(warehouse, raw_feeds):
    intake.stage_history(warehouse, raw_feeds)
    publishing.publish_comparison(warehouse, AS_OF)


def make_symbols_df(spark, *symbols):
    return create_literal_df(spark, [(symbol,) for symbol in symbols], LISTED_SYMBOLS)


def stage_invalid_rows(warehouse):
    """Stage a load with faults that are made up for the tests, and one that mends some trades and spoils another."""
    invalid_trades = [
        trade("", symbol="", side=""),
        trade("no side", side=None),
        *[trade("mended", symbol="XYZ")] * 2,
    ]
    broker_trades = [
        trade("good"),
        trade("spoilt"),
        *invalid_trades,
        *[trade("flood")] * 12,
    ]
    exchange_trades = [
        trade(trade_id) for trade_id in ("good", "spoilt", "no side", "mended", "flood")
    ]
    intake.stage_history(
        warehouse, make_feeds(warehouse.spark, broker_trades, exchange_trades)
    )
    corrections = [
        trade("mended", loaded=BAD_LOAD_TIME),
        trade("spoilt", symbol="XYZ", loaded=BAD_LOAD_TIME),
    ]
    intake.stage_history(
        warehouse,
        make_feeds(
            warehouse.spark, corrections, [trade("no side", loaded=BAD_LOAD_TIME)]
        ),
    )


def list_success_markers(warehouse) -> set[Path]:
    return set(Path(warehouse.folder).rglob("_SUCCESS"))


def fail_once_before_write(monkeypatch, table: Table, job) -> None:
    """Run ``job`` and inject a failure just before it writes to ``table``."""
    original_save = Table._save

    def failing_save(self, df, write):
        if self.path == table.path:
            raise ConnectionError("made up for the test")
        original_save(self, df, write)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_save", failing_save)
        job()


def test_close_day_is_idempotent_after_failure(spark, warehouse, tmp_path, monkeypatch):
    data_dir = write_dataset(
        tmp_path / "in",
        raw_broker_trades=[trade("old")],
        raw_exchange_trades=[trade("old", "10.05")],
        inbound_lines=make_delivery([make_csv_line(f"new{i:02}") for i in range(20)]),
        break_actions=[
            (i, trade_id, action, "ops1", None, NOON)
            for i, (trade_id, action) in enumerate(TRADE_ACTIONS)
        ],
    )
    inputs = Dataset(spark, data_dir)
    publish(warehouse, inputs.raw_feeds())
    fail_once_before_write(
        monkeypatch,
        warehouse.summary,
        lambda: day_close.close_day(inputs, warehouse, AS_OF),
    )
    assert day_close.close_day(inputs, warehouse, AS_OF).count() == 21

    assert sorted_rows(
        warehouse.resolution_log.read(), "trade_id", "resolution_note"
    ) == [("old", "[ESCALATED]")]
    page_columns = (
        "row_no",
        "page_count",
        "selected_rows",
        "trade_id",
        "urgency",
        "sla_status",
        "is_new",
    )
    assert sorted_rows(day_close.read_published_page(warehouse, 2), *page_columns) == [
        (21, 2, 21, "old", "ON_TIME", "BREACHED", False)
    ]
    markers_before = list_success_markers(warehouse)
    day_close.close_day(inputs, warehouse, AS_OF)
    assert list_success_markers(warehouse) == markers_before


def test_store_failed_rows_scans_history_once(spark, warehouse, staged_reads):
    rows = [
        *(trade(f"t{i}") for i in range(20)),
        trade("t0"),
        trade("odd", symbol="XYZ", side="HOLD"),
    ]
    publish(warehouse, make_feeds(spark, rows, rows))
    staged_reads.value = 0
    assert (
        publishing.store_failed_rows(warehouse, make_symbols_df(spark, "ABC")).count()
        == 8
    )
    assert staged_reads.value == 2 * len(rows)


@pytest.mark.usefixtures("either_route")
def test_failed_rows_include_duplicates_and_empty_strings_and_nulls_fail_only_not_null(
    spark, warehouse
):
    stage_invalid_rows(warehouse)
    publishing.publish_comparison(warehouse, AS_OF)
    failed_df = publishing.store_failed_rows(
        warehouse, make_symbols_df(spark, "ABC", "ABC", None)
    )
    assert row_multiset(failed_df, *CHECK_NAME.names, "trade_id", "bad_value") == {
        ("staged_broker", "symbol", "accepted", "", ""): 1,
        ("staged_broker", "symbol", "accepted", "spoilt", "XYZ"): 1,
        ("staged_broker", "side", "accepted", "", ""): 1,
        ("staged_broker", "side", "not_null", "no side", None): 1,
        ("staged_broker", "trade_id", "unique", "flood", "flood"): 12,
    }
    failure_counts = sorted_rows(
        warehouse.check_results.read().filter("NOT passed"), "column_name", "failures"
    )
    assert failure_counts == [("side", 1), ("side", 1), ("symbol", 2), ("trade_id", 1)]


def test_empty_feeds_fail_only_match_rate_not_null_check(spark, warehouse):
    publish(warehouse, make_feeds(spark))
    failed_df = publishing.store_failed_rows(
        warehouse, make_symbols_df(spark), make_feeds(spark)
    )
    assert sorted_rows(failed_df, *CHECK_NAME.names) == [
        ("match_summary", "match_rate", "not_null")
    ]


def test_release_quarantines_whole_trades_and_leaves_staged_tables_intact(
    spark, warehouse, monkeypatch
):
    matched_trades = [trade(f"t{i}") for i in range(10)]
    invalid_trades = [
        trade("twice"),
        trade("twice", "11"),
        trade("odd", symbol="XYZ", side="HOLD"),
    ]
    publish(
        warehouse,
        make_feeds(
            spark,
            [*matched_trades, *invalid_trades, trade("lone")],
            [*matched_trades, trade("twice"), trade("odd")],
        ),
    )

    def run_release():
        return recovery.quarantine_and_release(
            warehouse, create_literal_df(spark, [("ABC",)], LISTED_SYMBOLS), AS_OF
        )

    fail_once_before_write(monkeypatch, warehouse.summary, run_release)
    metric_columns = (
        "total_trades",
        "held_ids",
        "held_rows",
        "held_breaks",
        "failed_checks",
        "alert_level",
    )
    assert sorted_rows(run_release(), *metric_columns) == [
        (11, 2, 5, 1, 0, "Breaks Detected")
    ]
    quarantined_rows = row_multiset(warehouse.quarantine.read(), "trade_id", "reasons")
    assert quarantined_rows == {
        ("twice", "REPEATED"): 3,
        ("odd", "BAD_SIDE,UNLISTED_SYMBOL"): 2,
    }
    assert sorted_rows(warehouse.break_report.read(), "trade_id") == [("lone",)]
    assert (
        warehouse.alerts.read().count() == 1
        and warehouse.staged_feeds().stacked().count() == 26
    )
    markers_before = list_success_markers(warehouse)
    assert (
        run_release().count() == 1 and list_success_markers(warehouse) == markers_before
    )


def test_release_scans_history_at_most_once_each_to_validate_quarantine_and_compare(
    spark, warehouse, staged_reads
):
    rows = [
        *(trade(f"t{i}") for i in range(20)),
        trade("t0"),
        trade("odd", symbol="XYZ", side="HOLD"),
    ]
    intake.stage_history(warehouse, make_feeds(spark, rows, rows))
    release_df = recovery.quarantine_and_release(
        warehouse, make_symbols_df(spark, "ABC"), AS_OF
    )
    assert sorted_rows(release_df, "total_trades", "held_rows") == [(19, 6)]
    assert 0 < staged_reads.value <= 3 * 2 * len(rows)


@pytest.mark.usefixtures("either_route")
def test_release_quarantines_only_current_rows_with_nulls_empty_strings_and_duplicates(
    spark, warehouse
):
    stage_invalid_rows(warehouse)
    release_df = recovery.quarantine_and_release(
        warehouse, make_symbols_df(spark, "ABC", "ABC", None), AS_OF
    )
    assert sorted_rows(
        release_df, "total_trades", "held_ids", "held_breaks", "failed_checks"
    ) == [(2, 4, 1, 0)]
    assert row_multiset(
        warehouse.quarantine.read(), "trade_id", "source", "ingested_at", "reasons"
    ) == {
        ("", "broker", LOADED_AT, "BAD_SIDE,UNLISTED_SYMBOL"): 1,
        ("no side", "broker", LOADED_AT, "BAD_SIDE"): 1,
        ("no side", "exchange", BAD_LOAD_TIME, "BAD_SIDE"): 1,
        ("spoilt", "broker", BAD_LOAD_TIME, "UNLISTED_SYMBOL"): 1,
        ("spoilt", "exchange", LOADED_AT, "UNLISTED_SYMBOL"): 1,
        ("flood", "broker", LOADED_AT, "REPEATED"): 12,
        ("flood", "exchange", LOADED_AT, "REPEATED"): 1,
    }


def test_failed_check_on_released_row_suppresses_alert(spark, warehouse):
    rows = [trade("a"), trade("free", "0"), trade("odd", "0", side="HOLD")]
    for source, raw_df in make_feeds(spark, rows, rows).items():
        warehouse.staged[source].replace(staging.standardise(raw_df, source))
    release_df = recovery.quarantine_and_release(
        warehouse, make_symbols_df(spark, "ABC"), AS_OF
    )
    assert sorted_rows(release_df, "held_ids", "failed_checks", "alert_level") == [
        (1, 2, None)
    ]
    failed_checks = sorted_rows(
        warehouse.check_results.read().filter("NOT passed"),
        "relation_name",
        "column_name",
        "failures",
    )
    assert failed_checks == [
        ("staged_broker", "price", 1),
        ("staged_exchange", "price", 1),
    ]
    assert not warehouse.alerts.exists()


def test_release_of_empty_feeds_quarantines_nothing_and_runs_all_checks(
    spark, warehouse
):
    intake.stage_history(warehouse, make_feeds(spark))
    release_df = recovery.quarantine_and_release(
        warehouse, make_symbols_df(spark), AS_OF
    )
    assert sorted_rows(
        release_df, "total_trades", "held_ids", "held_rows", "held_breaks"
    ) == [(0, 0, 0, 0)]
    assert warehouse.check_results.read().count() == 56


def test_load_is_rolled_back_after_compaction_and_not_restaged(
    spark, warehouse, monkeypatch
):
    bad_load = [
        trade("a", "99", loaded=BAD_LOAD_TIME),
        trade("b", loaded=BAD_LOAD_TIME),
        trade("c", "0", loaded=BAD_LOAD_TIME),
    ]
    raw_feeds = make_feeds(spark, [trade("a"), *bad_load], [trade("a")])
    intake.stage_history(warehouse, make_feeds(spark, [trade("a")]))
    publish(warehouse, raw_feeds)
    warehouse.staged["broker"].compact()

    def roll_back(loaded_at=BAD_LOAD_TIME):
        return sorted_rows(
            recovery.back_out_load(
                warehouse, "broker", loaded_at, AS_OF, raw_feeds.broker
            )
        )

    fail_once_before_write(monkeypatch, warehouse.back_out_effects, roll_back)
    expected_effects = [
        ("a", "RESTORED", LOADED_AT, 1, 1, 0),
        ("b", "REMOVED", None, 0, 1, 0),
    ]
    assert roll_back() == expected_effects
    assert sorted_rows(warehouse.summary.read(), "total_trades", "total_breaks") == [
        (1, 0)
    ]
    assert sorted_rows(warehouse.withdrawn_trades.read(), "trade_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]

    markers_before = list_success_markers(warehouse)
    intake.stage_history(warehouse, raw_feeds)
    assert roll_back() == expected_effects and roll_back(NOON) == []
    assert list_success_markers(warehouse) == markers_before


def test_concurrent_actions_get_unique_break_ids(spark, warehouse):
    publish(warehouse, make_feeds(spark, [trade("a"), trade("b")]))
    desk.bootstrap_log(warehouse, lambda: make_resolution_log_df(spark))

    def take_ownership(trade_id):
        return desk.submit_action(
            warehouse, desk.Action(trade_id, "OWN", AS_OF, "ops1"), trade_id
        )

    with ThreadPoolExecutor() as pool:
        errors = [
            future.exception()
            for future in [pool.submit(take_ownership, trade_id) for trade_id in "ab"]
        ]
    assert None in errors and all(
        error is None or isinstance(error, TableBusyError) for error in errors
    )
    assert [take_ownership("a"), take_ownership("b")] == ["INSERTED", "INSERTED"]
    assert sorted_rows(warehouse.resolution_log.read(), "break_id") == [(1,), (2,)]
