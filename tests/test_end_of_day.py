"""Tests for the weekday end-of-day job across multiple days, including interrupted and failed runs."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    AS_OF,
    row_multiset,
    make_delivery,
    make_log_entry,
    make_csv_line,
    make_inbound_lines_df,
    sorted_rows,
    trade,
    write_dataset,
)
from tieout import Dataset, Warehouse
from tieout.jobs import intake, publishing
from tieout.jobs.comparing import compare_staged
from tieout.jobs.end_of_day import STEPS, run_end_of_day
from tieout.operators import reports
from tieout.sources.warehouse import OutOfOrderError

MATCHING_LINES = [make_csv_line(f"t{number}") for number in range(30)]


def make_daily_dataset(
    spark, folder: Path, broker_lines: list[str], exchange_lines: list[str]
) -> Dataset:
    dataset_path = write_dataset(
        folder,
        raw_broker_trades=[trade("old")],
        raw_exchange_trades=[trade("old")],
        inbound_lines=make_delivery(broker_lines, exchange_lines),
        break_resolutions=[make_log_entry(1, "old")],
        listed_symbols=[("ABC",)],
    )
    return Dataset(spark, dataset_path)


def stored_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.folder).rglob("*"))


def test_late_arriving_counterpart_clears_break_next_day(spark, warehouse, tmp_path):
    first_run = run_end_of_day(
        make_daily_dataset(
            spark,
            tmp_path / "1",
            [*MATCHING_LINES, make_csv_line("late")],
            MATCHING_LINES,
        ),
        warehouse,
        AS_OF,
    ).first()
    assert (first_run.total_breaks, first_run.sla_breached, first_run.alert_level) == (
        1,
        1,
        "Breaks Detected",
    )

    next_day = AS_OF + timedelta(days=1)
    second_run = run_end_of_day(
        make_daily_dataset(spark, tmp_path / "2", [], [make_csv_line("late")]),
        warehouse,
        next_day,
    ).first()
    assert (
        second_run.matched_count,
        second_run.broker_freshness,
        second_run.succeeded,
    ) == (31, "error", True)
    assert warehouse.break_report.read().isEmpty()

    payloads = [
        json.loads(path.read_text())
        for path in sorted(Path(warehouse.alerts.path).glob("*/*.json"))
    ]
    assert [payload["text"].partition(":")[0] for payload in payloads] == [
        "Breaks Detected",
        "All Clear",
    ]


def test_failed_check_suppresses_alert_but_publishes_reports(
    spark, warehouse, tmp_path
):
    run_record = run_end_of_day(
        make_daily_dataset(
            spark,
            tmp_path,
            [*MATCHING_LINES, make_csv_line("t0", "11")],
            MATCHING_LINES,
        ),
        warehouse,
        AS_OF,
    ).first()
    assert (run_record.succeeded, run_record.failed_checks, run_record.alert_level) == (
        False,
        1,
        None,
    )
    failed_checks_df = warehouse.check_results.read().filter("NOT passed")
    assert sorted_rows(failed_checks_df, "relation_name", "check_kind") == [
        ("staged_broker", "unique")
    ]
    assert sorted_rows(warehouse.break_report.read(), "trade_id") == [("t0",)]
    assert not warehouse.alerts.exists()


def test_resuming_after_crash_in_every_step_matches_uninterrupted_run(
    spark, warehouse, tmp_path
):
    inputs = make_daily_dataset(
        spark,
        tmp_path / "in",
        [*MATCHING_LINES, make_csv_line("old", "12")],
        MATCHING_LINES,
    )
    baseline = Warehouse(spark, str(tmp_path / "unbroken"))
    for target_warehouse in (warehouse, baseline):
        intake.stage_history(target_warehouse, inputs.raw_feeds())
    expected = row_multiset(run_end_of_day(inputs, baseline, AS_OF))

    interrupted_tables = set()
    for step in STEPS:
        files_before = stored_files(warehouse)
        run_end_of_day(inputs, Warehouse(spark, warehouse.folder), AS_OF, until=step)
        # Delete the _SUCCESS marker to simulate a crash just before the commit.
        for marker in stored_files(warehouse) - files_before:
            if (
                marker.name == "_SUCCESS"
                and marker.parents[1] not in interrupted_tables
            ):
                interrupted_tables.add(marker.parents[1])
                marker.unlink()
    assert row_multiset(run_end_of_day(inputs, warehouse, AS_OF)) == expected
    for table in interrupted_tables:
        assert row_multiset(warehouse.tables()[table.name].read()) == row_multiset(
            baseline.tables()[table.name].read()
        )

    files_after_run = stored_files(warehouse)
    assert row_multiset(run_end_of_day(inputs, warehouse, AS_OF)) == expected
    assert stored_files(warehouse) == files_after_run


def test_next_run_processes_load_from_abandoned_run(spark, warehouse, tmp_path):
    abandoned_inputs = make_daily_dataset(
        spark, tmp_path / "1", [make_csv_line("a")], [make_csv_line("a")]
    )
    run_end_of_day(abandoned_inputs, warehouse, AS_OF, until="stage_broker")
    run_record = run_end_of_day(
        make_daily_dataset(spark, tmp_path / "2", MATCHING_LINES, MATCHING_LINES),
        warehouse,
        AS_OF + timedelta(days=1),
    ).first()
    assert (run_record.matched_count, run_record.total_breaks) == (31, 0)
    with pytest.raises(OutOfOrderError, match="later than"):
        run_end_of_day(abandoned_inputs, warehouse, AS_OF)


def test_completed_run_aggregates_matched_pairs_and_rejects_different_delivery(
    spark, warehouse, tmp_path
):
    run_end_of_day(
        make_daily_dataset(
            spark,
            tmp_path / "1",
            [*MATCHING_LINES, make_csv_line("lone")],
            MATCHING_LINES,
        ),
        warehouse,
        AS_OF,
    )
    assert sorted_rows(warehouse.outcomes.read(), "trade_id", "pairs") == [
        ("", 30),
        ("lone", 1),
    ]
    with pytest.raises(intake.LoadTimestampConflictError):
        run_end_of_day(
            make_daily_dataset(spark, tmp_path / "2", [make_csv_line("more")], []),
            warehouse,
            AS_OF,
        )


def test_merge_includes_staged_but_unpublished_load(spark, warehouse, tmp_path):
    run_end_of_day(
        make_daily_dataset(spark, tmp_path / "1", MATCHING_LINES, MATCHING_LINES),
        warehouse,
        AS_OF,
        until="summary",
    )
    unpublished_inputs = make_daily_dataset(
        spark, tmp_path / "2", [make_csv_line("b")], []
    )
    run_end_of_day(
        unpublished_inputs, warehouse, AS_OF + timedelta(days=1), until="stage_broker"
    )
    changes_df = publishing.merge_load(
        warehouse,
        make_inbound_lines_df(spark, make_delivery([make_csv_line("c")])),
        AS_OF + timedelta(days=2),
    )
    assert (
        sorted_rows(changes_df, "trade_id")
        == sorted_rows(warehouse.break_report.read(), "trade_id")
        == [("b",), ("c",)]
    )
    assert sorted_rows(warehouse.summary.read(), "total_breaks") == [(2,)]


def test_unknown_step_is_rejected(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="unknown step"):
        run_end_of_day(Dataset(spark, str(tmp_path)), warehouse, AS_OF, until="lunch")


def test_merge_matches_full_rebuild_and_is_idempotent(spark, warehouse, awkward):
    inputs = Dataset(spark, awkward)
    intake.stage_history(warehouse, inputs.raw_feeds())
    publishing.publish_comparison(warehouse, AS_OF)
    changes = row_multiset(
        publishing.merge_load(warehouse, inputs.inbound_lines(), AS_OF)
    )
    assert changes
    assert row_multiset(warehouse.break_report.read()) == row_multiset(
        reports.break_report(compare_staged(warehouse).outcomes())
    )

    files_after_merge = stored_files(warehouse)
    assert (
        row_multiset(publishing.merge_load(warehouse, inputs.inbound_lines(), AS_OF))
        == changes
    )
    assert stored_files(warehouse) == files_after_merge


def test_merged_correction_updates_summary_incrementally(
    spark, warehouse, tmp_path, monkeypatch
):
    run_end_of_day(
        make_daily_dataset(
            spark, tmp_path, [*MATCHING_LINES, make_csv_line("late")], MATCHING_LINES
        ),
        warehouse,
        AS_OF,
        until="summary",
    )
    monkeypatch.delattr(publishing, "compare_staged")
    lines_df = make_inbound_lines_df(
        spark,
        make_delivery(
            [make_csv_line("t0", "11"), make_csv_line("new")], [make_csv_line("late")]
        ),
    )
    publishing.merge_load(warehouse, lines_df, AS_OF + timedelta(hours=1))
    assert sorted_rows(
        warehouse.summary.read(), "total_trades", "matched_count", "status"
    ) == [(32, 30, "CRITICAL")]
    assert sorted_rows(warehouse.break_report.read(), "trade_id") == [("new",), ("t0",)]
