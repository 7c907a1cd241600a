"""The audit controls add up, and slips are told apart. The malformed line is made up for the test."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import (
    LOADED_AT,
    make_delivery,
    make_feeds,
    make_csv_line,
    make_inbound_lines_df,
    sorted_rows,
    trade,
)
from tieout import Comparison
from tieout.operators import controls, diagnostics, history, landing
from tieout.operators.schedule import Schedule
from tieout.plans.frames import create_literal_df
from tieout.schemas import SCHEDULED_RUNS

DAYS = [LOADED_AT + timedelta(days=offset) for offset in range(4)]


def test_audit_reports_withheld_rows_for_rejected_file(spark):
    lines_df = make_inbound_lines_df(
        spark,
        make_delivery(
            [make_csv_line("a")],
            [
                make_csv_line("b"),
                make_csv_line("c", "x"),
                "cut,short",
                make_csv_line("d", "y"),
            ],
        ),
    )
    assert sorted_rows(controls.audit_deliveries(lines_df).drop("file_name")) == [
        ("broker", True, 1, 0, Decimal(1000), ""),
        ("exchange", False, 1, 3, Decimal(1000), "BAD_PRICE,FIELD_COUNT"),
    ]


def test_rejected_file_impact_counts_only_breaks_a_resend_would_clear(spark):
    broker_only_ids = ["awaited", "invalid", "other price", "twofold"]
    mismatched_ids = ["disputed", "still wrong"]
    raw_feeds = make_feeds(
        spark,
        map(trade, broker_only_ids + mismatched_ids),
        [*(trade(trade_id, "11") for trade_id in mismatched_ids), trade("resent")],
    )
    resolving_lines = [
        make_csv_line("awaited"),
        make_csv_line("awaited"),
        make_csv_line("awaited", "0"),
        make_csv_line("disputed"),
    ]
    non_resolving_lines = [
        make_csv_line("invalid", quantity="0"),
        make_csv_line("other price", "12"),
        make_csv_line("twofold"),
        make_csv_line("twofold", "12"),
    ]
    rejected_lines = [
        *resolving_lines,
        *non_resolving_lines,
        make_csv_line("still wrong", "11"),
        make_csv_line("resent"),
        make_csv_line("new"),
        "cut,short",
    ]
    withheld_df = landing.get_withheld_trades(
        make_inbound_lines_df(
            spark, make_delivery([make_csv_line("landed")], rejected_lines)
        )
    )
    impact_df = controls.refused_file_impact(
        withheld_df, Comparison.of_raw(raw_feeds).merged_outcomes()
    )
    assert sorted_rows(impact_df) == [("exchange", "trades.csv", 8, 1, 1)]


def test_schedule_supports_large_number_of_runs(spark, either_route):
    run_times = [LOADED_AT + timedelta(hours=offset) for offset in range(10_001)]
    schedule = Schedule(
        create_literal_df(
            spark, [(run_time,) for run_time in run_times], SCHEDULED_RUNS
        )
    )
    epsilon = timedelta(microseconds=1)
    load_times = {
        "early": datetime.min,
        "on time": run_times[7],
        "late": run_times[7] + epsilon,
        "unseen": run_times[-1] + epsilon,
    }
    raw_feeds = make_feeds(
        spark,
        [
            trade(trade_id, loaded=loaded_at)
            for trade_id, loaded_at in load_times.items()
        ],
        [trade("late", loaded=run_times[-1])],
    )
    assert sorted_rows(history.break_lifecycle(raw_feeds, schedule)) == [
        ("early", 1, run_times[0], None, 10_001),
        ("late", 1, run_times[8], run_times[-1], 9_992),
        ("on time", 1, run_times[7], None, 9_994),
    ]


def test_delayed_load_flags_low_then_high_volume(spark):
    days = [LOADED_AT + timedelta(days=offset) for offset in range(8)]
    row_counts = [4, 5, 4, 3, 4, 0, 8, 6]
    raw_feeds = make_feeds(
        spark,
        [
            trade("a", loaded=day)
            for day, row_count in zip(days, row_counts, strict=True)
            for _ in range(row_count)
        ],
    )
    volumes_df = controls.volume_by_run(
        raw_feeds,
        Schedule(create_literal_df(spark, [(day,) for day in days], SCHEDULED_RUNS)),
    )
    statuses = [
        status
        for _, status in sorted_rows(
            volumes_df.filter("source = 'broker'"), "run_at", "status"
        )
    ]
    assert statuses == [None] * 5 + ["SHORT", "SWOLLEN", "USUAL"]


def test_control_totals_count_each_raw_row_once(spark):
    broker_trades = [
        trade("a", loaded=DAYS[0]),
        trade("a", loaded=DAYS[1]),
        trade("a", "0", loaded=DAYS[2]),
    ]
    totals_df = controls.staging_proof(
        make_feeds(
            spark, broker_trades, [trade("a", loaded=DAYS[3]), trade("b", loaded=None)]
        )
    )
    assert sorted_rows(totals_df, "source", "fate", "row_count") == [
        ("broker", "BAD_PRICE", 1),
        ("broker", "STAGED", 1),
        ("broker", "SUPERSEDED", 1),
        ("exchange", "NO_STAMP", 1),
        ("exchange", "STAGED", 1),
    ]


def test_recurring_break_counts_as_reopened_not_new(spark):
    raw_feeds = make_feeds(
        spark,
        [trade("a"), trade("b")],
        [trade("a", loaded=DAYS[1]), trade("a", "11", loaded=DAYS[3])],
    )
    runs_df = create_literal_df(spark, [(day,) for day in DAYS], SCHEDULED_RUNS)
    rollforward_df = controls.break_rollforward(
        history.break_lifecycle(raw_feeds, Schedule(runs_df)), runs_df
    )
    assert [row[1:] for row in sorted_rows(rollforward_df)] == [
        (0, 2, 0, 0, 2),
        (2, 0, 0, 1, 1),
        (1, 0, 0, 0, 1),
        (1, 0, 1, 0, 2),
    ]


def test_classifies_each_mismatch_pattern(spark):
    exchange_terms = [
        ("123.40", 500),
        ("12.35", 500),
        ("21.34", 500),
        ("12.04", 500),
        ("19.99", 600),
        ("12.34", 500),
    ]
    broker_trades = [trade(str(i), "12.34", 500) for i in range(len(exchange_terms))]
    raw_feeds = make_feeds(
        spark,
        broker_trades,
        [trade(str(i), *terms) for i, terms in enumerate(exchange_terms)],
    )
    patterns_df = diagnostics.mismatch_patterns(Comparison.of_raw(raw_feeds).outcomes())
    assert sorted_rows(
        patterns_df, "field", "pattern", "break_count", "broker_higher"
    ) == [
        ("price", "DECIMAL_SHIFT", 1, 0),
        ("price", "ONE_DIGIT", 1, 1),
        ("price", "ONE_STEP", 1, 0),
        ("price", "OTHER", 1, 0),
        ("price", "REORDERED_DIGITS", 1, 0),
        ("quantity", "ONE_STEP", 1, 0),
    ]
