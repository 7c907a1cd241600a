"""Boundary tests for each label's threshold, with expected values calculated by hand."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    AS_OF,
    make_log_entry,
    make_feeds,
    sorted_rows,
    make_resolution_log_df,
    trade,
)
from tieout import Comparison, Rules
from tieout.functions.clock import HOUR, hours_between, timestamp_lit, period_start
from tieout.operators import loads, outcomes, queue, reports, tracker
from tieout.plans.frames import create_literal_df
from tieout.schemas import SUMMARY


def tally(spark, matched=0, high=0, low=0):
    rows = [
        ("MATCHED", None, matched),
        ("PRICE_MISMATCH", "HIGH", high),
        ("QTY_MISMATCH", "LOW", low),
    ]
    return create_literal_df(spark, rows, "outcome string, priority string, pairs long")


def test_priority_depends_only_on_price_difference(spark):
    exchange_values = {
        "a": ("30.10", 100),
        "b": ("30.11", 100),
        "c": ("29.00", 200),
        "d": ("31.01", 100),
        "e": ("30.00", 900),
    }
    raw_feeds = make_feeds(
        spark,
        [trade(key, "30.00") for key in exchange_values],
        [trade(key, *exchange_values[key]) for key in exchange_values],
    )
    assert sorted_rows(
        outcomes.mismatched(Comparison.of_raw(raw_feeds).outcomes()),
        "trade_id",
        "break_type",
        "priority",
    ) == [
        ("a", "PRICE_MISMATCH", "LOW"),
        ("b", "PRICE_MISMATCH", "MEDIUM"),
        ("c", "PRICE_AND_QTY_MISMATCH", "MEDIUM"),
        ("d", "PRICE_MISMATCH", "HIGH"),
        ("e", "QTY_MISMATCH", "LOW"),
    ]


@pytest.mark.parametrize(
    ("matched", "total", "rate", "status"),
    [
        (0, 0, None, "CRITICAL"),
        (19_799, 20_000, "99.00", "GOOD"),
        (95, 100, "95.00", "WARNING"),
        (9_499, 10_000, "94.99", "CRITICAL"),
        (23, 160, "14.38", "CRITICAL"),
        (2 * 10**18, 3 * 10**18, "66.67", "CRITICAL"),
    ],
)
def test_health_status_uses_exactly_rounded_match_rate(
    spark, matched, total, rate, status
):
    summary = reports.match_summary(
        tally(spark, matched, low=total - matched), AS_OF
    ).first()
    assert (summary.total_trades, summary.match_rate, summary.status) == (
        total,
        rate and Decimal(rate),
        status,
    )


@pytest.mark.parametrize(
    ("high", "low", "level"),
    [
        (11, 0, "ACTION REQUIRED"),
        (10, 0, "Breaks Detected"),
        (0, 1, "Breaks Detected"),
        (0, 0, "All Clear"),
    ],
)
def test_alert_levels(spark, high, low, level):
    counts_df = tally(spark, 1_000_000, high, low)
    digest = reports.alert_digest(
        counts_df, reports.match_summary(counts_df, AS_OF), AS_OF
    ).first()
    assert (
        digest.alert_level,
        digest.high_count,
        digest.medium_count,
        digest.low_count,
    ) == (level, high, 0, low)
    assert all(
        part in digest.message
        for part in (level, "2024-03-29", "100.00%", f"{1_000_000 + high + low:,}")
    )


def test_alert_uses_latest_summary_or_defaults_to_zero(spark):
    summaries = [
        (datetime(2024, 3, day).date(), day, day, 0, Decimal(100), "GOOD")
        for day in (27, 29, 28)
    ]
    for rows, expected_total in ((summaries, 29), ([], 0)):
        digest_df = reports.alert_digest(
            tally(spark), create_literal_df(spark, rows, SUMMARY), AS_OF
        )
        assert sorted_rows(digest_df, "total_trades") == [(expected_total,)]


@pytest.mark.parametrize(
    ("priority", "status", "age", "took", "expected"),
    [
        ("HIGH", "OPEN", 900, None, ("0.3", "ON_TRACK", "3.7", "ON_TIME")),
        ("HIGH", "OPEN", 7_200, None, ("2.0", "ON_TRACK", "2.0", "ON_TIME")),
        ("HIGH", "OPEN", 14_400, None, ("4.0", "ON_TRACK", "0.0", "DUE_SOON")),
        ("HIGH", None, 14_401, None, ("4.0", "BREACHED", "0.0", "DUE_SOON")),
        ("HIGH", "IN_PROGRESS", 14_580, None, ("4.1", "BREACHED", "-0.1", "BREACHED")),
        ("MEDIUM", "RESOLVED", 108_000, 86_400, ("24.0", "MET", "-6.0", "BREACHED")),
        (
            "MEDIUM",
            "RESOLVED",
            108_000,
            86_401,
            ("24.0", "BREACHED", "-6.0", "BREACHED"),
        ),
        ("LOW", "RESOLVED", 3_600, None, ("1.0", "BREACHED", "71.0", "ON_TIME")),
        ("LOW", "RESOLVED", 3_600, -180, ("-0.1", "MET", "71.0", "ON_TIME")),
        ("OTHER", "OPEN", 262_800, None, ("73.0", "BREACHED", "None", "NOT_LOGGED")),
    ],
)
def test_sla_status_and_queue_countdown(spark, priority, status, age, took, expected):
    detected_at = AS_OF - timedelta(seconds=age)
    resolved_at = None if took is None else detected_at + timedelta(seconds=took)
    log_df = make_resolution_log_df(
        spark,
        [
            make_log_entry(
                1, "T", priority, status, detected=detected_at, resolved=resolved_at
            )
        ],
    )
    sla_row = tracker.with_sla_verdict(log_df, AS_OF).first()
    countdown_row = queue.with_sla_countdown(log_df, AS_OF).first()
    assert (
        str(sla_row.hours_open),
        sla_row.sla_status,
        str(countdown_row.sla_remaining_hours),
        countdown_row.urgency,
    ) == expected


@pytest.mark.parametrize(
    ("age", "status"),
    [(43_200, "pass"), (43_201, "warn"), (86_400, "warn"), (86_401, "error")],
)
def test_freshness_thresholds(spark, age, status):
    raw_feeds = make_feeds(
        spark,
        [trade("a", quantity=0, loaded=AS_OF - timedelta(seconds=age))],
        [trade("a", loaded=None)],
    )
    freshness_df = loads.source_freshness(raw_feeds, AS_OF)
    assert sorted_rows(freshness_df, "source", "status") == [
        ("broker", status),
        ("exchange", "error"),
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    before_dst_gap = timestamp_lit(datetime(2024, 3, 10, 1))
    in_dst_gap = timestamp_lit(datetime(2024, 3, 10, 2, 45))
    result_df = spark.range(1).select(
        hours_between(before_dst_gap, in_dst_gap + lit(HOUR)),
        period_start(in_dst_gap, HOUR),
    )
    assert sorted_rows(result_df) == [(Decimal("2.8"), datetime(2024, 3, 10, 2))]


def test_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_lit(AS_OF.replace(tzinfo=UTC))


@pytest.mark.parametrize(
    "change", [{"medium_price_gap": 2}, {"warning_rate": 100}, {"ageing_hours": 25}]
)
def test_rejects_inconsistent_rules(change):
    with pytest.raises(ValueError, match="must"):
        Rules(**change)
