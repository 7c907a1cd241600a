"""The desk's analyses on cases that are worked out by hand. The handles are made up for the tests."""

from datetime import timedelta
from decimal import Decimal

from tests.support import (
    AS_OF,
    LOADED_AT,
    NOON,
    make_log_entry,
    sorted_rows,
    run_sql,
    trade,
    write_dataset,
)
from tieout.queries import analysis, desk, feeds, links
from tieout.queries.catalog import build_reference_sql

HOUR = timedelta(hours=1)
NEXT_DAY = LOADED_AT + 24 * HOUR


def test_correction_scorecard_attributes_corrections_to_each_feed(spark, tmp_path):
    # Each value holds the broker's daily prices (one digit per day), a space, then the exchange's.
    prices = {
        "a": "12 2",
        "b": "2 12",
        "c": "2 32",
        "d": "13 23",
        "e": "1 2",
        "f": "12 1",
        "g": "11 1",
        "h": "12 ",
    }
    broker, exchange = (
        [
            trade(trade_id, price, loaded=LOADED_AT + day * 24 * HOUR)
            for trade_id, price_history in prices.items()
            for day, price in enumerate(price_history.split(" ")[feed_index])
        ]
        for feed_index in (0, 1)
    )
    folder = write_dataset(
        tmp_path, raw_broker_trades=broker, raw_exchange_trades=exchange
    )
    assert dict(
        sorted_rows(feeds.correction_scorecard(spark, folder), "course", "trade_count")
    ) == {
        "BROKER_CORRECTED": 1,
        "EXCHANGE_CORRECTED": 2,
        "BOTH_CORRECTED": 1,
        "UNSETTLED": 1,
        "BROKEN_BY_CORRECTION": 1,
    }


def test_logging_delay_is_measured_from_first_ingestion_to_first_log_entry(
    spark, tmp_path
):
    delays = [("slow", 3), ("slow", 9), ("foreseen", -1)]
    folder = write_dataset(
        tmp_path,
        raw_broker_trades=[
            *map(trade, ["slow", "foreseen", "cleared", "ignored"]),
            trade("later", loaded=NEXT_DAY),
        ],
        raw_exchange_trades=[trade("cleared", loaded=NEXT_DAY)],
        break_resolutions=[
            make_log_entry(n, trade_id, detected=LOADED_AT + hours * HOUR)
            for n, (trade_id, hours) in enumerate(delays)
        ],
        scheduled_runs=[(LOADED_AT,), (NEXT_DAY,)],
    )
    expected = [(LOADED_AT, 4, 2, 1, 1, Decimal("1.5")), (NEXT_DAY, 1, 0, 0, 1, None)]
    assert sorted_rows(analysis.logging_delay(spark, folder)) == expected


def test_resolution_survival_right_censors_open_breaks(spark, tmp_path):
    resolved = [
        make_log_entry(n, status="RESOLVED", resolved=NOON + hours * HOUR)
        for n, hours in enumerate([0.5, 2.5])
    ]
    still_open = [
        make_log_entry(n, detected=AS_OF - hours * HOUR)
        for n, hours in enumerate([1.5, 9], 2)
    ]
    survival_df = desk.resolution_survival(
        spark, write_dataset(tmp_path, break_resolutions=resolved + still_open)
    )
    assert sorted_rows(survival_df) == [
        ("HIGH", 1, 4, 1, Decimal(75)),
        ("HIGH", 3, 2, 1, Decimal("37.5")),
    ]


def test_ownership_conflicts_require_accepted_claims_within_30_minutes(spark, tmp_path):
    claims = [
        (trade_id, actor, minute)
        for trade_id in ("clash", "unknown", "done")
        for actor, minute in (("a", 0), ("b", 30))
    ]
    claims += [
        ("apart", "a", 0),
        ("apart", "b", 31),
        ("same", "a", 0),
        ("same", " A", 1),
    ]
    folder = write_dataset(
        tmp_path,
        raw_broker_trades=map(trade, ["clash", "done", "apart", "same"]),
        break_resolutions=[make_log_entry(1, "done", status="RESOLVED")],
        break_actions=[
            (n, trade_id, "OWN", actor, None, NOON + minute * HOUR / 60)
            for n, (trade_id, actor, minute) in enumerate(claims)
        ],
    )
    assert sorted_rows(desk.ownership_clashes(spark, folder)) == [
        ("clash", NOON, NOON + HOUR / 2, 2, "a", "b")
    ]


def test_missing_trade_explanations_cover_every_category(spark, tmp_path):
    broker = [
        trade("refused", "1"),
        trade("mistyped", "2"),
        trade("split", "3", 30),
        trade("rebooked", "4"),
    ]
    broker += [
        trade("original", "5"),
        trade("doubled", "5"),
        trade("worked", "6", 30),
        trade("mystery", "7"),
    ]
    exchange = [
        trade("refused", "0"),
        trade("mistypet", "9"),
        trade("half", "3", 10),
        trade("rest", "3", 20),
    ]
    exchange += [
        trade("new id", "4", at=5),
        trade("original", "5"),
        trade("x", "6", 10),
        trade("y", "6", 20, at=50),
    ]
    folder = write_dataset(
        tmp_path, raw_broker_trades=broker, raw_exchange_trades=exchange
    )
    explanations_df = links.missing_trade_explanations(spark, folder).filter(
        "break_type = 'MISSING_FROM_EXCHANGE'"
    )
    assert sorted_rows(
        explanations_df, "trade_id", "explanation", "related_trade_id"
    ) == [
        ("doubled", "DOUBLE_BOOKING", "original"),
        ("mistyped", "MISTYPED_ID", "mistypet"),
        ("mystery", "UNEXPLAINED", None),
        ("rebooked", "REBOOKED", "new id"),
        ("refused", "REFUSED_BY_STAGING", None),
        ("split", "SPLIT_FILL", "half"),
        ("worked", "FILLED_OVER_TIME", "x"),
    ]


def test_filled_over_time_applies_only_to_trades_unexplained_by_rules(
    spark, awkward, either_route
):
    fill_pairs = sorted_rows(
        links.fill_subset_matching(spark, awkward).dropna(),
        "broker_trade_id",
        "exchange_trade_id",
    )
    related_ids = dict(
        sorted([*fill_pairs, *(pair[::-1] for pair in fill_pairs)], reverse=True)
    )
    expected = [
        (
            (trade_id, break_type, "FILLED_OVER_TIME", related_ids[trade_id])
            if explanation == "UNEXPLAINED" and trade_id in related_ids
            else row
        )
        for row in sorted_rows(
            run_sql(awkward, build_reference_sql("explanations_by_rule"))
        )
        for trade_id, break_type, explanation, _ in [row]
    ]
    assert sorted_rows(links.missing_trade_explanations(spark, awkward)) == expected
