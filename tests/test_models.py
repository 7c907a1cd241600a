"""The models, on held-out or planted data. The ids and notes are made up for the tests."""

import math
import random
import statistics
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from tests.support import (
    NOON,
    row_multiset,
    make_log_entry,
    sorted_rows,
    make_resolution_log_df,
    run_sql,
    trade,
    write_dataset,
)
from tieout.models import themes
from tieout.queries import analysis, estimates, links
from tieout.queries.catalog import build_reference_sql

LONG_AGO = datetime(2024, 3, 1, 12)


def area_under_roc(scored: list[tuple[bool, float]]) -> float:
    negative_scores = sorted(score for label, score in scored if not label)
    positive_ranks = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for label, score in scored
        if label
    ]
    return statistics.fmean(positive_ranks) / len(negative_scores)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.55), ("sf0.1", 0.6)])
def test_break_risk_meets_minimum_auc_on_holdout(spark, data_root, scale, least):
    folder = str(data_root / scale)
    scored = sorted_rows(estimates.predict_break_risk(spark, folder))
    break_trade_ids = row_multiset(
        run_sql(folder, build_reference_sql("break_report")), "trade_id"
    )
    assert all(
        is_break == ((trade_id,) in break_trade_ids) for trade_id, is_break, _ in scored
    )
    assert area_under_roc([row[1:] for row in scored]) >= least


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_breach_risk_meets_minimum_auc_on_holdout(spark, data_root, scale):
    scored = sorted_rows(
        estimates.predict_sla_breach(spark, str(data_root / scale)),
        "sla_status",
        "breach_risk",
    )
    assert (
        area_under_roc(
            [
                (status == "BREACHED", risk)
                for status, risk in scored
                if status != "ON_TRACK"
            ]
        )
        >= 0.6
    )


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 1), ("sf0.1", 0.9)])
def test_predicted_hours_beat_median_baseline(spark, data_root, scale, most):
    folder = str(data_root / scale)
    training_median_sql = """
        SELECT median(epoch(resolved_at) - epoch(detected_at)) / 3600 FROM break_resolutions
        WHERE status = 'RESOLVED' AND resolved_at >= detected_at AND detected_at < DATE '2024-03-18'
    """
    [(median,)] = sorted_rows(run_sql(folder, training_median_sql))
    scored = sorted_rows(
        estimates.predict_resolution_hours(spark, folder),
        "actual_hours",
        "predicted_hours",
    )
    total_abs_error = sum(abs(actual - predicted) for actual, predicted in scored)
    assert total_abs_error < most * sum(abs(actual - median) for actual, _ in scored)


def test_models_learn_synthetic_signal_from_noisy_data(spark, tmp_path):
    rng = random.Random(7)
    broker, exchange, log = [], [], []
    for number in range(1_200):
        traded_at = rng.choice([LONG_AGO, LONG_AGO, NOON])
        is_high_risk = rng.random() < 0.4
        trade_row = trade(
            f"t{number}",
            symbol="SHAKY" if is_high_risk else rng.choice(["ABC", "", " abcé"]),
            at=traded_at,
        )
        broker += [trade_row] * rng.choice([1, 1, 2])
        exchange += [trade_row] * (rng.random() > (0.8 if is_high_risk else 0.1))
        resolved_at = traded_at + timedelta(
            hours=rng.lognormvariate(2.5 if is_high_risk else 0, 0.5)
        )
        break_type = "QTY_MISMATCH" if is_high_risk else "other"
        owner = rng.choice([None, "", " OPS1 "])
        detected_at = rng.choice([traded_at] * 9 + [None])
        log.append(
            make_log_entry(
                number,
                status="RESOLVED",
                detected=detected_at,
                resolved=resolved_at,
                owner=owner,
                kind=break_type,
            )
        )
    folder = write_dataset(
        tmp_path,
        raw_broker_trades=broker,
        raw_exchange_trades=exchange,
        break_resolutions=log,
    )

    assert (
        area_under_roc(
            sorted_rows(estimates.predict_break_risk(spark, folder), "is_break", "risk")
        )
        > 0.8
    )
    breach_scores = sorted_rows(
        estimates.predict_sla_breach(spark, folder), "sla_status", "breach_risk"
    )
    assert (
        area_under_roc([(status == "BREACHED", risk) for status, risk in breach_scores])
        > 0.9
    )
    hours = sorted_rows(
        estimates.predict_resolution_hours(spark, folder),
        "actual_hours",
        "predicted_hours",
    )
    assert (
        statistics.median(
            abs(math.log(predicted / actual)) for actual, predicted in hours
        )
        < 0.45
    )


def collect_predictions(spark, folder) -> list[float]:
    queries = (
        estimates.predict_break_risk,
        estimates.predict_sla_breach,
        estimates.predict_resolution_hours,
    )
    return [row[-1] for query in queries for row in sorted_rows(query(spark, folder))]


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def make_dataset(name, exchange_price, holdout_hours):
        def make_resolved_entry(break_id, detected_at, resolution_hours):
            return make_log_entry(
                break_id,
                status="RESOLVED",
                detected=detected_at,
                resolved=detected_at + timedelta(hours=resolution_hours),
            )

        return write_dataset(
            tmp_path / name,
            raw_broker_trades=[
                trade("a", at=LONG_AGO),
                trade("b", at=LONG_AGO),
                trade("recent", symbol="UNSEEN"),
            ],
            raw_exchange_trades=[
                trade("a", at=LONG_AGO),
                trade("recent", exchange_price, at=LONG_AGO),
            ],
            break_resolutions=[
                make_resolved_entry(1, LONG_AGO, 1),
                make_resolved_entry(2, LONG_AGO, 9),
                make_resolved_entry(3, NOON, holdout_hours),
            ],
        )

    assert collect_predictions(spark, make_dataset("well", "10", 1)) == pytest.approx(
        collect_predictions(spark, make_dataset("badly", "20", 25))
    )


def test_models_return_predictions_without_training_data(spark, tmp_path):
    log = [make_log_entry(1, priority="", status="RESOLVED", resolved=NOON)]
    predictions = collect_predictions(
        spark,
        write_dataset(tmp_path, raw_broker_trades=[trade("a")], break_resolutions=log),
    )
    assert predictions[:2] == pytest.approx([0.5, 0.5])
    assert 0 <= predictions[2] < math.inf


def test_linkage_finds_true_pairs_among_unrelated_trades(spark, tmp_path):
    rng = random.Random(8)

    def make_orphan(price, quantity, symbol, side, offset):
        return trade(
            str(uuid.UUID(int=rng.getrandbits(128))),
            price,
            quantity,
            symbol=symbol,
            side=side,
            at=offset,
        )

    def sample_trade_fields():
        price = Decimal(rng.randrange(9_000, 11_000)) / 100
        return (
            price,
            100 * rng.randint(1, 50),
            rng.choice("XYZ"),
            rng.choice(["BUY", "SELL"]),
            rng.randrange(10**5),
        )

    broker, exchange = (
        [make_orphan(*sample_trade_fields()) for _ in range(600)] for _ in range(2)
    )
    broker += [trade("placeholder", at=second) for second in range(50)]
    true_pairs = set()
    for _ in range(200):
        price, quantity, symbol, side, offset = sample_trade_fields()
        broker.append(make_orphan(price, quantity, symbol, side, offset))
        price += Decimal(rng.choice([0, 0, 1, 5])) / 100
        exchange.append(
            make_orphan(
                price,
                quantity + rng.choice([0, 0, 0, 10]),
                symbol,
                side,
                offset + rng.randrange(90),
            )
        )
        true_pairs.add((broker[-1][0], exchange[-1][0]))

    # Orders split into partial fills are not one-to-one matches.
    for _ in range(60):
        price, quantity, symbol, side, offset = sample_trade_fields()
        broker.append(make_orphan(price, quantity, symbol, side, offset))
        exchange += [
            make_orphan(price, 10, symbol, side, offset + 9),
            make_orphan(price, quantity - 10, symbol, side, offset),
        ]

    folder = write_dataset(
        tmp_path, raw_broker_trades=broker, raw_exchange_trades=exchange * 2
    )
    linked_pairs = sorted_rows(
        links.learned_orphan_linkage(spark, folder),
        "broker_trade_id",
        "exchange_trade_id",
    )
    assert (
        max(Counter(trade_id for pair in linked_pairs for trade_id in pair).values())
        == 1
    )
    assert len(true_pairs.intersection(linked_pairs)) >= 0.9 * max(
        len(true_pairs), len(linked_pairs)
    )


def test_linkage_finds_pairs_separated_by_unrelated_trades(spark, tmp_path):
    rng = random.Random(10)

    def make_orphan(price, quantity, side, offset):
        return trade(
            str(uuid.UUID(int=rng.getrandbits(128))),
            price,
            quantity,
            side=side,
            at=offset,
        )

    broker, exchange, true_pairs = [], [], set()
    for number in range(120):
        price, side, offset = (
            Decimal(rng.randrange(5_000, 20_000)) / 100,
            rng.choice(["BUY", "SELL"]),
            300 * number,
        )
        broker.append(make_orphan(price, 1_000, side, offset))
        exchange.append(make_orphan(price + Decimal("0.02"), 1_010, side, offset + 30))
        true_pairs.add((broker[-1][0], exchange[-1][0]))
        for second, unrelated_side in product((-5, 5, 20), ("BUY", "SELL")):
            exchange.append(
                make_orphan(
                    Decimal(rng.randrange(5_000, 20_000)) / 100,
                    7_000,
                    unrelated_side,
                    offset + second,
                )
            )

    folder = write_dataset(
        tmp_path, raw_broker_trades=broker, raw_exchange_trades=exchange
    )
    assert (
        set(
            sorted_rows(
                links.learned_orphan_linkage(spark, folder),
                "broker_trade_id",
                "exchange_trade_id",
            )
        )
        == true_pairs
    )


def test_linkage_finds_equal_quantity_pairs_regardless_of_price_gap(spark, tmp_path):
    rng = random.Random(11)

    def make_orphan(price, quantity, side, offset):
        return trade(
            str(uuid.UUID(int=rng.getrandbits(128))),
            price,
            quantity,
            side=side,
            at=offset,
        )

    broker, exchange, true_pairs = [], [], set()
    for number in range(120):
        price, side, offset = (
            Decimal(rng.randrange(50, 200)),
            rng.choice(["BUY", "SELL"]),
            300 * number,
        )
        factor = Decimal(rng.choice(["0.1", "0.9", "1.05", "10"]))
        broker.append(make_orphan(price, 1_000 + number, side, offset))
        exchange.append(
            make_orphan(
                price * factor, 1_000 + number, side, offset + rng.choice([0, 30, 119])
            )
        )
        true_pairs.add((broker[-1][0], exchange[-1][0]))

    folder = write_dataset(
        tmp_path, raw_broker_trades=broker, raw_exchange_trades=exchange
    )
    assert (
        set(
            sorted_rows(
                links.learned_orphan_linkage(spark, folder),
                "broker_trade_id",
                "exchange_trade_id",
            )
        )
        == true_pairs
    )


def test_note_themes_group_by_cause_and_ignore_remarks(spark):
    rng = random.Random(9)
    causes = {
        "stale quote used": "PRICE_MISMATCH",
        "tick rounding": "PRICE_MISMATCH",
        "lot size typo": "QTY_MISMATCH",
    }
    remarks = [
        "",
        ", confirmed by phone",
        ";\nsee ticket 12",
        " [ESCALATED]",
        ", ตรวจแล้ว",
        ", checked twice" * 900,
    ]
    sampled_causes = rng.choices(list(causes), k=150)
    notes = [
        (causes[cause], rng.choice([cause, cause.upper()]) + rng.choice(remarks))
        for cause in sampled_causes
    ]
    notes += [
        ("QTY_MISMATCH", note) for note in (None, "", "[ESCALATED]", "a freak accident")
    ]
    log_df = make_resolution_log_df(
        spark,
        [
            make_log_entry(number, kind=break_type, note=note)
            for number, (break_type, note) in enumerate(notes)
        ],
    )

    expected = [
        ("(other)", "QTY_MISMATCH", 1),
        *((cause, causes[cause], sampled_causes.count(cause)) for cause in causes),
    ]
    assert sorted_rows(
        themes.summarise_note_themes(log_df), "theme", "break_type", "note_count"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("sizes_and_breaks", "expected"),
    [
        ({"SHAKY": (200, 60), "SOUND": (2_000, 80), "TINY": (2, 2)}, {"SHAKY": 30}),
        (
            {
                "BAD": (90, 90),
                "SMALL": (4, 4),
                "UNLUCKY": (1, 1),
                "SOUND": (10_000, 450),
            },
            {"BAD": 100, "SMALL": 100},
        ),
    ],
)
def test_statistically_significant_hotspots_are_reported_regardless_of_size(
    spark, tmp_path, sizes_and_breaks, expected
):
    broker, exchange = [], []
    for symbol, (trade_count, break_count) in sizes_and_breaks.items():
        trades = [
            trade(f"{symbol}{number}", symbol=symbol) for number in range(trade_count)
        ]
        broker += trades
        exchange += trades[break_count:]
    folder = write_dataset(
        tmp_path, raw_broker_trades=broker, raw_exchange_trades=exchange
    )
    assert (
        dict(
            sorted_rows(analysis.break_hotspots(spark, folder), "segment", "break_rate")
        )
        == expected
    )
