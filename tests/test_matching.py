"""Tests for trade matching: results against a nested-loop reference, and the shape of the query plan."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.support import (
    AS_OF,
    row_multiset,
    make_feeds,
    final_plan,
    max_partition_rows,
    sorted_rows,
    trade,
)
from tieout import Comparison, Dataset, Feeds, Rules
from tieout.operators import outcomes, reports

STRICT_RULES = Rules(high_price_gap=Decimal("0.05"), medium_price_gap=Decimal("0.015"))


def nested_loop_match(
    broker: list[tuple], exchange: list[tuple], rules: Rules
) -> Counter:
    outcome_by_mismatch = {
        (0, 0): "MATCHED",
        (1, 0): "PRICE_MISMATCH",
        (0, 1): "QTY_MISMATCH",
        (1, 1): "PRICE_AND_QTY_MISMATCH",
    }
    counts = Counter()
    for rows, other_rows, missing_outcome in (
        (broker, exchange, "MISSING_FROM_EXCHANGE"),
        (exchange, broker, "MISSING_FROM_BROKER"),
    ):
        counts.update(
            (row[0], missing_outcome, "HIGH")
            for row in rows
            if all(row[0] != other_row[0] for other_row in other_rows)
        )
    for broker_id, _, _, broker_quantity, broker_price, *_ in broker:
        for exchange_id, _, _, exchange_quantity, exchange_price, *_ in exchange:
            if broker_id == exchange_id:
                price_gap = abs(broker_price - exchange_price)
                outcome = outcome_by_mismatch[
                    price_gap > 0, broker_quantity != exchange_quantity
                ]
                priority = (
                    "HIGH"
                    if price_gap > rules.high_price_gap
                    else "MEDIUM" if price_gap > rules.medium_price_gap else "LOW"
                )
                counts[
                    broker_id, outcome, None if outcome == "MATCHED" else priority
                ] += 1
    return counts


@pytest.mark.usefixtures("either_route")
def test_outcomes_and_counts_match_nested_loop_reference(spark):
    rng = random.Random(3)
    broker, exchange = (
        [
            trade(trade_id, f"10.0{rng.randrange(9)}", rng.choice([100, 200]))
            for trade_id in [
                *rng.choices("abcdefghijklmnopqrst", k=25),
                *["shared", f"{feed} only", f"mostly {feed}"] * 30,
                *[f"mostly {other_feed}"] * 3,
            ]
        ]
        for feed, other_feed in (("broker", "exchange"), ("exchange", "broker"))
    )
    expected = nested_loop_match(broker, exchange, STRICT_RULES)
    comparison = Comparison.of_staged(make_feeds(spark, broker, exchange), STRICT_RULES)
    key_columns = ("trade_id", "outcome", "priority")

    assert row_multiset(comparison.outcomes(), *key_columns) == expected
    assert row_multiset(comparison.agreeing_pairs(), *key_columns) == {
        key: n for key, n in expected.items() if key[1] == "MATCHED"
    }
    for weighted_df in (comparison.tally(), comparison.merged_outcomes()):
        assert {
            tuple(key): n
            for *key, n in weighted_df.groupBy(*key_columns).sum("pairs").collect()
        } == expected


def test_hot_key_in_both_feeds_is_counted_without_materializing_pairs(spark):
    template_df = make_feeds(spark, [trade("flood")]).broker.drop("price")
    skewed_df = template_df.withColumn("price", explode(sequence(lit(1), lit(100_000))))
    skewed_df = skewed_df.withColumn("price", col("price").cast("decimal(10,2)"))
    summary = reports.match_summary(
        Comparison.of_raw(Feeds(skewed_df, skewed_df)).tally(), AS_OF
    ).first()
    assert (summary.total_trades, summary.matched_count) == (10**10, 10**5)


def test_moderately_skewed_key_in_both_feeds_is_joined_across_partitions(spark):
    rows = [trade("busy", at=second) for second in range(2_000)]
    outcomes_df = Comparison.of_raw(make_feeds(spark, rows, rows)).outcomes()
    assert outcomes_df.count() == 4_000_000
    assert max_partition_rows(outcomes_df) < 2_000_000


def test_matching_ignores_symbol_side_and_time_and_reports_broker_values(spark):
    raw_feeds = make_feeds(
        spark,
        [trade("a", symbol=" abc")],
        [trade("a", symbol="XYZ", side="SELL", at=9), trade("A")],
    )
    outcomes_df = Comparison.of_raw(raw_feeds).outcomes()
    assert sorted_rows(outcomes.matched(outcomes_df), "trade_id", "symbol", "side") == [
        ("a", "ABC", "BUY")
    ]
    report_columns = (
        "trade_id",
        "break_type",
        "broker_value",
        "exchange_value",
        "break_category",
    )
    assert sorted_rows(reports.break_report(outcomes_df), *report_columns) == [
        ("A", "MISSING_FROM_BROKER", Decimal(10), None, "MISSING")
    ]


def test_summary_plan_has_single_join_and_one_shuffle_per_feed(spark, data_root):
    raw_feeds = Dataset(spark, str(data_root / "sf0.001")).raw_feeds()
    plan = final_plan(
        reports.match_summary(Comparison.of_raw(raw_feeds).tally(), AS_OF)
    )
    assert plan.count("Join") == 1
    assert plan.count("Exchange hashpartitioning(trade_id") == 2
    assert "PushedFilters: [IsNotNull" in plan
    assert not any(unwanted in plan for unwanted in ("traded_at", "upper", "Python"))
