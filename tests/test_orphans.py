"""Tests for search-based linking of unmatched trades against brute-force references."""

import random
import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_feeds, sorted_rows, trade
from tieout import Comparison
from tieout.operators import counterparts, fills, orphans
from tieout.operators.fill_search import FillInventory, allocate_fills
from tieout.plans.lineage import checkpoint_to_storage

MICROSECOND = timedelta(microseconds=1)


def make_missing_trades_df(spark, broker, exchange):
    return checkpoint_to_storage(
        Comparison.of_raw(make_feeds(spark, broker, exchange)).missing()
    )


def greedy_match_by_distance(broker, exchange):
    candidates = [
        (abs(b[5] - e[5]), b[0], e[0])
        for b in broker
        for e in exchange
        if b[1:5] == e[1:5]
    ]
    matched_ids, matches = set(), []
    for time_gap, *pair in sorted(candidates):
        if time_gap <= orphans.MATCH_WINDOW and not matched_ids.intersection(pair):
            matched_ids.update(pair)
            matches.append((*pair, time_gap // MICROSECOND))
    return sorted(matches)


@pytest.mark.parametrize(
    "crowd", [counterparts.SKEW_THRESHOLD, 1], ids=["by candidates", "as a crowd"]
)
def test_one_to_one_matches_sequential_greedy_reference(spark, crowd):
    rng = random.Random(5)
    times = [0, 0, 0.0005, 1, 2, 3, 5, 30, 60, 61, 90, 150, 150.000001]
    # Some IDs are sampled twice, so they appear in several candidate groups at once.
    broker, exchange = (
        [
            trade(
                f"{prefix}{rng.randrange(900)}",
                "10",
                rng.randrange(1, 20),
                at=rng.choice(times),
            )
            for _ in range(400)
        ]
        for prefix in "be"
    )
    matches_df = counterparts.match_one_to_one(
        make_missing_trades_df(spark, broker, exchange), crowd=crowd
    )
    assert sorted_rows(matches_df) == greedy_match_by_distance(broker, exchange)


def test_many_identical_slices_are_linked_without_materializing_all_pairs(spark):
    slices = range(20_000)
    missing_df = make_missing_trades_df(
        spark,
        [trade(f"b{n:05}") for n in slices],
        [trade(f"e{n:05}", at=2) for n in slices],
    )
    assert sorted_rows(counterparts.match_one_to_one(missing_df)) == [
        (f"b{n:05}", f"e{n:05}", 2_000_000) for n in slices
    ]
    cases_df = (
        orphans.group_into_cases(missing_df)
        .select("case_id", "broker_ids", "exchange_ids")
        .distinct()
    )
    assert sorted_rows(cases_df) == [("b00000", 20_000, 20_000)]


def test_overlapping_skewed_groups_match_greedy_reference(spark):
    rng = random.Random(4)
    # Most IDs have one row, some time gaps tie, and the last timestamp has too few orphans to count as skewed.
    broker, exchange = (
        [
            trade(
                f"{prefix}{rng.randrange(20_000)}", "10", rng.randrange(1, 4), at=second
            )
            for second in rng.choices(times, [9, 5, 7, 1], k=500)
        ]
        for prefix, times in (("b", [0, 10, 40, 29]), ("e", [20, 23, 58, 12]))
    )
    matches_df = counterparts.match_one_to_one(
        make_missing_trades_df(spark, broker, exchange), crowd=15
    )
    assert sorted_rows(matches_df) == greedy_match_by_distance(broker, exchange)


def test_overlapping_skewed_groups_are_linked_without_materializing_all_pairs(spark):
    broker = [trade(f"b{n:05}") for n in range(20_000)]
    exchange = [trade(f"e{n:05}", at=2 + n // 7_000) for n in range(20_000)]
    matches_df = counterparts.match_one_to_one(
        make_missing_trades_df(spark, broker, exchange)
    )
    assert sorted_rows(matches_df) == [
        (f"b{n:05}", f"e{n:05}", (2 + n // 7_000) * 1_000_000) for n in range(20_000)
    ]


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


@pytest.mark.usefixtures("either_route")
def test_single_character_typo_is_detected_at_every_position_and_id_length(spark):
    # Each ID uses unique characters, so only its own counterpart can keep it in the candidate set.
    unique_chars = map(chr, range(0x1F300, 0x1FA00))
    broker_ids, exchange_ids = [], []
    for length, position, (delete_count, inserted) in product(
        range(1, 9), range(9), [(1, ""), (1, "x"), (0, "x")]
    ):
        if position + delete_count <= length and (length > 1 or inserted):
            original_id = "".join(next(unique_chars) for _ in range(length))
            broker_ids.append(original_id)
            exchange_ids.append(
                original_id[:position]
                + inserted
                + original_id[position + delete_count :]
            )
    pairs_df = orphans.find_mistyped_id_pairs(
        make_missing_trades_df(spark, map(trade, broker_ids), map(trade, exchange_ids))
    )
    assert sorted_rows(pairs_df) == sorted(
        (b, e, 1) for b in broker_ids for e in exchange_ids if is_one_edit_apart(b, e)
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(st.integers(1, 30), st.lists(st.integers(1, 12), max_size=9))
def test_subset_sum_search_returns_smallest_subset_if_one_exists(target, quantities):
    feasible_sizes = [
        size
        for size in (2, 3, 4)
        if any(sum(subset) == target for subset in combinations(quantities, size))
    ]
    inventory = FillInventory()
    # Searches against an earlier inventory must not leave stale state that affects later searches.
    for quantity, count in [
        (5, 2),
        (7, 1),
        (0, 0),
        (5, -2),
        (7, -1),
        *((quantity, 1) for quantity in quantities),
    ]:
        inventory.change(quantity, count)
        subset = inventory.parts_of(target)
    assert len(subset) == min(feasible_sizes, default=0)
    assert Counter(subset) <= Counter(quantities)
    assert not subset or sum(subset) == target


@pytest.mark.parametrize(
    ("step", "fill_rest", "order_rest"), [(2, 0, 1), (1_009, 1, 5)]
)
def test_allocation_with_many_unfillable_orders_finishes_within_time_limit(
    step, fill_rest, order_rest
):
    sizes = random.Random(7).sample(range(1, 100_000), 800)
    quantities = [(False, step * n + fill_rest) for n in sizes] + [
        (True, 2 * step * n + order_rest) for n in sizes
    ]
    lots = [
        (is_order, 0, quantity, n, n, n + 1)
        for n, (is_order, quantity) in enumerate(sorted(quantities))
    ]
    start_time = time.process_time()
    assert not list(allocate_fills(iter(lots), reach=1))
    assert time.process_time() - start_time < 20


def can_fill(order, group) -> bool:
    all_eligible = all(
        fill[4] == order[4] and abs(fill[5] - order[5]) <= orphans.MATCH_WINDOW
        for fill in group
    )
    return (
        all_eligible
        and 2 <= len(group) <= 4
        and sum(fill[3] for fill in group) == order[3]
    )


def test_fill_groups_are_valid_maximal_and_independent_of_row_order_and_plan(
    spark, request
):
    rng = random.Random(6)

    def make_random_trades(prefix, count, quantities):
        price_quantity_pairs = (
            (rng.choice("567"), rng.choice(quantities)) for _ in range(count)
        )
        return [
            trade(f"{prefix}{n}", *pair, at=20 * rng.randrange(40))
            for n, pair in enumerate(price_quantity_pairs)
        ]

    orders = make_random_trades("b", 90, [2, 5, 8, 13, 2**31 - 1])
    fill_rows = make_random_trades("e", 160, [1, 2, 3, 7, 2**31 - 1])
    # An ID with conflicting rows is excluded, and an exact duplicate does not affect the result.
    exchange = [
        *fill_rows,
        fill_rows[0],
        trade("twofold", "5", 1),
        trade("twofold", "5", 2),
    ]
    result = sorted_rows(
        fills.match_fill_subsets(make_missing_trades_df(spark, orders, exchange))
    )
    assert [row[:2] for row in result] == sorted(
        (fill[0], fill[3]) for fill in fill_rows
    )

    trades_by_id = {row[0]: row for row in orders + fill_rows}
    fills_by_order = defaultdict(list)
    for fill_id, _, order_id in result:
        fills_by_order[order_id].append(trades_by_id[fill_id])
    unmatched_fills = fills_by_order.pop(None)
    assert len(fills_by_order) > 10
    assert all(
        can_fill(trades_by_id[order_id], group)
        for order_id, group in fills_by_order.items()
    )
    for order in (order for order in orders if order[0] not in fills_by_order):
        candidates = [
            fill
            for fill in unmatched_fills
            if fill[4] == order[4] and abs(fill[5] - order[5]) <= orphans.MATCH_WINDOW
        ]
        assert not any(
            can_fill(order, group)
            for size in (2, 3, 4)
            for group in combinations(candidates, size)
        )

    request.getfixturevalue("as_on_a_cluster")
    reordered_df = make_missing_trades_df(
        spark, orders[::-1], exchange[::-1]
    ).repartition(5)
    assert sorted_rows(fills.match_fill_subsets(reordered_df)) == result


def test_many_identical_fills_are_allocated_across_orders(spark):
    orders = [trade(f"b{n}", quantity=300) for n in range(12_000)]
    allocations_df = fills.match_fill_subsets(
        make_missing_trades_df(
            spark, orders, [trade(f"e{n}", at=1) for n in range(36_001)]
        )
    )
    group_sizes_df = (
        allocations_df.groupBy("broker_trade_id")
        .count()
        .toDF("order", "size")
        .groupBy("size")
        .count()
    )
    assert sorted_rows(group_sizes_df) == [(1, 1), (3, 12_000)]
