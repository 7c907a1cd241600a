"""Tests that approximate queries stay within error bounds of the exact results on sample and edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import row_multiset, sorted_rows, run_sql, write_dataset
from tieout.queries import estimates
from tieout.queries.catalog import build_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward):
    return awkward if request.param == "awkward" else str(data_root / "sf0.01")


def exact(folder, query_name, *columns):
    return list(
        row_multiset(
            run_sql(folder, build_reference_sql(query_name)), *columns
        ).elements()
    )


def assert_quantiles(estimated, values):
    values, count = sorted(values), len(values)
    assert estimated[0] == count
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimated[1:], strict=True):
        min_rank = math.floor((quantile - 0.005) * count)
        max_rank = math.ceil((quantile + 0.005) * count) + 1
        assert (
            values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, count) - 1]
        )


def test_distinct_trades_per_period(spark, folder):
    ids_by_period = defaultdict(list)
    for source, trade_id, ingested_at in exact(
        folder, "raw_trades", "source", "trade_id", "ingested_at"
    ):
        if ingested_at:
            day = ingested_at.date()
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("month", day.replace(day=1)),
            ):
                ids_by_period[source, *period].append(trade_id)
    result = sorted_rows(estimates.approx_distinct_trades(spark, folder))
    assert [row[:4] for row in result] == sorted(
        (*period, len(trade_ids)) for period, trade_ids in ids_by_period.items()
    )
    for row in result:
        assert row[4] == pytest.approx(
            len(set(ids_by_period[row[:3]])), rel=0.05, abs=2
        )


def test_quantiles_of_trade_values(spark, folder):
    values = defaultdict(list)
    for source, symbol, price, quantity in exact(
        folder, "staged_trades", "source", "symbol", "price", "quantity"
    ):
        values[source, symbol].append(float(price * quantity))
    result = sorted_rows(estimates.approx_trade_value_quantiles(spark, folder))
    assert [row[:2] for row in result] == sorted(values)
    for row in result:
        assert_quantiles(row[2:], values[row[:2]])


def test_quantiles_of_resolution_times(spark, folder):
    hours_by_priority = defaultdict(list)
    columns = ("priority", "status", "detected_at", "resolved_at")
    for priority, status, start, end in exact(folder, "read_resolution_log", *columns):
        if status == "RESOLVED" and start and end and start <= end:
            hours_by_priority[priority].append((end - start) / timedelta(hours=1))
    result = sorted_rows(estimates.approx_resolution_quantiles(spark, folder))
    assert [row[0] for row in result] == sorted(hours_by_priority)
    for row in result:
        assert_quantiles(row[1:], hours_by_priority[row[0]])


def test_missing_screen_flags_only_missing_trades_with_high_recall(spark, folder):
    staged_keys = set(exact(folder, "staged_trades", "source", "trade_id"))
    result = sorted_rows(estimates.approx_missing_screen(spark, folder))
    assert [row[:2] for row in result] == sorted(staged_keys)
    for source, other_source in (("broker", "exchange"), ("exchange", "broker")):
        missing_ids = {
            trade_id
            for row_source, trade_id in staged_keys
            if row_source == source and (other_source, trade_id) not in staged_keys
        }
        flagged_ids = {
            trade_id
            for row_source, trade_id, definitely_missing in result
            if row_source == source and definitely_missing
        }
        assert flagged_ids <= missing_ids
        assert len(missing_ids - flagged_ids) <= max(3, 0.03 * len(missing_ids))


def test_frequent_keys(spark, folder):
    expected = []
    for column in ("trade_id", "symbol"):
        rows = exact(folder, "raw_trades", "source", column)
        totals = Counter(source for source, _ in rows)
        counts = Counter(rows).items()
        expected += [
            (feed, column, key, n, totals[feed])
            for (feed, key), n in counts
            if n > 0.005 * totals[feed]
        ]
    assert sorted_rows(estimates.approx_frequent_keys(spark, folder)) == sorted(
        expected
    )


def test_sampled_match_rate_is_within_error_bounds(spark, folder):
    id_count = len(set(exact(folder, "staged_trades", "trade_id")))
    exact_rate = 1 - len(set(exact(folder, "break_report", "trade_id"))) / id_count
    [(sample_size, _, sampled_rate, standard_error)] = sorted_rows(
        estimates.sampled_match_rate(spark, folder)
    )
    assert sample_size == pytest.approx(
        id_count / 10, abs=5 * math.sqrt(0.09 * id_count) + 1
    )
    assert sampled_rate == pytest.approx(
        exact_rate,
        abs=5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
        + 2 / sample_size,
    )
    assert standard_error == pytest.approx(
        math.sqrt(sampled_rate * (1 - sampled_rate) / sample_size)
    )


def test_sampled_match_rate_is_null_for_empty_sample(spark, tmp_path):
    assert sorted_rows(
        estimates.sampled_match_rate(spark, write_dataset(tmp_path))
    ) == [(0, 0, None, None)]
