"""Tests for facet filtering and pagination."""

import pytest
from pyspark.sql.functions import col

from tests.support import sorted_rows
from tieout.operators import browse
from tieout.plans.frames import create_literal_df
from tieout.plans.ordering import SortKey


@pytest.fixture
def rows(spark):
    values = [("a", 2), ("a", 2), ("b", None), ("b", 1), (None, 3)]
    return create_literal_df(spark, values, "symbol string, hours int")


@pytest.mark.parametrize(
    ("facets", "count"),
    [
        ({}, 5),
        ({"symbol": None}, 5),
        ({"symbol": []}, 0),
        ({"symbol": ["a", "b"], "hours": [1, 3]}, 1),
    ],
)
def test_rows_must_match_all_facets(rows, facets, count):
    assert browse.filter_facets(rows, facets).count() == count


def test_dataframe_facet_does_not_duplicate_rows(rows):
    allowed_df = rows.filter("hours = 2").select("symbol")
    assert sorted_rows(browse.filter_facets(rows, {"symbol": allowed_df})) == [
        ("a", 2),
        ("a", 2),
    ]


def test_missing_display_columns_are_skipped(rows):
    assert browse.select_existing_columns(
        rows, ["hours", "venue", "symbol"]
    ).columns == ["hours", "symbol"]


@pytest.mark.parametrize("top_k_rows", [browse.TOP_K_ROWS, 0], ids=["shallow", "deep"])
def test_pagination_returns_each_row_once_with_nulls_last(
    rows, monkeypatch, top_k_rows
):
    monkeypatch.setattr(browse, "TOP_K_ROWS", top_k_rows)
    sort_keys = [SortKey(col("hours"))]
    pages = [
        sorted_rows(
            browse.page(rows, sort_keys, page_number, size=2), "row_no", "hours"
        )
        for page_number in (1, 2, 3, 4)
    ]
    assert pages == [[(1, 1), (2, 2)], [(3, 2), (4, 3)], [(5, None)], []]


def test_pages_start_at_one(rows):
    with pytest.raises(ValueError, match="start at 1"):
        browse.page(rows, [], 0)


def test_page_count_is_at_least_one(rows):
    counts_df = browse.selection_counts(
        rows, {"all": {}, "a": {"symbol": ["a"]}, "none": {"symbol": []}}, page_size=2
    )
    assert sorted_rows(counts_df) == [
        ("a", 2, 5, 1),
        ("all", 5, 5, 3),
        ("none", 0, 5, 1),
    ]
