"""Tests for each type of data quality check against invalid rows."""

import pytest

from tests.support import sorted_rows
from tieout.operators import quality
from tieout.operators.quality import Check
from tieout.plans.frames import create_literal_df


@pytest.fixture
def dirty(spark):
    rows = [
        ("a", 1),
        ("a", 0),
        ("a", -1),
        ("A", None),
        ("", 5),
        ("", 5),
        (None, 5),
        (None, 5),
    ]
    return create_literal_df(spark, rows, "name string, amount int")


@pytest.fixture
def known(spark):
    return create_literal_df(spark, [("a",), ("unused",)], "known string")


def test_checks_return_violations_and_nulls_fail_only_not_null(dirty, known):
    assert sorted_rows(quality.check_not_null(dirty, "amount")) == [("A", None)]
    assert sorted_rows(quality.check_expression(dirty, "amount > 0")) == [
        ("a", -1),
        ("a", 0),
    ]
    assert sorted_rows(quality.check_unique(dirty, "name")) == [("", 2), ("a", 3)]
    for accepted_values in (["a"], known):
        assert sorted_rows(
            quality.check_accepted_values(dirty, "name", accepted_values)
        ) == [("", 2), ("A", 1)]


def test_quality_report_counts_failures_per_check(dirty, known):
    suite = {
        "dirty": [
            Check("name", quality.NOT_NULL),
            Check("name", quality.UNIQUE),
            Check("name", quality.ACCEPTED, known),
            Check("amount", quality.ACCEPTED, [1, 5]),
            Check("amount", quality.RANGE, "amount BETWEEN 0 AND 1"),
        ],
        "empty": [Check("name", quality.NOT_NULL)],
    }
    assert sorted_rows(
        quality.quality_report({"dirty": dirty, "empty": dirty.limit(0)}, suite)
    ) == [
        ("dirty", "amount", "accepted", 2, False),
        ("dirty", "amount", "range", 5, False),
        ("dirty", "name", "accepted", 2, False),
        ("dirty", "name", "not_null", 2, False),
        ("dirty", "name", "unique", 2, False),
        ("empty", "name", "not_null", 0, True),
    ]


def test_standard_suite_has_56_checks(known):
    assert sum(map(len, quality.standard_suite(known).values())) == 56
