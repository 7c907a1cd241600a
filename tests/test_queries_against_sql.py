"""Verify that each query with reference SQL returns exactly the same rows as that SQL run in DuckDB."""

from pathlib import Path

import pytest

from tests.support import row_multiset, run_sql, write_dataset
from tieout.queries.catalog import get_all_queries, build_reference_sql, has_sql

EXACT_QUERIES = [name for name in get_all_queries() if has_sql(name)]

# Together, these queries cover every code path that handles hot keys separately.
SKEW_SENSITIVE_QUERIES = [
    "end_of_day_run",
    "break_report_merge",
    "trade_outcomes",
    "matched_trades",
    "match_rate_trend",
    "break_exposure_cube",
    "duplicate_trade_ids",
    "triage_list",
    "apply_break_actions",
    "load_audit",
    "staging_proof",
    "stale_log_entries",
    "mismatch_patterns",
    "ownership_clashes",
    "summary_by_run",
    "break_lifecycle",
    "price_break_context",
    "orphan_case_groups",
    "failed_check_rows",
    "quarantine_and_release",
    "back_out_load",
]

SAMPLE_DATA_QUERIES = [
    "end_of_day_run",
    "break_report",
    "work_queue",
    "apply_break_actions",
    "orphan_one_to_one",
    "volume_by_run",
    "ownership_clashes",
]

# These queries must return their fixed set of rows even when the input is empty.
EMPTY_INPUT_QUERIES = [
    "end_of_day_run",
    "alert_digest",
    "queue_kpis",
    "selection_counts",
    "price_tolerance_what_if",
    "daily_export_manifest",
]


def assert_matches_sql(spark, query_name: str, data_dir: Path | str) -> None:
    result_df = get_all_queries()[query_name](spark, str(data_dir))
    expected = run_sql(data_dir, build_reference_sql(query_name))
    assert sorted(result_df.columns) == sorted(expected.column_names)
    assert row_multiset(result_df) == row_multiset(expected, *result_df.columns)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_cases(spark, awkward, name):
    assert_matches_sql(spark, name, awkward)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_matches_sql_with_hot_keys(spark, awkward, name):
    assert_matches_sql(spark, name, awkward)


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_matches_sql_on_sample_data(spark, data_root, name):
    assert_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_dataset(tmp_path))
