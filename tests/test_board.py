"""Check that dashboard views over the published tables match the reference SQL over the raw tables."""

from dataclasses import replace

import pytest

from tests.support import AS_OF, row_multiset, sorted_rows, run_sql
from tieout import Board, Dataset, Warehouse
from tieout.board import VIEWS
from tieout.jobs import intake, publishing
from tieout.queries.catalog import build_reference_sql
from tieout.sources.warehouse import OutOfOrderError

QUERY_BY_VIEW = {
    "summary": "match_summary",
    "by-priority": "breaks_by_priority",
    "by-type": "breaks_by_type",
    "facets": "facet_values",
    "breaks": "break_report",
    "queue-kpis": "queue_kpis",
    "queue": "triage_list",
    "triage": "triage_list",
    "details": "break_detail",
    "tracker-kpis": "tracker_kpis",
    "tracker": "resolution_tracker",
    "resolution-times": "resolution_time_by_type",
}


@pytest.fixture(scope="module")
def board(spark, awkward, tmp_path_factory):
    dataset = Dataset(spark, awkward)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("board")))
    intake.stage_history(warehouse, dataset.raw_feeds())
    publishing.publish_reports(warehouse, dataset.resolution_log(), AS_OF)
    return Board(warehouse, AS_OF, page_size=10**6)


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_reference_sql(board, awkward, view):
    view_df = VIEWS[view](board)
    expected = run_sql(awkward, build_reference_sql(QUERY_BY_VIEW[view]))
    common_columns = [
        column for column in expected.column_names if column in view_df.columns
    ]
    assert set(expected.column_names) - set(common_columns) <= {
        "list_rank",
        "break_category",
        "priority_order",
    }
    assert row_multiset(view_df, *common_columns) == row_multiset(
        expected, *common_columns
    )


def test_work_queue_page_is_sorted(board, awkward):
    expected = run_sql(awkward, build_reference_sql("queue_page"))
    second_page_df = (
        replace(board, page=2, page_size=20).work_queue().select(*expected.column_names)
    )
    assert [tuple(row) for row in second_page_df.collect()] == sorted_rows(expected)


def test_status_filter_overrides_defaults_without_changing_kpis(board):
    filtered_board = replace(
        board, facets={"status": ["RESOLVED"], "priority": ["LOW"], "symbol": None}
    )
    assert set(
        row_multiset(filtered_board.tracked_entries(), "status", "priority")
    ) == {("RESOLVED", "LOW")}
    assert row_multiset(filtered_board.tracker_kpis()) == row_multiset(
        board.tracker_kpis()
    )


def test_unpublished_report_raises_error(warehouse):
    with pytest.raises(OutOfOrderError, match="no break report"):
        Board(warehouse, AS_OF).breaks()
