"""Test that every report handles empty tables, all-null rows and conflicting column names."""

import pytest

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    make_documents_df,
    with_conflicting_columns,
    write_tables,
)
from tieout.llm import queries
from tieout.plans.frames import create_literal_df

PER_DOCUMENT_QUERIES = [
    queries.language_predictions,
    queries.benchmark_overlaps,
    queries.personal_data_spans,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.license_matches,
    queries.shard_assignments,
]


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "all null"])
def rows_and_folder(request, spark, tmp_path_factory):
    documents = with_conflicting_columns(
        make_documents_df(spark, [(None,) * 4] * request.param)
    )
    benchmark = with_conflicting_columns(
        create_literal_df(spark, [(None, None)] * request.param, BENCHMARK_SCHEMA)
    )
    return request.param, write_tables(
        tmp_path_factory.mktemp("hollow"), documents=documents, benchmark=benchmark
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_input_row(spark, rows_and_folder, query):
    row_count, sf_dir = rows_and_folder
    assert len(query(spark, sf_dir).collect()) == row_count
