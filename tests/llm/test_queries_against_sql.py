"""Check that reports expressible in SQL exactly match their reference SQL on the sample data."""

import duckdb
import pytest

from tests.support import row_multiset
from tieout.llm import defining_sql, queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.nearest_vectors, defining_sql.NEAREST_VECTORS, id="vectors"
        ),
        pytest.param(
            queries.benchmark_overlaps, defining_sql.BENCHMARK_OVERLAPS, id="overlaps"
        ),
        pytest.param(
            queries.deduplicated_lines, defining_sql.DEDUPLICATED_LINES, id="lines"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    folder = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, str(folder)).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected)
