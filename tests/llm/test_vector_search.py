import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns, write_tables
from tests.support import row_multiset
from tieout.llm import queries
from tieout.llm.corpus import materialize_large_rows
from tieout.llm.vector_search import ApproximationFile, TopKSearch, build_index, top_k
from tieout.plans.frames import create_literal_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows, is_query, k=10):
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector) and None not in vector
    ]
    neighbors = Counter()
    for query_id, query in (row for row in rows if is_query(row[0])):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        neighbors.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )
    return neighbors


@pytest.mark.parametrize(("bits", "block_values"), [(8, 10**6), (1, 150)])
def test_top_k_matches_brute_force(spark, either_route, bits, block_values):
    vectors = (
        np.random.default_rng(0).integers(-9, 10, (200, 6)).tolist() + [[9] * 6] * 100
    )
    edge_cases = [
        None,
        [1, None],
        [],
        [0] * 6,
        [50],
        [1] * 9,
        [2**62, -(2**62)],
        [2**62] * 6,
        [2**40 + 1],
        [-(2**63)],
    ]
    rows = [
        *enumerate(vectors),
        *zip(range(500, 600, 5), edge_cases),
        (None, [99] * 6),
        (7, vectors[7]),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, VECTORS_SCHEMA)
    )
    neighbors_df = top_k(
        build_index(vectors_df, bits, block_values),
        vectors_df.filter("vec_id % 5 = 0"),
        block_values=block_values,
    )
    assert row_multiset(neighbors_df) == brute_force_knn(
        rows, lambda vec_id: vec_id % 5 == 0
    )


def test_top_k_deduplicates_queries(spark, either_route):
    vectors_df = create_literal_df(
        spark, [(0, [1]), (0, [1]), (1, [5]), (2, [4]), (3, [3])], VECTORS_SCHEMA
    )
    assert row_multiset(
        top_k(build_index(vectors_df), vectors_df.filter("vec_id = 0"), k=2)
    ) == Counter([(0, 1, 1, 5), (0, 2, 2, 4)])


def test_bounds_prune_most_exact_reads_and_prune_more_in_later_files():
    vectors = np.random.default_rng(1).normal(0, 128, (50_000, 64)).astype(np.int64)
    first_file, *later_files = (
        ApproximationFile.build(ids, vectors[ids], 8)
        for ids in np.split(np.arange(50_000), 10)
    )
    search = TopKSearch(np.arange(20), vectors[:20], 10, skip_own_id=False)
    search.scan(first_file)
    first_file_reads = search.exact_reads
    neighbor_ids = search.through(later_files)["vec_id"].to_numpy().reshape(20, 10)
    assert (
        neighbor_ids.tolist()
        == np.argsort(-(vectors[:20] @ vectors.T), kind="stable")[:, :10].tolist()
    )
    assert first_file_reads < 20 * 100
    assert (
        search.exact_reads - first_file_reads < first_file_reads * len(later_files) / 2
    )


@pytest.mark.parametrize(
    ("least", "most", "width"),
    [
        (0, 0, 1),
        (-128, 127, 1),
        (5, 128, 2),
        (-(2**15) - 1, -2, 4),
        (-(2**63), 2**63 - 1, 8),
    ],
)
def test_file_round_trips_in_narrowest_integer_dtype(least, most, width):
    vectors = np.array([[least, most], [most, most]])
    row = ApproximationFile.build(np.arange(2), vectors, 8).to_row(0)
    [deserialized] = ApproximationFile.from_rows(row)
    assert (
        deserialized.vectors.tolist() == vectors.tolist()
        and deserialized.vectors.itemsize == width
    )


def test_large_rows_are_written_in_small_row_groups(spark):
    rng = np.random.default_rng(2)
    df = create_literal_df(
        spark, [(rng.bytes(2**20),) for _ in range(40)], "cells binary"
    ).coalesce(1)
    [file] = materialize_large_rows(df).inputFiles()
    footer = pq.read_metadata(file)
    assert footer.num_rows == 40 and footer.num_row_groups >= 4


def test_small_query_set_does_not_shuffle_index(spark, capsys):
    vectors_df = create_literal_df(
        spark, [(vec_id, [vec_id, 1]) for vec_id in range(20)], VECTORS_SCHEMA
    )
    top_k(build_index(vectors_df), vectors_df.filter("vec_id < 3")).explain()
    assert "Exchange" not in capsys.readouterr().out.split("MapInArrow")[1]


def test_report_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.3]),
        (1, [0.25, -1e-9]),
        (100, [math.nan, 1.0]),
        (2, [-math.inf, 0.0]),
        (3, None),
        (4, [0, 0]),
    ]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<float>"
    )
    report_df = queries.nearest_vectors(
        spark, write_tables(tmp_path, embeddings=embeddings_df)
    )
    assert report_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert row_multiset(report_df) == Counter(
        [(0, 1, 1, 512 * 256 + 308), (0, 2, 4, 0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_top_k_is_empty_without_other_vectors(spark, either_route, rows):
    vectors_df = create_literal_df(spark, rows, VECTORS_SCHEMA)
    assert not top_k(build_index(vectors_df), vectors_df).collect()


def test_top_k_is_empty_without_queries(spark):
    vectors_df = create_literal_df(spark, [(1, [1]), (2, [2])], VECTORS_SCHEMA)
    assert not top_k(build_index(vectors_df), vectors_df.filter("vec_id = 0")).collect()
