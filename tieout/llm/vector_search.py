"""Exact top-k inner product search using vector-approximation files (VA-files).

Vectors are hash-partitioned into blocks. Each block has a VA-file that quantizes every component to one of a few
cells, whose boundaries give a lower and an upper bound on every score. A search scans those bounds, then reads exact
vectors in descending order of upper bound until no remaining vector can enter the top k. Each task keeps a running
top k across files, which prunes almost all vectors in later files.
See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces" (1998).

Input rows have a ``vec_id`` and an integer array ``vector``. Rows with a null id, vector or component are dropped.
Shorter vectors are zero-padded, indexed rows are not deduplicated, and scores are clamped to the range of a long.
Extra columns are ignored, and an empty table produces no results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tieout.llm.corpus import stored, materialize_large_rows
from tieout.llm.tasks import limit_arrow_batch_size, map_block_pairs
from tieout.plans.skew import row_salt_hash
from tieout.settings import get_broadcast_bytes

# Average number of components per block of vectors or queries.
BLOCK_VALUES = 2**19

# When the queries are too large to broadcast, each query block is shuffled to groups of this many files.
_FILES_PER_TILE = 4

_BOUNDS_BATCH_SIZE = 2**20
_LONG = np.iinfo(np.int64)

# Doubles represent integers up to this limit exactly. Bounds that may exceed it are widened by this relative margin.
_EXACT_IN_DOUBLE = 2.0**51
_ROUNDING_MARGIN = 1e-9

_INDEX_SCHEMA = (
    "block int, ids array<long>, marks array<long>, cells binary, vectors binary"
)
_RESULT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("query_id", "vec_id", "score")]
)


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component ``x`` to ``floor(scale * x)``, or to null if ``x`` is null or not finite."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(x * scale)),
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.filter(
        isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    )


def _assign_blocks(vectors_df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the vectors with a hash-assigned ``block`` column, and the number of blocks."""
    total_values = vectors_df.agg(F.sum(size("vector") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_values / block_values)
    return (
        vectors_df.withColumn(
            "block", pmod(row_salt_hash(vectors_df), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True, eq=False)
class ApproximationFile:
    """VA-file for one block of vectors. Cell ``c`` of dimension ``d`` spans ``marks[c, d]`` to ``marks[c + 1, d]``."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Quantize each dimension into ``2 ** bits`` equal-frequency cells."""
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(vectors) - 1, 2**bits + 1).astype(np.int64)
        ]
        cells = [
            np.searchsorted(edges[1:-1], values)
            for edges, values in zip(marks.T, vectors.T)
        ]
        return cls(ids, marks, np.stack(cells, axis=1).astype(np.uint8), vectors)

    def to_row(self, block_id: int) -> pa.Table:
        """Serialize to one index row, storing the exact vectors in the narrowest integer type that fits."""
        item_size = np.min_scalar_type(
            min(int(self.marks.min()), ~int(self.marks.max()))
        ).itemsize
        columns = {
            "block": pa.array([block_id], pa.int32()),
            "ids": [self.ids],
            "marks": [self.marks.ravel()],
        }
        binary_columns = {
            "cells": [self.cells.tobytes()],
            "vectors": [self.vectors.astype(f"<i{item_size}").tobytes()],
        }
        return pa.table(columns | binary_columns)

    @classmethod
    def from_rows(
        cls, rows: pa.Table | pa.RecordBatch
    ) -> Iterator["ApproximationFile"]:
        """Deserialize one VA-file from each index row."""
        for i in range(rows.num_rows):
            ids, marks = (rows[name][i].values.to_numpy() for name in ("ids", "marks"))
            cells = np.frombuffer(rows["cells"][i].as_py(), np.uint8).reshape(
                len(ids), -1
            )
            vector_bytes = rows["vectors"][i].as_py()
            vectors = np.frombuffer(
                vector_bytes, f"<i{len(vector_bytes) // cells.size}"
            ).reshape(cells.shape)
            yield cls(ids, marks.reshape(-1, cells.shape[1]), cells, vectors)

    def fitted(self, queries: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad the queries to this file's dimensionality. Scores are unaffected."""
        num_dims = self.cells.shape[1]
        return np.pad(
            queries[:, :num_dims], [(0, 0), (0, max(num_dims - queries.shape[1], 0))]
        )

    def bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """For each query, yield per-vector lower and upper score bounds from the cells, and an overflow risk flag."""
        marks = self.marks.astype(np.float64)
        centres = np.take_along_axis((marks[1:] + marks[:-1]) / 2, self.cells, axis=0)
        radii = np.take_along_axis((marks[1:] - marks[:-1]) / 2, self.cells, axis=0)
        batch_size = max(_BOUNDS_BATCH_SIZE // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            max_abs_score = np.abs(batch) @ np.abs(marks).max(axis=0)
            may_overflow = max_abs_score >= _EXACT_IN_DOUBLE
            estimate = batch @ centres.T
            max_error = (
                np.abs(batch) @ radii.T
                + (may_overflow * max_abs_score * _ROUNDING_MARGIN)[:, None]
            )
            yield from zip(
                np.minimum(estimate - max_error, _LONG.max),
                np.maximum(estimate + max_error, _LONG.min),
                may_overflow,
            )

    def exact(
        self, query: np.ndarray, indices: np.ndarray, may_overflow: bool
    ) -> np.ndarray:
        """Compute exact scores for the vectors at ``indices``, clamped to the range of a long."""
        if not may_overflow:
            return self.vectors[indices] @ query
        return np.clip(
            self.vectors[indices].astype(object) @ query.astype(object),
            _LONG.min,
            _LONG.max,
        ).astype(np.int64)


class TopKSearch:
    """Tracks each query's top ``k`` vectors across the files scanned so far."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        self._ids, self._scores = np.zeros((2, len(queries), k), np.int64)
        self._held = np.zeros(len(queries), np.int64)
        self.exact_reads = 0

    def _bar(self, query_idx: int) -> float:
        """Return the minimum score needed to enter the query's top k."""
        return (
            self._scores[query_idx, -1]
            if self._held[query_idx] == self._k
            else -math.inf
        )

    def _offer(self, query_idx: int, ids: np.ndarray, scores: np.ndarray) -> None:
        num_results = self._held[query_idx]
        ids = np.concatenate([self._ids[query_idx, :num_results], ids])
        scores = np.concatenate([self._scores[query_idx, :num_results], scores])
        top_indices = np.lexsort((ids, ~scores))[: self._k]
        (
            self._ids[query_idx, : len(top_indices)],
            self._scores[query_idx, : len(top_indices)],
        ) = (ids[top_indices], scores[top_indices])
        self._held[query_idx] = len(top_indices)

    def scan(self, va_file: ApproximationFile) -> None:
        """Update each query's top k from one file, reading only vectors that cannot be pruned by their bounds."""
        queries = va_file.fitted(self._queries)
        k = self._k
        for query_idx, (lower, upper, may_overflow) in enumerate(
            va_file.bounds(queries)
        ):
            candidates = np.flatnonzero(upper >= self._bar(query_idx))
            if self._skip_own_id:
                candidates = candidates[
                    va_file.ids[candidates] != self._query_ids[query_idx]
                ]
            if len(candidates) > k:
                candidates = candidates[
                    upper[candidates] >= np.partition(lower[candidates], -k)[-k]
                ]
            candidates = candidates[np.argsort(-upper[candidates])]
            num_read = 0
            while num_read < len(candidates) and upper[
                candidates[num_read]
            ] >= self._bar(query_idx):
                batch = candidates[num_read : num_read + max(k, num_read // 2)]
                self._offer(
                    query_idx,
                    va_file.ids[batch],
                    va_file.exact(queries[query_idx], batch, may_overflow),
                )
                num_read += len(batch)
            self.exact_reads += num_read

    def through(self, va_files: Iterable[ApproximationFile]) -> pa.Table:
        """Scan the files and return each query's top k, best first, as ``query_id``, ``vec_id`` and ``score``."""
        for va_file in va_files:
            self.scan(va_file)
        filled_mask = np.arange(self._k) < self._held[:, None]
        return pa.table(
            [
                np.repeat(self._query_ids, self._held),
                self._ids[filled_mask],
                self._scores[filled_mask],
            ],
            _RESULT_SCHEMA.names,
        )


def build_index(
    vectors_df: DataFrame, bits: int = 8, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Build and materialize one VA-file row per block, with ``bits`` per component. The index can be saved as Parquet."""
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")

    def build_index_row(block: pa.Table) -> pa.Table:
        va_file = ApproximationFile.build(
            block["vec_id"].to_numpy(), _to_padded_matrix(block["vector"]), bits
        )
        return va_file.to_row(block["block"][0].as_py())

    blocked_df, _ = _assign_blocks(_filter_valid_vectors(vectors_df), block_values)
    return materialize_large_rows(
        blocked_df.groupBy("block").applyInArrow(build_index_row, _INDEX_SCHEMA)
    )


def _estimate_search_bytes(queries_df: DataFrame, k: int) -> int:
    """Estimate the size in bytes of a ``TopKSearch`` over these queries, including its result buffers."""
    num_queries, max_dims = queries_df.agg(count("*"), F.max(size("vector"))).first()
    return num_queries * ((max_dims or 1) + 2 * (k + 1)) * _LONG.bits // 8


def _search_by_broadcast(
    index_df: DataFrame, queries_df: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Broadcast the queries and search each partition of the index."""
    query_table = queries_df.toArrow()
    broadcast_queries = index_df.sparkSession.sparkContext.broadcast(
        (query_table["vec_id"].to_numpy(), _to_padded_matrix(query_table["vector"]))
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        va_files = (
            va_file
            for batch in batches
            for va_file in ApproximationFile.from_rows(batch)
        )
        yield from TopKSearch(*broadcast_queries.value, k, skip_own_id).through(
            va_files
        ).to_batches()

    limit_arrow_batch_size(index_df.sparkSession)
    return index_df.mapInArrow(search_partition, _RESULT_SCHEMA)


def _search_in_tiles(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    skip_own_id: bool,
    block_values: int,
) -> DataFrame:
    """Search every query block against every group of index files."""

    def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        search = TopKSearch(
            query_table["vec_id"].to_numpy(),
            _to_padded_matrix(query_table["vector"]),
            k,
            skip_own_id,
        )
        return search.through(ApproximationFile.from_rows(index_table))

    grouped_df = index_df.withColumn("block", expr(f"block div {_FILES_PER_TILE}"))
    num_groups = 1 + (grouped_df.agg(F.max("block")).first()[0] or 0)
    return map_block_pairs(
        grouped_df,
        num_groups,
        *_assign_blocks(queries_df, block_values),
        search_tile,
        _RESULT_SCHEMA,
    )


def top_k(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id. Identical queries are deduplicated, and different queries with the same id are
    ranked together. If their estimated size fits the session's broadcast threshold, the queries are broadcast and
    ``index_df`` is not shuffled. Otherwise a tiled search gives the same result, so either input may be of any size.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries_df = stored(_filter_valid_vectors(queries_df).distinct())
    if _estimate_search_bytes(unique_queries_df, k) <= get_broadcast_bytes(
        index_df.sparkSession
    ):
        candidates_df = _search_by_broadcast(
            index_df, unique_queries_df, k, skip_own_id
        )
    else:
        candidates_df = _search_in_tiles(
            index_df, unique_queries_df, k, skip_own_id, block_values
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
