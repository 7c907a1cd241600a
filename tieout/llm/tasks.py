"""Helpers for running NumPy and regular expressions inside Spark tasks on bounded chunks of data."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tieout.llm.corpus import text_or_empty
from tieout.settings import get_shuffle_partitions

# Bytes of text a task processes at a time. A longer text is processed on its own.
CHUNK_BYTES = 4 * 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Pickle the operators by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already configures a byte limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert Arrow strings to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for invalid sequences."""
    return text.decode("utf-8", "replace")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_record_batch(
    ids: pa.Array, results: Iterable[Sequence], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch in which each row is an ID followed by its result values. ``ids`` must not be empty."""
    columns = [
        pa.array(values, arrow_type)
        for values, arrow_type in zip(zip(*results), schema.types[1:], strict=True)
    ]
    return pa.record_batch([ids, *columns], names=schema.names)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split ``texts`` into contiguous chunks of about ``CHUNK_BYTES``."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True, return_counts=True
    )
    return (slice(start, start + count) for start, count in zip(starts, counts))


def schema_with_doc_id(docs: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema from the ``doc_id`` field of ``docs`` followed by the fields in ``fields_ddl``."""
    return StructType([docs.schema["doc_id"], *StructType.fromDDL(fields_ddl)])


def map_texts(
    docs: DataFrame, func: Callable[[list[bytes]], Iterable[Sequence]], fields_ddl: str
) -> DataFrame:
    """Apply ``func`` to chunks of texts without a shuffle, returning ``doc_id`` and the ``fields_ddl`` columns per row."""
    limit_arrow_batch_size(docs.sparkSession)
    schema = schema_with_doc_id(docs, fields_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield to_record_batch(
                    batch["doc_id"][chunk],
                    func(as_bytes(batch["text"][chunk])),
                    arrow_schema,
                )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        map_partition, schema
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[list[bytes]], Iterable[bool]]
) -> DataFrame:
    """Filter rows by applying ``predicate`` to chunks of texts, in a single pass without a shuffle."""

    def compute_mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                keep
                for chunk in iter_chunk_slices(texts)
                for keep in predicate(as_bytes(texts[chunk]))
            ],
            pa.bool_(),
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(arrow_udf(compute_mask, "boolean")(text_or_empty()))


def make_text_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap the row-level ``func`` in an Arrow UDF. Its first argument is a text, passed as bytes or None."""
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *other_cols = columns
        return pa.array(
            list(
                map(
                    func,
                    as_bytes(texts),
                    *(column.to_pylist() for column in other_cols)
                )
            ),
            arrow_type,
        )

    return arrow_udf(apply, spark_type)


def map_block_pairs(
    data: DataFrame,
    num_data_blocks: int,
    queries: DataFrame,
    num_query_blocks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to the cross product of ``data`` blocks and ``queries`` blocks, skipping empty blocks.

    Both DataFrames need a zero-based ``block`` column below their block count. Neither is collected or broadcast in full.
    """
    num_partitions = get_shuffle_partitions(data.sparkSession)
    empty_result = to_arrow_schema(schema).empty_table()

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
    ):
        replicated = df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        replicated = replicated.withColumn(block_col, col("block").cast("int"))
        return replicated.repartition(
            num_partitions, "data_block", "query_block"
        ).groupBy("data_block", "query_block")

    def map_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return func(left, right) if left.num_rows and right.num_rows else empty_result

    data_tiles = group_by_tile(data, "data_block", "query_block", num_query_blocks)
    return data_tiles.cogroup(
        group_by_tile(queries, "query_block", "data_block", num_data_blocks)
    ).applyInArrow(map_tile, schema)
