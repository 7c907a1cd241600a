"""Count tokens per document in flat, unindexed token files by scanning for separators.

Each file is a raw array of token ids in which a separator id terminates each document. Files are split into blocks by
byte range, so that many tasks can scan one large file. Documents can cross block boundaries, so a prefix scan over one
summary row per block provides the start offset of the block's first document and the number of preceding documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.llm.corpus import materialize_large_rows
from tieout.llm.tasks import limit_arrow_batch_size
from tieout.settings import get_shuffle_partitions
from tieout.sources.folders import qualify_path

BLOCK_TOKENS = 4 * 2**20

# Maps Hadoop URI schemes to Arrow schemes for the file systems where Arrow supports byte-range reads.
_RANGE_READ_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}

_BLOCKS_SCHEMA = "path string, file_tokens long, first long, separators array<long>"


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the document separator id and the NumPy dtype of the stored ids."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        """Bytes per token."""
        return np.dtype(self.dtype).itemsize


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and the path within it."""
    scheme, _, remainder = path.partition(":")
    return FileSystem.from_uri(
        f"{_RANGE_READ_SCHEMES.get(scheme, scheme)}:{quote(remainder, safe='/:@')}"
    )


def list_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each file under ``directory``.

    For storage that only Spark can read, each row also includes the file's full ``content``, which must fit in a task.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(directory)
    )
    supports_range_reads = (
        urlsplit(qualify_path(spark, directory)).scheme in _RANGE_READ_SCHEMES
    )
    return files_df.select(
        "path", "length", *([] if supports_range_reads else ["content"])
    )


def _read_range(path: str, offset: int, size: int) -> bytes:
    file_system, file_path = locate(path)
    with file_system.open_input_file(file_path) as file:
        return file.read_at(size, offset)


def _split_into_blocks(
    files_df: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block, with its starting token offset in ``first``."""
    sized_df = files_df.withColumn(
        "file_tokens", expr(f"length div {token_bytes}")
    ).where("file_tokens > 0 AND path IS NOT NULL")
    block_starts = explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens)))
    if ("content", "binary") in files_df.dtypes:
        content = substring(
            "content",
            (col("first") * token_bytes + 1).cast("int"),
            block_tokens * token_bytes,
        )
        return sized_df.withColumn("first", block_starts).select(
            "path", "file_tokens", "first", content.alias("content")
        )
    blocks_df = (
        sized_df.select("path", "file_tokens")
        .distinct()
        .withColumn("first", block_starts)
    )
    return blocks_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "path", "first"
    )


def _find_separators(
    blocks_df: DataFrame, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Add a ``separators`` column with the file-relative token offsets of each block's separators."""
    limit_arrow_batch_size(blocks_df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            path = block["path"]
            file_tokens = block["file_tokens"]
            start = block["first"]
            num_tokens = min(block_tokens, file_tokens - start)
            content = block.get("content") or _read_range(
                path, start * token_format.width, num_tokens * token_format.width
            )
            offsets = start + np.flatnonzero(
                np.frombuffer(content, token_format.dtype, num_tokens)
                == token_format.separator
            )
            yield pa.record_batch(
                [[path], [file_tokens], [start], [offsets]], schema=schema
            )

    return blocks_df.mapInArrow(scan_blocks, _BLOCKS_SCHEMA)


def count_tokens(
    files_df: DataFrame, token_format: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count the tokens of each document in the files returned by ``list_token_files``.

    Returns one row per document with ``path``, ``doc_index``, ``start``, ``n_tokens`` and ``terminated``.
    ``doc_index`` and the token offset ``start`` are zero-based within each file, and ``n_tokens`` excludes the
    separator. Consecutive separators produce an empty document. Tokens after a file's last separator form a document
    with ``terminated`` set to false; a trailing partial token is ignored.

    Empty files and rows with a null path or length produce no documents. Duplicate paths are read once, and extra
    columns are ignored. A document may span any number of blocks, and results are independent of ``block_tokens``.
    """
    blocks_df = materialize_large_rows(
        _find_separators(
            _split_into_blocks(files_df, token_format.width, block_tokens),
            token_format,
            block_tokens,
        )
    )
    last_separator = try_element_at("separators", lit(-1))

    summaries_df = blocks_df.select(
        "path",
        "first",
        F.size("separators").alias("found"),
        last_separator.alias("last"),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = summaries_df.select(
        "path",
        "first",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias(
            "separator_before"
        ),
    )

    file_end = col("file_tokens")
    is_unterminated = (
        col("first") + block_tokens >= file_end
    ) & ~last_separator.eqNullSafe(file_end - 1)
    doc_ends = when(is_unterminated, array_append("separators", file_end)).otherwise(
        col("separators")
    )
    joined_df = blocks_df.join(prefix_df, ["path", "first"]).withColumn(
        "ends", doc_ends
    )
    doc_bounds = transform(
        "ends",
        lambda end, i: struct(
            (coalesce(get("ends", i - 1), "separator_before") + 1).alias("start"),
            end.alias("end"),
        ),
    )
    return joined_df.select(
        "path", "file_tokens", "documents_before", posexplode(doc_bounds)
    ).select(
        "path",
        (col("documents_before") + col("pos")).alias("doc_index"),
        "col.start",
        (col("col.end") - col("col.start")).alias("n_tokens"),
        (col("col.end") < file_end).alias("terminated"),
    )
