"""Find and remove benchmark passages in training documents, using one FM-index per shard of the corpus.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is an n-gram of
``window_words`` words from a benchmark item, or the whole item if it is shorter but not empty. Each task indexes its
documents one shard at a time, runs a backward search for every window, locates the occurrences and merges them into
spans. Words are compared by value, not by hash, so the result is exact.

The benchmark has ``item_id`` and ``text`` columns. Rows that share an id form one item. Windows from a row with a null
id still match, but no item id is reported for them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.llm.corpus import (
    key_texts_by_document,
    document_key,
    pack_rows,
    stored,
    text_or_empty,
    unpack_rows,
    without,
)
from tieout.llm.fm_index import FMIndex
from tieout.llm.tasks import (
    CHUNK_BYTES,
    to_record_batch,
    as_bytes,
    iter_chunk_slices,
    filter_texts,
    map_block_pairs,
    map_texts,
    concat_ranges,
    make_text_udf,
    schema_with_doc_id,
)
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.settings import get_broadcast_bytes

WINDOW_WORDS = 10

# A benchmark too large to broadcast is split into blocks of this size. The corpus is replicated once per block.
BLOCK_BYTES = 4 * CHUNK_BYTES

# Maps word bytes to lower case and all other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Approximate factor by which an item's text grows when it is split into windows.
_WINDOW_BYTES_PER_BYTE = 6
_ROW_BYTES = 64

_OVERLAPS_SCHEMA = (
    "n_words long, item_ids array<string>, spans array<struct<start: long, end: long>>"
)


def _word_bounds(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in a normalized text."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != 32, prepend=False, append=False)
    )
    return boundaries[::2], boundaries[1::2]


def _tokenize_texts(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts as one dictionary-encoded array, and the word count of each text."""
    normalized = b" ".join(texts).translate(_NORMALIZATION_TABLE)
    starts, ends = _word_bounds(normalized)
    buffers = [
        None,
        pa.py_buffer(np.r_[0, np.cumsum(ends - starts)]),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return words.dictionary_encode(), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


@dataclass(frozen=True, eq=False)
class _Windows:
    """Benchmark windows, each stored as a slice of ``words`` and the index of its item."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words, word_counts = _tokenize_texts(as_bytes(items["text"]))
        lengths = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(word_counts)), window_counts)
        starts = concat_ranges(np.cumsum(word_counts) - word_counts, window_counts)
        return cls(
            words,
            starts,
            lengths[item_indices],
            item_indices,
            items["item_id"].to_pylist(),
        )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(starts[np.r_[0, gaps + 1]].tolist(), max_ends[np.r_[gaps, -1]].tolist())
    )


def _search_shard(
    texts: list[bytes], windows: _Windows
) -> Iterator[tuple[int, list[str], list[tuple[int, int]]]]:
    """Index the texts and yield each one's word count, matching item ids and matching spans."""
    words, word_counts = _tokenize_texts(texts)
    # End each text with a unique terminator so that no match can cross into the next text.
    terminators = len(words.dictionary) + np.arange(len(texts))
    index = FMIndex(
        np.insert(words.indices.to_numpy(), np.cumsum(word_counts), terminators)
    )
    text_starts = np.r_[0, np.cumsum(word_counts + 1)]

    symbols = (
        pc.index_in(windows.words.dictionary, words.dictionary)
        .fill_null(-1)
        .take(windows.words.indices)
    )
    first_rows, match_counts = index.search(
        symbols.to_numpy(), windows.starts, windows.lengths
    )

    # Deduplicate windows with the same length and index rows, so a phrase shared by many items is located only once.
    matched = np.flatnonzero(match_counts)
    matched = matched[np.lexsort((first_rows[matched], windows.lengths[matched]))]
    phrase_keys = windows.lengths[matched] * text_starts[-1] + first_rows[matched]
    _, first_windows, window_counts = np.unique(
        phrase_keys, return_index=True, return_counts=True
    )
    unique_windows = matched[first_windows]
    positions = index.locate(
        concat_ranges(first_rows[unique_windows], match_counts[unique_windows])
    )
    sort_order = np.argsort(positions)
    positions = positions[sort_order]
    phrases = np.repeat(np.arange(len(unique_windows)), match_counts[unique_windows])[
        sort_order
    ]

    boundaries = np.searchsorted(positions, text_starts).tolist()
    for word_count, text_start, lo, hi in zip(
        word_counts.tolist(), text_starts.tolist(), boundaries, boundaries[1:]
    ):
        if lo == hi:
            yield word_count, [], []
            continue
        starts = positions[lo:hi] - text_start
        text_phrases = phrases[lo:hi]
        unique_phrases = np.unique(text_phrases)
        items = np.unique(
            windows.items[
                matched[
                    concat_ranges(
                        first_windows[unique_phrases], window_counts[unique_phrases]
                    )
                ]
            ]
        )
        item_ids = sorted({windows.item_ids[item] for item in items} - {None})
        yield word_count, item_ids, _merge_spans(
            starts, starts + windows.lengths[unique_windows[text_phrases]]
        )


def _size(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 0


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )


def _build_broadcast_search(
    items: DataFrame, window_words: int
) -> Callable[[list[bytes]], Iterator[tuple]] | None:
    """Broadcast the benchmark and return a shard search function, or None if it exceeds the broadcast threshold."""
    spark = items.sparkSession
    if _size(items) * _WINDOW_BYTES_PER_BYTE > get_broadcast_bytes(spark):
        return None
    broadcast_windows = spark.sparkContext.broadcast(
        vars(_Windows.of(items.toArrow(), window_words))
    )
    return lambda texts: _search_shard(texts, _Windows(**broadcast_windows.value))


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    num_blocks = max(math.ceil(_size(df) / block_bytes), 1)
    return (
        df.distinct().withColumn("block", pmod(xxhash64(*df.columns), lit(num_blocks))),
        num_blocks,
    )


def _search_in_blocks(
    docs: DataFrame, items: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Search every shard against every block of an arbitrarily large benchmark and merge the partial results."""
    texts = key_texts_by_document(docs).withColumn("text", text_or_empty())
    schema = schema_with_doc_id(texts, _OVERLAPS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def search_block_pair(doc_block: pa.Table, item_block: pa.Table) -> pa.Table:
        windows = _Windows.of(item_block, window_words)
        doc_ids, doc_texts = (
            doc_block[name].combine_chunks() for name in ("doc_id", "text")
        )
        return pa.Table.from_batches(
            to_record_batch(
                doc_ids[shard],
                _search_shard(as_bytes(doc_texts[shard]), windows),
                arrow_schema,
            )
            for shard in iter_chunk_slices(doc_texts)
        )

    partial_results = stored(
        map_block_pairs(
            *_assign_blocks(texts, block_bytes),
            *_assign_blocks(items, block_bytes),
            search_block_pair,
            schema,
        )
    )
    item_ids = array_sort(array_distinct(flatten(collect_list("item_ids"))))
    doc_items = partial_results.groupBy("doc_id", "n_words").agg(
        item_ids.alias("item_ids")
    )

    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_spans = partial_results.select("doc_id", inline("spans")).withColumn(
        "after_gap", col("start") > prev_max_end
    )
    numbered = partial_spans.withColumn("span", count_if("after_gap").over(by_start))
    merged = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = merged.groupBy("doc_id").agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )

    results = doc_items.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return broadcast_join_if_small(
        texts.select("doc_id"), results, ["doc_id"]
    ).withColumn("doc_id", col("doc_id.doc_id"))


def _count_span_words(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matching benchmark ``item_ids``, matching ``spans`` and ``n_hit``.

    Item ids are sorted strings. A span is a zero-based word range from ``start`` to ``end`` (exclusive); spans are
    never overlapping or adjacent, and ``n_hit`` counts their words. No shuffle is needed if the benchmark's measured
    size fits the session's broadcast threshold. A larger one is searched in blocks of ``block_bytes``, with the same
    result.

    Null text has no words, and a text longer than a shard gets its own shard. Duplicate rows and rows with null ids
    each get a result, other columns are ignored, and an empty benchmark matches nothing.
    """
    if search := _build_broadcast_search(
        _select_benchmark_items(benchmark), window_words
    ):
        overlaps = map_texts(docs, search, _OVERLAPS_SCHEMA)
    else:
        overlaps = _search_in_blocks(
            docs, _select_benchmark_items(benchmark), window_words, block_bytes
        )
    return overlaps.withColumn("n_hit", _count_span_words("spans"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    if search := _build_broadcast_search(
        _select_benchmark_items(benchmark), window_words
    ):
        return filter_texts(
            docs, lambda texts: (not spans for _, _, spans in search(texts))
        )
    return without(
        docs,
        find_overlaps(key_texts_by_document(docs), benchmark, window_words).where(
            "n_hit > 0"
        ),
    )


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
    if not spans:
        return text
    starts, ends = _word_bounds(text.translate(_NORMALIZATION_TABLE))
    boundaries = [
        0,
        *(
            offset
            for span in spans
            for offset in (starts[span["start"]], ends[span["end"] - 1])
        ),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with each matching span removed, from the start of its first word to the end of its last."""
    spans = (
        find_overlaps(key_texts_by_document(docs), benchmark, window_words)
        .where("n_hit > 0")
        .select("doc_id", "spans")
    )
    with_spans = broadcast_join_if_small(
        pack_rows(docs, doc_id=document_key()), spans.distinct(), ["doc_id"], "left"
    )
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, "binary")
    return unpack_rows(
        with_spans,
        {
            "text": remove_spans_udf(col("row.text").cast("string"), "spans").cast(
                "string"
            )
        },
    )
