"""Group near-duplicate documents by SimHash, using a meet-in-the-middle search for similar fingerprints.

Two fingerprints are within Hamming distance ``r`` if and only if some value is within half that distance of both. Each
distinct fingerprint is therefore expanded to all variants in its Hamming ball of half the radius, and shuffling by
variant colocates similar ones. Bucket size is bounded by the size of the ball (65 for a maximum distance of 2),
regardless of how many duplicates a text has.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    to_json,
    xxhash64,
)

from tieout.llm.components import connected_components
from tieout.llm.corpus import (
    key_texts_by_document,
    document_key,
    pack_rows,
    stored,
    unpack_rows,
    without,
)
from tieout.llm.tasks import map_texts
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.settings import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_BITS = 64

# Small enough that a batch's per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 2**15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and its 64-bit SimHash ``fingerprint`` as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in more than half of the XXH64
    shingle hashes, counting duplicates. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text with no words has fingerprint 0.
    """

    def fingerprint_chunk(texts: list[bytes]) -> Iterator[tuple[int]]:
        return ((_simhash(text, shingle_words),) for text in texts)

    return map_texts(docs, fingerprint_chunk, "fingerprint long")


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    flips = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) between fingerprints within ``max_distance`` bits, enough to connect all such pairs.

    Fingerprints that share a variant are linked to the one nearest that variant instead of pairwise. If the variant is
    the midpoint of any two, both are also close enough to the nearest one, so the connected components are the same.
    """
    # Repartition explicitly: partitions coalesced by fingerprint data size would be far too few for the exploded variants.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )
    with_masks = distinct.withColumn(
        "mask", explode(lit(_hamming_ball_masks(math.ceil(max_distance / 2))))
    )
    variants = with_masks.select(
        col("fingerprint").bitwiseXOR(col("mask")).alias("variant"), "mask"
    )
    nearest_mask = first("mask").over(
        Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    )
    collisions = variants.withColumn("nearest", nearest_mask).filter("mask != nearest")
    left, right = (col("variant").bitwiseXOR(col(mask)) for mask in ("mask", "nearest"))
    pairs = collisions.select(
        least(left, right).alias("a"), greatest(left, right).alias("b")
    ).distinct()
    return pairs.filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Texts with no words are linked like any other. Null IDs are ignored when labeling, so ``component_id`` is null only
    if all IDs in the component are null. Long texts are not truncated. Duplicate rows each get a result, other columns
    are ignored, and empty input returns no rows.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = stored(
        broadcast_join_if_small(
            fingerprints, roots, ["fingerprint"], "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("members")
    )
    labeled = broadcast_join_if_small(
        with_roots, groups.filter("members > 1").drop("members"), ["root"], "left"
    )
    return labeled.select(
        "doc_id", "fingerprint", coalesce("least_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate group, dropping any duplicates of it."""
    groups = group_near_duplicates(
        key_texts_by_document(docs), shingle_words, max_distance
    )
    row_counts = groups.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicates = stored(row_counts.filter("NOT stays OR count > 1"))
    unique_docs = without(docs, duplicates)
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = broadcast_join_if_small(
        pack_rows(docs, doc_id=document_key()), repeated_ids, ["doc_id"], "left_semi"
    )
    return unique_docs.union(
        unpack_rows(
            repeated_rows.groupBy("doc_id").agg(
                min_by("row", to_json("row")).alias("row")
            )
        )
    )
