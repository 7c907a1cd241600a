"""Remove boilerplate lines shared by many documents, using an index that supports incremental inserts and deletes.

Texts are split on line feeds. A line's key is a 128-bit digest of the line after trimming ASCII whitespace and
lowercasing A-Z. A line is boilerplate if it meets the minimum length and occurs in enough documents. All of its
occurrences are removed, except in the document with the largest ID.

The index has three tables: document-to-key references, exact reference counts per key, and one cuckoo filter per shard
holding the current boilerplate keys. The filters rule out most lines at a cost of a few bytes per boilerplate key, and
the remaining candidates are verified against the counts. A key is inserted into its filter when its count reaches the
threshold and deleted when it drops below, so deleting documents gives the same results as never inserting them. The
index is resharded as the boilerplate grows, which keeps every filter small enough for one task.

IDs are integers. Rows with the same ID count as one document. Rows with a null ID also count as one document, which
has the smallest possible ID.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tieout.llm.corpus import (
    pack_rows,
    stored,
    materialize_large_rows,
    text_or_empty,
    unpack_rows,
)
from tieout.llm.cuckoo import CuckooFilter
from tieout.llm.tasks import decode_utf8, map_texts, make_text_udf
from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.plans.frames import create_literal_df
from tieout.settings import get_broadcast_bytes, get_shuffle_partitions

MIN_CHARS = 20
MIN_DOCUMENTS = 3

# Maximum average number of boilerplate keys per shard. A filter of this many keys takes about 8 MB.
SHARD_KEYS = 2**20

# When the filters are too large to broadcast, each shard's lines are probed in salted groups of about this size.
_LINES_PER_PARTITION = 500_000

_KEY_BYTES = 16
_MIN_DOC_ID = -(2**63)

_RULE_SCHEMA = (
    "min_chars int, min_documents int, shards int, shard_keys long, members long"
)
_TABLE_SCHEMAS = {
    "references": "doc_id long, key binary",
    "counts": "key binary, refs long, keeper long",
    "filters": "shard long, tags binary",
}


def _doc_id_or_min() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MIN_DOC_ID))


def _document_key_columns() -> dict[str, Column]:
    """Return the join keys from a line back to its text. The text hash avoids skew when many rows share an ID."""
    return {"doc_id": _doc_id_or_min(), "text_hash": xxhash64(text_or_empty())}


def _keys_to_hashes(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the first 64 bits of each key, which the filters use as its hash."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<i8")[::2]


def _serialize_filter(shard: pa.Scalar, cuckoo: CuckooFilter | None) -> pa.Table:
    return pa.table(
        {
            "shard": [shard.as_py()],
            "tags": pa.array([cuckoo and cuckoo.to_bytes()], pa.binary()),
        }
    )


def _build_filter(shard: tuple, members: pa.Table) -> pa.Table:
    return _serialize_filter(*shard, CuckooFilter.of(_keys_to_hashes(members["key"])))


def _build_shard_filters(members: DataFrame) -> DataFrame:
    """Build and materialize one filter per ``shard`` from its keys."""
    return materialize_large_rows(
        members.groupBy("shard").applyInArrow(_build_filter, _TABLE_SCHEMAS["filters"])
    )


def _update_filter(shard: tuple, current: pa.Table, crossings: pa.Table) -> pa.Table:
    """Apply key deletes and inserts to a shard's filter. The returned filter is null if it overflows."""
    hashes = _keys_to_hashes(crossings["key"])
    is_insert = np.array(crossings["enters"].to_pylist(), bool)
    if not current.num_rows:
        return _build_filter(shard, crossings)
    updated = CuckooFilter(bytearray(current["tags"][0].as_py()))
    updated.delete(hashes[~is_insert])
    return _serialize_filter(
        *shard, updated if updated.insert(hashes[is_insert]) else None
    )


@dataclass(frozen=True)
class LineRule:
    """Boilerplate thresholds and sharding settings. ``shard_keys`` is the target capacity of each shard."""

    min_chars: int
    min_documents: int
    shards: int
    shard_keys: int

    def key(self, line: bytes) -> bytes | None:
        """Return the line's key, or None if the trimmed line is shorter than ``min_chars``."""
        trimmed = line.strip()
        if (
            len(trimmed) < 4 * self.min_chars
            and len(decode_utf8(trimmed)) < self.min_chars
        ):
            return None
        return hashlib.sha256(trimmed.lower()).digest()[:_KEY_BYTES]

    def with_shard(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column by hashing each row's ``key``."""
        return df.withColumn("shard", pmod(xxhash64("key"), lit(self.shards)))

    def strip(
        self, text: bytes | None, keys: list[bytes] | None
    ) -> tuple[bytes | None, int, int]:
        """Remove lines matching ``keys`` and return the cleaned text, original line count and dropped line count."""
        if not text or not keys:
            return text, (text or b"").count(b"\n") + 1, 0
        lines, keys_to_drop = text.split(b"\n"), set(keys)
        kept_lines = [line for line in lines if self.key(line) not in keys_to_drop]
        return b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def extract_line_references(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Materialize one row per distinct line ``key`` in each text, with the text's ``doc_id`` and ``text_hash``."""

    def extract_keys(texts: list[bytes]) -> Iterator[tuple[list[bytes]]]:
        return (
            (list(set(map(rule.key, text.split(b"\n"))) - {None}),) for text in texts
        )

    doc_key = struct(
        *(value.alias(name) for name, value in _document_key_columns().items())
    )
    keys = map_texts(
        docs.select(doc_key.alias("doc_id"), "text"), extract_keys, "keys array<binary>"
    )
    return stored(keys.select("doc_id.*", explode("keys").alias("key")))


@dataclass(frozen=True, eq=False)
class LineIndex:
    """Immutable state for incremental line deduplication. Each update returns a new index; the old one stays usable.

    An update writes only the affected references and counts, plus the filters. ``save`` compacts them.
    ``members`` is the number of keys in the filters.
    """

    rule: LineRule
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    members: int = 0

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_chars: int = MIN_CHARS,
        min_documents: int = MIN_DOCUMENTS,
        shards: int = 0,
        shard_keys: int = SHARD_KEYS,
    ) -> "LineIndex":
        """Create an empty index, by default with one shard per shuffle partition."""
        rule = LineRule(
            min_chars,
            min_documents,
            shards or get_shuffle_partitions(spark),
            shard_keys,
        )
        return cls(
            rule,
            **{
                name: create_literal_df(spark, [], schema).limit(0)
                for name, schema in _TABLE_SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load the index saved in ``folder``."""
        *rule_fields, members = spark.read.parquet(f"{folder}/rule").first()
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in _TABLE_SCHEMAS
        }
        return cls(LineRule(*rule_fields), members=members, **tables)

    def save(self, folder: str) -> None:
        """Write the index to a new ``folder``. The rule is written last, so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        rule_df = create_literal_df(
            self.counts.sparkSession,
            [(*astuple(self.rule), self.members)],
            _RULE_SCHEMA,
        )
        rule_df.write.parquet(f"{folder}/rule")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index that also includes the lines of ``docs``. Inserts are idempotent.

        For a small batch, the index tables are only scanned for the affected rows and are not shuffled.
        """
        lines = extract_line_references(docs, self.rule).select("doc_id", "key")
        existing_refs = broadcast_join_if_small(
            self.references, lines.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        new_refs = stored(
            lines.distinct().join(existing_refs, lines.columns, "left_anti")
        )
        return self._add(
            new_refs,
            broadcast_join_if_small(
                self.counts, new_refs.select("key").distinct(), ["key"], "left_semi"
            ),
        )

    def _add(self, new_refs: DataFrame, existing_counts: DataFrame) -> "LineIndex":
        increments = new_refs.groupBy("key").agg(
            count("*").alias("gained"), F.max("doc_id").alias("newcomer")
        )
        previous_count = coalesce("refs", lit(0))
        changes = increments.join(existing_counts, "key", "left").select(
            "key",
            previous_count.alias("refs_before"),
            (previous_count + col("gained")).alias("refs"),
            greatest("keeper", "newcomer").alias("keeper"),
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Return a new index without the given documents. Only ``doc_id`` is required; unknown IDs are ignored."""
        ids = stored(docs.select(_doc_id_or_min().alias("doc_id")).distinct())
        remaining_refs = broadcast_join_if_small(
            self.references, ids, ["doc_id"], "left_anti"
        )
        decrements = stored(
            broadcast_join_if_small(self.references, ids, ["doc_id"], "left_semi")
            .groupBy("key")
            .count()
        )
        affected_refs = broadcast_join_if_small(
            remaining_refs, decrements.select("key"), ["key"], "left_semi"
        )
        remaining_counts = affected_refs.groupBy("key").agg(
            count("*").alias("refs"), F.max("doc_id").alias("keeper")
        )
        changes = decrements.join(remaining_counts, "key", "left").fillna({"refs": 0})
        return self._changed(
            remaining_refs,
            changes.withColumn("refs_before", col("refs") + col("count")),
        )

    def _changed(self, references: DataFrame, changes: DataFrame) -> "LineIndex":
        """Upsert the changed counts and update the filters for keys that cross the threshold in either direction."""
        changes = stored(changes)
        updated_counts = changes.filter("refs > 0").select(*self.counts.columns)
        counts = self.counts.join(
            changes.select("key"), "key", "left_anti"
        ).unionByName(updated_counts)

        was_member, is_member = (
            col(name) >= self.rule.min_documents for name in ("refs_before", "refs")
        )
        member_delta = changes.agg(count_if(is_member) - count_if(was_member)).first()[
            0
        ]
        updated_index = replace(
            self,
            references=references,
            counts=counts,
            members=self.members + member_delta,
        )
        if updated_index.members > self.rule.shards * self.rule.shard_keys:
            return updated_index._resharded()

        crossings = self.rule.with_shard(
            changes.filter(was_member != is_member).select(
                "key", is_member.alias("enters")
            )
        )
        by_shard = self.filters.groupBy("shard").cogroup(crossings.groupBy("shard"))
        filters = materialize_large_rows(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        return replace(updated_index, filters=filters)._regrown()

    def _resharded(self) -> "LineIndex":
        """Rebuild all filters from the exact counts, with enough shards for twice the current number of keys."""
        rule = replace(
            self.rule, shards=math.ceil(2 * self.members / self.rule.shard_keys)
        )
        return replace(
            self,
            rule=rule,
            filters=_build_shard_filters(
                rule.with_shard(self.boilerplate().select("key"))
            ),
        )

    def _regrown(self) -> "LineIndex":
        """Replace overflowed filters with larger ones rebuilt from the exact counts."""
        overflowed = self.filters.filter("tags IS NULL").select("shard")
        if overflowed.isEmpty():
            return self
        members = broadcast_join_if_small(
            self.rule.with_shard(self.boilerplate().select("key")),
            overflowed,
            ["shard"],
            "left_semi",
        )
        return replace(
            self,
            filters=self.filters.filter("tags IS NOT NULL").unionByName(
                _build_shard_filters(members)
            ),
        )

    def boilerplate(self) -> DataFrame:
        """Return each boilerplate ``key``, its reference count (``refs``) and the document retaining it (``keeper``)."""
        return self.counts.filter(col("refs") >= self.rule.min_documents)

    def _probe_in_place(self, lines: DataFrame) -> DataFrame:
        broadcast_filters = lines.sparkSession.sparkContext.broadcast(
            dict(self.filters.collect())
        )

        def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {
                shard: CuckooFilter(tags)
                for shard, tags in broadcast_filters.value.items()
            }
            for batch in batches:
                batch = batch.sort_by("shard")
                hashes = _keys_to_hashes(batch["key"])
                is_candidate = np.zeros(batch.num_rows, bool)
                shards, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
                for shard, start, end in zip(
                    shards, starts, [*starts[1:], batch.num_rows]
                ):
                    is_candidate[start:end] = shard in filters and filters[
                        shard
                    ].may_contain(hashes[start:end])
                yield batch.filter(is_candidate)

        return lines.mapInArrow(probe, lines.schema)

    def _probe_by_shard(self, lines: DataFrame) -> DataFrame:
        """Cogroup lines with their shard's filter. Skewed shards are salted, with the filter replicated per salt."""

        def probe(filter_row: pa.Table, shard_lines: pa.Table) -> pa.Table:
            is_candidate = CuckooFilter(filter_row["tags"][0].as_py()).may_contain(
                _keys_to_hashes(shard_lines["key"])
            )
            return shard_lines.filter(is_candidate).drop_columns("lane")

        all_salt_counts = lines.groupBy("shard").agg(
            ceil(count("*") / _LINES_PER_PARTITION).alias("lanes")
        )
        salt_counts = broadcast(
            stored(all_salt_counts.join(self.filters, "shard", "left_semi"))
        )
        salted = lines.join(salt_counts, "shard").withColumn(
            "lane", pmod(xxhash64("doc_id", "key"), col("lanes"))
        )
        salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        replicated_filters = self.filters.join(salt_counts, "shard").select(
            "shard", "tags", salts
        )
        groups = replicated_filters.groupBy("shard", "lane").cogroup(
            salted.drop("lanes").groupBy("shard", "lane")
        )
        return groups.applyInArrow(probe, lines.schema)

    def suspects(self, references: DataFrame) -> DataFrame:
        """Return the candidate rows whose ``key`` passes the filters: all boilerplate plus a few false positives."""
        size = self.filters.agg(F.sum(octet_length("tags"))).first()[0] or 0
        probe = (
            self._probe_in_place
            if size <= get_broadcast_bytes(references.sparkSession)
            else self._probe_by_shard
        )
        return probe(self.rule.with_shard(references)).drop("shard")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove indexed boilerplate from each row's ``text``, adding ``n_lines`` (before removal) and ``n_dropped``.

        A null or empty text counts as one empty line and is left unchanged. Duplicate rows get the same result, and
        other columns are preserved. Keep the original texts: after deletions, the updated index must be applied to them.
        """
        return self._strip(docs, extract_line_references(docs, self.rule))

    def _strip(self, docs: DataFrame, references: DataFrame) -> DataFrame:
        confirmed = broadcast_join_if_small(
            stored(self.suspects(references)),
            self.boilerplate().select("key", "keeper"),
            ["key"],
        )
        doc_key = _document_key_columns()
        keys_to_drop = (
            confirmed.filter("doc_id != keeper")
            .groupBy(*doc_key)
            .agg(collect_set("key").alias("keys"))
        )
        joined = broadcast_join_if_small(
            pack_rows(docs, **doc_key), keys_to_drop, list(doc_key), "left"
        )
        strip_udf = make_text_udf(
            docs.sparkSession,
            self.rule.strip,
            "text binary, n_lines long, n_dropped long",
        )
        cleaned = joined.select(
            "row", strip_udf(col("row.text").cast("string"), "keys").alias("new")
        )
        counts = {name: col("new")[name] for name in ("n_lines", "n_dropped")}
        return unpack_rows(cleaned, {"text": col("new.text").cast("string"), **counts})

    @classmethod
    def dedup(
        cls,
        docs: DataFrame,
        min_chars: int = MIN_CHARS,
        min_documents: int = MIN_DOCUMENTS,
    ) -> tuple["LineIndex", DataFrame]:
        """Index ``docs`` and return the index with the result of ``apply``, extracting line references only once."""
        empty = cls.empty(docs.sparkSession, min_chars, min_documents)
        references = extract_line_references(docs, empty.rule)
        index = empty._add(references.select("doc_id", "key").distinct(), empty.counts)
        return index, index._strip(docs, references)
