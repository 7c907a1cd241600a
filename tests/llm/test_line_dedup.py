import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from tests.llm.support import (
    edge_case_texts,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset
from tieout.llm import queries
from tieout.llm.cuckoo import CuckooFilter
from tieout.llm.line_dedup import LineIndex, extract_line_references

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
FOOTER = "Subscribe to our newsletter"


def corpus(seed, doc_ids, lines=60):
    rng = random.Random(seed)
    line_pool = [f"this is shared line number {i}" for i in range(lines)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]

    def sample_line():
        return rng.choice([str, str.title, " {}\r".format, " {}".format])(
            rng.choice(line_pool)
        )

    return [
        (doc_id, "\n".join(sample_line() for _ in range(rng.randint(1, 12))))
        for doc_id in doc_ids
    ]


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def test_cuckoo_filter_removes_only_deleted_keys():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 60_000)
    initial_keys = hashes[:4_000]
    added_keys = hashes[4_000:7_500]
    absent_keys = hashes[10_000:]
    cuckoo_filter = CuckooFilter.of(initial_keys)
    assert (
        cuckoo_filter.insert(added_keys)
        and cuckoo_filter.may_contain(hashes[:7_500]).all()
    )
    cuckoo_filter.delete(initial_keys)
    deserialized = CuckooFilter(cuckoo_filter.to_bytes())
    assert deserialized.may_contain(added_keys).all()
    assert (
        deserialized.may_contain(initial_keys).sum() < 5
        and deserialized.may_contain(absent_keys).sum() < 20
    )
    assert not cuckoo_filter.insert(absent_keys)


def test_dedup_matches_brute_force(spark, either_route):
    rows = corpus(0, [*range(50), 3, None, None]) + list(
        enumerate(edge_case_texts(), 100)
    )
    rows += rows[:2]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    _, deduped_df = LineIndex.dedup(docs)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert row_multiset(deduped_df, *RESULT_COLUMNS) == brute_force_line_dedup(rows)


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    first_batch = corpus(1, range(12), lines=10)
    second_batch = corpus(2, range(12, 90))
    LineIndex.empty(spark, shards=2).insert(make_texts_df(spark, first_batch)).save(
        str(tmp_path)
    )
    after_insert = LineIndex.load(spark, str(tmp_path)).insert(
        make_texts_df(spark, second_batch + first_batch[:3])
    )
    assert row_multiset(
        after_insert.apply(make_texts_df(spark, first_batch + second_batch)),
        *RESULT_COLUMNS,
    ) == brute_force_line_dedup(first_batch + second_batch)

    remaining_rows = first_batch[2:] + second_batch[:8]
    after_delete = after_insert.delete(
        make_texts_df(spark, [(doc_id, None) for doc_id in (0, 1, *range(20, 95))])
    )
    assert row_multiset(
        after_delete.apply(make_texts_df(spark, remaining_rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(remaining_rows)
    candidates_df = after_delete.suspects(
        extract_line_references(
            make_texts_df(spark, first_batch + second_batch), after_delete.rule
        )
    )
    assert set(row_multiset(candidates_df, "key")) == set(
        row_multiset(after_delete.boilerplate(), "key")
    )


def test_shard_count_scales_with_boilerplate(spark, tmp_path):
    first_batch = corpus(1, range(12), lines=4)
    second_batch = corpus(2, range(12, 90))
    initial_index = LineIndex.empty(spark, shards=1, shard_keys=16).insert(
        make_texts_df(spark, first_batch)
    )
    initial_index.insert(make_texts_df(spark, second_batch)).save(str(tmp_path))
    after_insert = LineIndex.load(spark, str(tmp_path))
    assert (
        initial_index.rule.shards == 1
        and after_insert.members == after_insert.boilerplate().count() > 60
    )
    assert (
        max(
            row_multiset(
                after_insert.rule.with_shard(after_insert.boilerplate()), "shard"
            ).values()
        )
        <= 16
    )
    assert row_multiset(
        after_insert.apply(make_texts_df(spark, first_batch + second_batch)),
        *RESULT_COLUMNS,
    ) == brute_force_line_dedup(first_batch + second_batch)

    after_delete = after_insert.delete(make_texts_df(spark, second_batch))
    assert after_delete.members == initial_index.members
    assert row_multiset(
        after_delete.apply(make_texts_df(spark, first_batch)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(first_batch)


def test_empty_table(spark):
    assert LineIndex.dedup(make_texts_df(spark, []))[1].isEmpty()


def test_report_keeps_boilerplate_in_document_with_highest_id(spark, tmp_path):
    docs = make_texts_df(
        spark,
        [(1, f"a\n{FOOTER}\n{FOOTER}"), (2, FOOTER.upper()), (3, FOOTER), (4, None)],
    )
    expected = [(1, 3, 2, "a"), (2, 1, 1, ""), (3, 1, 0, FOOTER), (4, 1, 0, "")]
    report = queries.deduplicated_lines(spark, write_tables(tmp_path, documents=docs))
    assert row_multiset(report) == Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )
