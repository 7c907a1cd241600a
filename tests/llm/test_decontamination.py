import hashlib
import random
import re
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    edge_case_texts,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset, final_plan
from tieout.llm import queries
from tieout.llm.decontamination import remove_overlaps, drop_contaminated, find_overlaps
from tieout.llm.fm_index import FMIndex, suffix_array
from tieout.plans.frames import create_literal_df


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlaps(doc_id, text, items, ngram_size):
    ngram_index = {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(
            max(len(item_words) - ngram_size, 0) + 1 if item_words else 0
        ):
            ngram_index.setdefault(
                tuple(item_words[start : start + ngram_size]), set()
            ).add(item_id)
    words = tokenize(text)
    hit_mask = [False] * len(words)
    matched_ids = set()
    spans = []
    for length in {len(ngram) for ngram in ngram_index}:
        for start, ngram in enumerate(
            zip(*(words[offset:] for offset in range(length)))
        ):
            if ngram in ngram_index:
                hit_mask[start : start + length] = [True] * length
                matched_ids |= ngram_index[ngram]
    for is_hit, run in groupby(range(len(words)), hit_mask.__getitem__):
        run = list(run)
        spans += [(run[0], run[-1] + 1)] * is_hit
    return (
        doc_id,
        len(words),
        sorted(map(str, matched_ids - {None})),
        spans,
        sum(hit_mask),
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=150),
    st.lists(st.integers(-1, 2), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(symbols, phrase):
    text = [*symbols, 2**20]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text))
    [first_row], [count] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_fm_index_searches_large_batch_of_phrases():
    text = np.random.default_rng(0).permutation(100_000)
    index = FMIndex(text)
    starts = np.arange(len(text) - 2)
    rows, counts = index.search(text, starts, starts % 3 + 1)
    assert (counts == 1).all() and (index.locate(rows) == starts).all()


def test_corpus_block_can_contain_multiple_shards(spark, as_on_a_cluster):
    rows = [(n, f"{'x' * 2**21} {'y ' * n}w{n % 2}") for n in range(5)]
    overlaps_df = find_overlaps(
        make_texts_df(spark, rows),
        create_literal_df(spark, [(7, "w1")], BENCHMARK_SCHEMA),
    )
    assert sorted(
        row_multiset(overlaps_df, "doc_id", "n_words", "n_hit").elements()
    ) == [(n, n + 2, n % 2) for n in range(5)]


def test_overlaps_match_brute_force(spark, either_route):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b7", "é", "É"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [
        *((n, make_text(rng.randint(3, 9))) for n in range(8, 20)),
        (8, make_text(6)),
        (None, make_text(4)),
    ]
    items += [(1, None), (2, "?"), (3, items[0][1]), (4, "ONE")]
    rows = list(
        enumerate(
            [make_text(rng.randint(0, 80)) for _ in range(60)] + edge_case_texts()
        )
    )
    rows += [rows[0], (0, make_text(50)), (None, make_text(50))]
    overlaps_df = find_overlaps(
        make_texts_df(spark, rows),
        create_literal_df(spark, items, BENCHMARK_SCHEMA),
        5,
        block_bytes=2**20,
    )
    actual = [
        (*row[:3], [tuple(span) for span in row.spans], row.n_hit)
        for row in overlaps_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (brute_force_overlaps(*row, items, 5) for row in rows), key=repr
    )


def test_merges_spans_across_benchmark_blocks(spark, as_on_a_cluster):
    items = [(n, f"w{n} w{n + 1}") for n in (0, 1, 2, 4, 9, 10)]
    text = " ".join(f"w{n}" for n in range(14))
    benchmark = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    [row] = find_overlaps(
        make_texts_df(spark, [(1, text)]), benchmark, block_bytes=70
    ).collect()
    assert [tuple(span) for span in row.spans] == [(0, 6), (9, 12)]
    assert row.item_ids == ["0", "1", "10", "2", "4", "9"]


def test_drops_contaminated_documents_or_removes_overlaps(spark, either_route):
    benchmark = create_literal_df(spark, [(1, "the secret answer")], BENCHMARK_SCHEMA)
    clean_rows = [
        (1, "ends with the"),
        (2, "secret answer"),
        (2, "secret answer"),
        (3, None),
        (None, ""),
    ]
    contaminated_rows = [(1, "É: The SECRET,\nanswer! Go"), (None, "the secret answer")]
    docs = with_conflicting_columns(
        make_texts_df(spark, clean_rows + contaminated_rows)
    )
    assert row_multiset(drop_contaminated(docs, benchmark)) == row_multiset(
        with_conflicting_columns(make_texts_df(spark, clean_rows))
    )
    expected_df = make_texts_df(spark, [*clean_rows, (1, "É: ! Go"), (None, "")])
    assert row_multiset(remove_overlaps(docs, benchmark)) == row_multiset(
        with_conflicting_columns(expected_df)
    )


def test_empty_tables(spark, either_route):
    empty_benchmark, benchmark = (
        create_literal_df(spark, rows, BENCHMARK_SCHEMA) for rows in ([], [(1, "a")])
    )
    assert row_multiset(
        find_overlaps(make_texts_df(spark, [(1, "a b")]), empty_benchmark),
        "n_words",
        "n_hit",
    ) == {(2, 0): 1}
    assert row_multiset(
        find_overlaps(make_texts_df(spark, [(1, None)]), benchmark), "n_words", "n_hit"
    ) == {(0, 0): 1}
    assert find_overlaps(make_texts_df(spark, []), benchmark).isEmpty()


def test_report_requires_ten_word_overlap_and_avoids_shuffle(spark, tmp_path):
    item = "a b c d e f g h i j k"
    docs = make_texts_df(spark, [(1, f"x {item[:19]} x"), (2, item[:17])])
    sf_dir = write_tables(
        tmp_path,
        documents=docs,
        benchmark=create_literal_df(spark, [(9, item), (10, item)], BENCHMARK_SCHEMA),
    )
    report = queries.benchmark_overlaps(spark, sf_dir)
    assert set(row_multiset(report)) == {
        (1, 12, 10, 2, hashlib.sha256(b"10,9").hexdigest(), True, "1:11"),
        (2, 9, 0, 0, hashlib.sha256(b"").hexdigest(), False, ""),
    }
    assert "Exchange" not in final_plan(report)
