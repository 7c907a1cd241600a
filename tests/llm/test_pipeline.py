import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    make_documents_df,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset
from tieout.llm.corpus import stored
from tieout.plans.frames import create_literal_df


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 12)
    clean = [
        (doc_id, random_text(rng, 40), "ka", ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    clean += [
        (None, random_text(rng, 40), None, "a"),
        (60, edge_case_texts()[-1], "ka", None),
    ]
    non_alphabetic = [
        (100, None, None, None),
        (101, "", "ka", "a"),
        (102, "12 ?", "ka", "a"),
    ]
    duplicates = [clean[0], (103, clean[1][1].upper(), "ka", "b")]
    contaminated = [(104, f"{random_text(rng, 30)} {benchmark_text}", "ka", "a")]
    folder = write_tables(
        tmp_path,
        benchmark=create_literal_df(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA),
    )

    def make_df(rows):
        return with_conflicting_columns(make_documents_df(spark, rows))

    results = [make_df(clean + non_alphabetic + duplicates + contaminated)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], folder)))
    (
        input_df,
        identified_df,
        deduplicated_df,
        decontaminated_df,
        mixed_df,
        sharded_df,
    ) = results

    assert row_multiset(identified_df) == row_multiset(
        make_df(clean + duplicates + contaminated)
    )
    assert row_multiset(deduplicated_df) == row_multiset(make_df(clean + contaminated))
    assert row_multiset(decontaminated_df) == row_multiset(make_df(clean))
    assert mixed_df.columns == input_df.columns and set(row_multiset(mixed_df)) <= set(
        row_multiset(decontaminated_df)
    )
    assert set(row_multiset(mixed_df.filter("source = 'a'"), "doc_id").values()) == {3}
    assert row_multiset(sharded_df, *input_df.columns) == row_multiset(mixed_df)
    assert len(row_multiset(sharded_df, "shard", "slot")) == mixed_df.count()


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        documents=make_documents_df(spark, []),
        benchmark=create_literal_df(spark, [], BENCHMARK_SCHEMA),
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
        and result_df.isEmpty()
    )


def test_written_shards_follow_curriculum(spark, tmp_path):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, random_text(rng, 12), "ka", "aaaaabbc"[doc_id % 8])
            for doc_id in range(1_600)
        ],
    )
    folder = write_tables(
        tmp_path,
        documents=docs_df,
        benchmark=create_literal_df(spark, [], BENCHMARK_SCHEMA),
    )
    corpus_pipeline.main([folder, f"{tmp_path}/shards"])

    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert row_multiset(shards_df, "shard") == {(shard,): 100 for shard in range(16)}
    # Source c's weight rises from 0.5/8 to 1.5/8: 31 of 400 documents in the first quarter and 69 in the last.
    source_c_df = shards_df.filter("source = 'c'")
    assert [
        source_c_df.filter(quarter).count() for quarter in ("slot < 25", "slot >= 75")
    ] == pytest.approx([31, 69], abs=8)
