import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset, final_plan, max_partition_rows
from tieout.llm import queries
from tieout.llm.curriculum import apply_training_order, plan_mix
from tieout.plans.frames import create_literal_df


def make_schedules_df(spark, *rows):
    return create_literal_df(spark, rows, "source string, schedule array<double>")


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in weights.keys() - capped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {name: capped.get(name, scale * weights[name]) for name in sources}
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(0)
    sources = rng.choices(
        ["b", "B", "a", "～", "😀", "", None], [40, 4, 9, 20, 2, 3, 12], k=500
    )
    rows = [
        (doc_id, "w w\t" * rng.randint(1, 30), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (600, None, None, "wordless"),
        (601, " ", None, "a"),
        (None, "x y", None, "a"),
    ]
    rows += [(602, "x", None, "a")] * 2
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))

    report = queries.source_mix(
        spark, write_tables(tmp_path, documents=make_documents_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in rows)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in report)
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 15


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedule = [0.0, 4.0, 4.0, 0.0, 0.0, 1.0]
    docs = make_documents_df(
        spark, [(doc_id, "word", None, "s") for doc_id in range(100)]
    )
    plan = plan_mix(
        docs, make_schedules_df(spark, ("s", schedule)), share=2.0
    ).collect()
    grid = np.linspace(0, 1, 100_001)
    cum_weights = np.cumsum(np.interp(grid, np.linspace(0, 1, len(schedule)), schedule))
    expected = grid[
        np.searchsorted(cum_weights / cum_weights[-1], (np.arange(200) + 0.5) / 200)
    ]
    assert sorted(
        position for row in plan for position in row.positions
    ) == pytest.approx(expected, abs=1e-3)
    assert max(row.positions[0] for row in plan) < min(row.positions[1] for row in plan)


def test_training_order_shifts_between_sources(spark):
    rows = [
        (doc_id, "a b", None, "early" if doc_id % 2 else None) for doc_id in range(400)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    mixed_df = apply_training_order(
        docs,
        plan_mix(
            docs, make_schedules_df(spark, ("early", [1.0, 0.0]), (None, [0.0, 1.0]))
        ),
    )
    assert mixed_df.columns == docs.columns and "Python" not in final_plan(mixed_df)
    is_early = np.array([row.source == "early" for row in mixed_df.collect()])
    assert is_early.reshape(4, 100).sum(axis=1) == pytest.approx(
        [87.5, 62.5, 37.5, 12.5], abs=1.5
    )


def test_large_source_plan_avoids_skew_and_is_independent_of_partitioning(
    spark, as_on_a_cluster
):
    docs = make_documents_df(
        spark, [(doc_id, "w " * (doc_id % 7), None, "only") for doc_id in range(2_000)]
    )
    schedules = make_schedules_df(spark, ("only", [1.0]))
    plan, repartitioned_plan = (
        plan_mix(df, schedules, share=1.5) for df in (docs, docs.repartition(5))
    )
    assert max_partition_rows(plan) < 700
    assert sorted(plan.collect()) == sorted(repartitioned_plan.collect())


def test_handles_edge_case_texts_and_schedules(spark):
    rows = [(doc_id, text, None, "s") for doc_id, text in enumerate(edge_case_texts())]
    docs = make_documents_df(
        spark, [*rows, rows[4], (50, "a", None, "unlisted"), (51, "a", None, "off")]
    )
    plan = plan_mix(
        docs,
        make_schedules_df(spark, ("s", [1.0]), ("off", [None, -1.0]), ("absent", None)),
        share=9.0,
    )
    assert row_multiset(apply_training_order(docs, plan), "doc_id") == {
        (3,): 3,
        (4,): 6,
        (5,): 3,
        (6,): 3,
        (7,): 3,
    }
