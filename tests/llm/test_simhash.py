import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    edge_case_texts,
    random_text,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset
from tieout.llm import queries
from tieout.llm.components import connected_components
from tieout.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from tieout.plans.frames import create_literal_df


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = Counter(
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1 if words else 0))
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), count)
        for shingle, count in shingles.items()
    ]
    votes = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > shingles.total())


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_connect_fingerprints_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    bits = [*(1 << bit for bit in range(9 + 3 * distance)), -(2**63)]
    fingerprints = {sum(bit for bit in bits if rng.random() < 0.5) for _ in range(120)}
    similar_pairs = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    edges = row_multiset(
        find_near_duplicate_edges(
            create_literal_df(
                spark, [(value,) for value in [*fingerprints] * 2], "fingerprint long"
            ),
            distance,
        )
    )
    assert set(edges) <= similar_pairs and set(edges.values()) <= {1}
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, similar_pairs
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(100, 140)),
        *((999, n) for n in range(200, 300)),
        (7, 7),
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    )
    assert row_multiset(components_df) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_report_matches_brute_force(spark, tmp_path, either_route):
    rng = random.Random(1)
    base_text = random_text(rng, 400)
    variants = [f"{base_text} {random_text(rng, rng.randint(1, 9))}" for _ in range(25)]
    texts = [
        *edge_case_texts(),
        *variants,
        *[base_text.upper()] * 20,
        "Two words",
        "two\x0bWORDS",
        "a b c d",
        random_text(rng, 50),
    ]
    fingerprints = [simhash(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = brute_force_components(range(len(texts)), similar_pairs)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    report_df = queries.near_duplicate_groups(
        spark, write_tables(tmp_path, documents=make_texts_df(spark, enumerate(texts)))
    )
    assert row_multiset(report_df) == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    expected = [(1, "a b c"), (2, "the id of a copy"), (3, None), (None, "no id")]
    duplicates = [
        (1, "a b c"),
        (2, "A  B C"),
        (None, "a b c"),
        (4, ""),
        (None, "no id"),
    ]
    result_df = drop_near_duplicates(
        with_conflicting_columns(make_texts_df(spark, duplicates + expected))
    )
    assert row_multiset(result_df) == row_multiset(
        with_conflicting_columns(make_texts_df(spark, expected))
    )
