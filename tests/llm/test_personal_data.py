"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_texts,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset
from tieout.llm import queries
from tieout.llm.personal_data import find_personal_data, redact, find_spans

CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a.@-+ (0é",
    "1",
    "25",
    "256",
    "007",
    "1.2.3",
    "b.co",
    "+1 555",
    CARD,
    "0" * 16,
]
OBFUSCATED_FRAGMENTS = [
    "＠",
    "１",
    "​",
    "[at]",
    " at ",
    " dot ",
    "(.)",
    " one",
    " un",
    "plus ",
    "TWO-",
    "ſix",
    "o​ne",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS + OBFUSCATED_FRAGMENTS), max_size=25).map(
        "".join
    )
)
def test_unobfuscated_spans_match_reference_rules(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == expected
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot roe AT mail DOT example DOT com"),
        ("email", "jane(at)example[.]org"),
        ("email", "jane84 at example.com"),
        ("email", "jane.roe at mail.example.org"),
        ("email", "jаne＠exa​mple。org"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "１９２．０．２．⑰"),
        ("card", "four one one one 1111-1111 eins eins uno one"),
        ("phone", "plus one five five five 010 zéro un deux trois"),
        ("phone", "+١ ٥٥٥ ٠١٠ ٠١٢٣"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguise):
    text = f"😀 so­me two or three, {disguise}, then ｍｏｒｅ"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ] == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "since 2019 at example.com",
        "at one dot two",
        "be at home.Then",
        "un deux trois",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_scans_repetitive_input_in_linear_time():
    for fragment in ("a", "1", "1.", "a@", "+", "1 ", "one ", "a at ", "@a-"):
        assert len(find_spans(fragment * 100_000)) <= 25_000


def test_find_personal_data_matches_find_spans_for_each_row(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b.com", *OBFUSCATED_FRAGMENTS], k=7))
        for _ in range(3_000)
    ] + edge_case_texts()
    rows = [
        *enumerate(texts),
        (None, CARD),
        (None, CARD),
        (0, edge_case_texts()[-1] + "a@b.co"),
    ]
    actual = find_personal_data(
        with_conflicting_columns(make_texts_df(spark, rows))
    ).collect()
    expected = [
        (doc_id, [tuple(span) for span in find_spans(text or "")])
        for doc_id, text in rows
    ]
    assert sorted(
        ((row.doc_id, list(map(tuple, row.spans))) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert find_personal_data(make_texts_df(spark, [])).isEmpty()


def test_redacts_overlapping_spans_once(spark):
    docs = make_texts_df(
        spark, [(1, f"é jane dot roe@example.org, {CARD}."), (2, None), (3, "")]
    )
    expected_df = make_texts_df(spark, [(1, "é <EMAIL>, <CARD>."), (2, None), (3, "")])
    assert row_multiset(redact(with_conflicting_columns(docs))) == row_multiset(
        with_conflicting_columns(expected_df)
    )


def test_report_counts_only_unobfuscated_identifiers(spark, tmp_path):
    docs = make_texts_df(spark, [(1, "😀 1.2.3.4 a@b.co c[at]d.co"), (2, None)])
    assert set(
        row_multiset(
            queries.personal_data_spans(spark, write_tables(tmp_path, documents=docs))
        )
    ) == {
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(b"email:10:16,ip:2:9").hexdigest(),
            "email:10:16,email:17:26,ip:2:9",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    }
