import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_texts,
    random_text,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset
from tieout.llm import queries
from tieout.llm.license_templates import TEMPLATES, Template
from tieout.llm.licenses import (
    GUARANTEED_MATCH_LENGTH,
    LicenseIndex,
    align,
    scan_licenses,
    winnow,
)

INDEX = LicenseIndex()
MIT = TEMPLATES[0].text
NOISE = random_text(random.Random(0), 200, "vl")
LETTERS = st.text("abcdefgh", max_size=40)
WORDS = st.lists(st.sampled_from("abc"), max_size=12)


def find_license_matches(text):
    return [
        (name, coverage, text[start:end])
        for name, _, coverage, start, end in INDEX.matches(text.encode())
    ]


@settings(deadline=None)
@given(
    st.text(
        "abcdefgh", min_size=GUARANTEED_MATCH_LENGTH, max_size=GUARANTEED_MATCH_LENGTH
    ),
    LETTERS,
    LETTERS,
)
def test_texts_with_common_passage_share_a_fingerprint(passage, prefix, suffix):
    assert set(winnow(passage.encode())[0]) & set(
        winnow(f"{prefix}{passage.upper()}{suffix}".encode())[0]
    )


@settings(deadline=None)
@given(WORDS, WORDS)
def test_wide_band_alignment_score_matches_full_smith_waterman(template, words):
    scores = {}
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                2 if word == template_word else -1
            )
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    assert align(template, words, -12, 12).score == max(scores.values(), default=0)


def test_detects_every_template_inside_block_comment():
    for template in TEMPLATES:
        body = "\n * ".join(
            textwrap.wrap(template.text.upper(), 50, break_long_words=False)
        ).rstrip("./")
        assert find_license_matches(f"{NOISE}\n/* {body} */ {NOISE}") == [
            (template.license, 1.0, body)
        ]


def test_coverage_is_fraction_of_template_words_matched():
    words = MIT.split()
    edited_text = " ".join(
        "changed" if i % 10 == 5 else word for i, word in enumerate(words)
    )
    [(name, coverage, _)] = find_license_matches(
        edited_text.replace("subject to", "subject, as the authors see fit, to")
    )
    assert name == "MIT" and coverage == pytest.approx(0.9, abs=0.02)
    first_half = " ".join(words[: len(words) // 2])
    assert find_license_matches(first_half) == []
    assert LicenseIndex(min_coverage=0.4).matches(first_half.encode())[0][
        2
    ] == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Zlib License",
        "Licensed under the Apache License, Version 1.1",
        "An essay on the GNU Lesser General Public License, Version 2.1",
    ],
)
def test_ignores_wrong_name_wrong_version_and_bare_mention(text):
    assert find_license_matches(text) == []


def test_fingerprints_have_high_recall_on_edited_texts_above_min_coverage():
    rng, words = random.Random(1), MIT.split()
    edits = [rng.sample(range(3, len(words) - 3), len(words) // 6) for _ in range(200)]
    texts = [
        " ".join("changed" if i in positions else word for i, word in enumerate(words))
        for positions in edits
    ]
    assert sum(bool(find_license_matches(text)) for text in texts) >= 198


@pytest.mark.parametrize(
    ("text", "name", "coverage"),
    [
        # These notices are synthetic test data.
        ("This work is licensed under a CC BY-NC 4.0 license.", "CC-BY-NC-4.0", 1.0),
        ("This work is licensed under the CC BY-SA 4.0 license.", "CC-BY-SA-4.0", 1.0),
        (
            "It is made available under a CC BY 4.0 International license.",
            "CC-BY-4.0",
            1.0,
        ),
        ("Released under MIT License.", "MIT", 0.8),
    ],
)
def test_detects_notice_with_added_or_missing_article(text, name, coverage):
    assert [match[:2] for match in find_license_matches(text)] == [(name, coverage)]


def tokenize(text):
    return re.findall("[a-z0-9]+", text.lower())


def brute_force_coverages(template, words):
    template_words = tokenize(template.text)
    alignment = align(template_words, words, -len(template_words), len(words))
    matched_words = [
        word for i, word in enumerate(template_words) if alignment.matched >> i & 1
    ]
    coverage = len(matched_words) / len(template_words)
    return (
        [coverage]
        if coverage >= 0.8 and set(tokenize(template.required)) <= set(matched_words)
        else []
    )


def one_word_edits(words):
    # The corrupted notices are synthetic test data.
    for i in range(len(words)):
        for replacement in (["a", words[i]], [], ["changed"]):
            yield ["before", *words[:i], *replacement, *words[i + 1 :], "after"]


def test_short_template_with_one_edit_matches_brute_force():
    for template in (
        template
        for template in TEMPLATES
        if template.form in ("notice", "tag", "title")
    ):
        single_template_index = LicenseIndex([template])
        for words in one_word_edits(tokenize(template.text)):
            text, expected = " ".join(words), brute_force_coverages(template, words)
            assert [
                match[2] for match in single_template_index.matches(text.encode())
            ] == expected, text
            assert not expected or find_license_matches(text), text


def test_detects_template_with_interleaved_words():
    for template in TEMPLATES:
        # The corrupted text is synthetic test data.
        text = " x ".join(tokenize(template.text))
        assert find_license_matches(f"{NOISE} {text} {NOISE}") == [
            (template.license, 1.0, text)
        ]


def test_reports_every_occurrence_of_notice():
    assert len(find_license_matches("All rights reserved. " * 300)) == 300


def test_rejects_template_below_min_length():
    with pytest.raises(ValueError, match="17"):
        LicenseIndex([Template("X", "notice", "too short")])


def test_report_handles_edge_case_rows(spark, tmp_path):
    notice = "É Licensed under CC BY-NC 4.0.\nReleased under the MIT License."
    long_text = edge_case_texts()[-1]
    rows = [
        *((0, text) for text in edge_case_texts()),
        (None, notice),
        (None, notice),
        (1, long_text + MIT),
    ]
    sf_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(make_texts_df(spark, rows))
    )
    assert row_multiset(queries.license_matches(spark, sf_dir)) == {
        (0, 0, "", 0.0, ""): len(edge_case_texts()),
        (None, 2, "CC-BY-NC-4.0,MIT", 1.0, "CC-BY-NC-4.0:2:29,MIT:31:61"): 2,
        (1, 1, "MIT", 1.0, f"MIT:{len(long_text)}:{len(long_text + MIT) - 1}"): 1,
    }
    assert scan_licenses(make_texts_df(spark, [])).isEmpty()
