import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    edge_case_texts,
    random_text,
    make_texts_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset
from tieout.llm import queries
from tieout.llm.language import (
    MIN_SCORE,
    HypervectorEncoder,
    identify_languages,
    filter_by_language,
    learn_prototypes,
)


def make_labelled_rows(seed, count=90):
    rng = random.Random(seed)
    languages = [rng.choice(list(SYLLABLES)) for _ in range(count)]
    return [
        (doc_id, random_text(rng, rng.randint(6, 60), lang), lang, "s")
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def prototypes(spark):
    unusable_rows = [
        (900, None, "xx", "s"),
        (901, "123", "xx", "s"),
        (902, "kaki", None, None),
    ]
    return learn_prototypes(
        make_documents_df(spark, make_labelled_rows(1) + unusable_rows)
    )


def test_profile_is_weighted_sum_of_bound_letter_vectors():
    encoder = HypervectorEncoder(dimensions=64)
    texts = ["Abab, abab  ÉA!", "", "b", "12"]

    def encode_letter(character, position):
        return np.roll(
            1 - 2 * np.unpackbits(encoder._letter_bits([character])[0]).astype(int),
            8 * (2 - position),
        )

    for text, profile in zip(texts, encoder.profiles(texts), strict=True):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        expected = np.zeros(64)
        for ngram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            expected += round(4 * count**0.5) * np.prod(
                [encode_letter(c, i) for i, c in enumerate(ngram)], axis=0
            )
        assert profile.tolist() == expected.tolist()


def test_identifies_language_of_unseen_texts(spark, prototypes):
    unseen_rows = make_labelled_rows(2)
    assert prototypes.languages == sorted(SYLLABLES)
    predictions_df = identify_languages(
        make_documents_df(spark, unseen_rows), prototypes
    )
    assert row_multiset(predictions_df, "doc_id", "lang_pred") == Counter(
        (doc_id, lang) for doc_id, _, lang, _ in unseen_rows
    )


def test_long_text_is_not_truncated(spark, prototypes):
    rng = random.Random(3)
    text = random_text(rng, 20_000, "ka") + " " + random_text(rng, 60_000, "vl")
    assert (
        identify_languages(make_texts_df(spark, [(1, text)]), prototypes)
        .first()
        .lang_pred
        == "vl"
    )


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    texts = [*edge_case_texts(), "½² 42 _", "́"]
    for row in identify_languages(
        make_texts_df(spark, enumerate(texts)), prototypes
    ).collect():
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, texts[row.doc_id] or ""))
        )
        assert 0 <= row.score <= 1


def test_filter_drops_rejected_rows_and_preserves_valid_rows(spark, prototypes):
    valid_rows = [
        *make_labelled_rows(4, 5),
        *make_labelled_rows(4, 1),
        (None, "kakita shiromo nanito", None, None),
    ]
    rejected_rows = [
        (0, None, "ka", "s"),
        (None, "?!", None, None),
        (7, "αυτό είναι ένα άγνωστο αλφάβητο", "ka", "s"),
    ]
    result = filter_by_language(
        with_conflicting_columns(make_documents_df(spark, valid_rows + rejected_rows)),
        prototypes,
    )
    assert row_multiset(result) == row_multiset(
        with_conflicting_columns(make_documents_df(spark, valid_rows))
    )


def test_filter_keeps_short_text_in_known_alphabet_regardless_of_score(
    spark, prototypes
):
    # The words and invalid texts are synthetic test data.
    short_rows = list(enumerate(["Avec.", "Hm", "OH!", "Ум", "Adé"]))
    rejected_rows = [(10, "αυτό"), (11, "αυτό είναι a"), (12, "h" * 500), (13, "42")]
    assert (
        identify_languages(make_texts_df(spark, short_rows), prototypes)
        .filter(f"score < {MIN_SCORE}")
        .count()
        >= 3
    )
    assert row_multiset(
        filter_by_language(make_texts_df(spark, short_rows + rejected_rows), prototypes)
    ) == Counter(short_rows)
    assert filter_by_language(
        make_texts_df(spark, [(1, "kakita")]), prototypes, languages=["vl"]
    ).isEmpty()


def test_sample_size_and_prototype_count_are_bounded(spark):
    docs = make_documents_df(spark, [*make_labelled_rows(6), (100, "rare", "zz", None)])
    capped_prototypes = learn_prototypes(docs, examples_per_language=8, max_languages=3)
    common_lang_df = docs.filter("doc_id < 100")
    assert row_multiset(
        identify_languages(common_lang_df, capped_prototypes), "doc_id", "lang_pred"
    ) == row_multiset(common_lang_df, "doc_id", "lang")
    assert capped_prototypes.languages == sorted(SYLLABLES)


@pytest.mark.parametrize("examples", [8, 90])
def test_duplicates_do_not_reduce_sample_size(spark, examples):
    rows = make_labelled_rows(7)
    baseline = learn_prototypes(
        make_documents_df(spark, rows), examples_per_language=examples
    )
    with_duplicates = learn_prototypes(
        make_documents_df(spark, rows + rows[:1] * 3_000),
        examples_per_language=examples,
    )
    assert with_duplicates.languages == baseline.languages == sorted(SYLLABLES)
    assert np.array_equal(with_duplicates.vectors, baseline.vectors)


def test_unlabelled_corpus_is_undetermined_and_unfiltered(spark):
    docs = make_documents_df(spark, [(1, "kaki", None, None)])
    empty_prototypes = learn_prototypes(docs)
    assert row_multiset(identify_languages(docs, empty_prototypes)) == {
        (1, "und", 0.0): 1
    }
    assert filter_by_language(docs, empty_prototypes).count() == 1


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if zlib.crc32(b"%d" % n) % 3 == 1 else lang, s)
        for n, text, lang, s in make_labelled_rows(5)
    ]
    result = queries.language_predictions(
        spark, write_tables(tmp_path, documents=make_documents_df(spark, rows))
    )
    expected = Counter(
        (row[0], row[2] == "leak", truth[2])
        for row, truth in zip(rows, make_labelled_rows(5))
    )
    assert row_multiset(result, "doc_id", "held_out", "lang_pred") == expected


def test_held_out_accuracy_on_sample_dataset(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    eval_df = queries.language_predictions(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    assert (
        eval_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.99
    )
