"""Language identification using hyperdimensional computing.

Each letter is assigned a random bipolar (+1/-1) vector. An n-gram is the product of its letter vectors, each rotated
by its position, and a text is the sum of its n-grams. Distinct n-grams are nearly orthogonal, so the cosine similarity
between a text and a language prototype compares their n-gram counts, using a fixed vector size for any alphabet.
See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016).
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    flatten,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tieout.llm.corpus import text_or_empty
from tieout.llm.tasks import (
    as_bytes,
    decode_utf8,
    limit_arrow_batch_size,
    filter_texts,
    map_texts,
)

UNDETERMINED = "und"

# Limits on the training sample size. MAX_LANGUAGES also caps the broadcast prototypes at 16 MB.
EXAMPLES_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 1_000

# Text in an unseen alphabet scores about 0 +- 0.02. A sentence in a trained language scores higher.
MIN_SCORE = 0.06

# Shorter texts have so few n-grams that they can score that low even in a trained language, so the filter falls back
# to checking their alphabet.
SENTENCE_LETTERS = 64

# Limits on per-task matrix sizes, independent of text length.
_PASSAGE_CHARS = 2**16
_TEXT_BATCH_SIZE = 64
_NGRAM_BATCH_SIZE = 256

# Weights and unit vectors are quantized to integers so that sums are exact and order-independent.
_WEIGHT_SCALE = 4
_UNIT_SCALE = 2**12

_SAMPLING_STEPS = 2**40


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _is_short_with_known_letters(text: str, alphabet: Collection[str]) -> bool:
    """Return whether the text has fewer than ``SENTENCE_LETTERS`` letters and most of them are in ``alphabet``."""
    letters = list(islice(filter(str.isalpha, text), SENTENCE_LETTERS))
    return len(letters) < SENTENCE_LETTERS and 2 * sum(
        letter.lower() in alphabet for letter in letters
    ) > len(letters)


def _encode_characters(
    passages: Sequence[str],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the alphabet, the passages' letters as alphabet indexes, and the passage index of each letter.

    Letters are lowercased, and each run of other characters is collapsed to a single space, encoded as 0.
    """
    code_points = np.frombuffer("".join(passages).encode("utf-32-le"), "<i4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet = {" ": 0}
    lookup = np.zeros(distinct_code_points[-1] + 1, np.int32)
    for code_point in distinct_code_points.tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = alphabet.setdefault(
                chr(code_point).lower(), len(alphabet)
            )
    letters = lookup.take(code_points)
    passage_ids = np.repeat(
        np.arange(len(passages), dtype=np.int32), [len(passage) for passage in passages]
    )
    keep_mask = np.r_[
        True, (letters[1:] | letters[:-1] != 0) | (passage_ids[1:] != passage_ids[:-1])
    ]
    return list(alphabet), letters[keep_mask], passage_ids[keep_mask]


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes texts as hypervectors. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def _letter_bits(self, alphabet: Sequence[str]) -> np.ndarray:
        """Return each letter's bit-packed random vector, deterministic across tasks. A set bit represents -1."""
        num_bytes = self.dimensions // 8
        digests = b"".join(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(num_bytes)
            for letter in alphabet
        )
        return np.frombuffer(digests, np.uint8).reshape(-1, num_bytes)

    def _bundle(self, passages: Sequence[str]) -> np.ndarray:
        """Sum each passage's n-gram vectors, weighted by sqrt(count) so that repeated n-grams do not dominate."""
        alphabet, letters, passage_ids = _encode_characters(passages)
        num_ngrams = max(len(letters) - self.ngram + 1, 0)
        codes = np.zeros(num_ngrams, np.int64)
        for i in range(self.ngram):
            codes = codes * (len(alphabet) | 1) + letters[i : i + num_ngrams]
        starts = np.flatnonzero(
            passage_ids[:num_ngrams] == passage_ids[self.ngram - 1 :]
        )
        ngrams = pa.array(codes[starts]).dictionary_encode()
        ngram_ids = ngrams.indices.to_numpy()
        num_distinct = len(ngrams.dictionary)
        offsets = np.empty(num_distinct, np.int64)
        offsets[ngram_ids] = starts
        counts = np.bincount(
            passage_ids[starts] * num_distinct + ngram_ids,
            minlength=len(passages) * num_distinct,
        )
        weights = np.rint(_WEIGHT_SCALE * np.sqrt(counts, dtype=np.float32)).reshape(
            len(passages), num_distinct
        )

        bits = self._letter_bits(alphabet)
        rotated = [np.roll(bits, self.ngram - 1 - i, axis=1) for i in range(self.ngram)]
        negative_weights = np.zeros((len(passages), self.dimensions), np.float32)
        for batch_start in range(0, num_distinct, _NGRAM_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _NGRAM_BATCH_SIZE)
            ngram_bits = np.bitwise_xor.reduce(
                [
                    vectors[letters[offsets[batch] + i]]
                    for i, vectors in enumerate(rotated)
                ]
            )
            negative_weights += weights[:, batch] @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(np.float32)
        return weights.sum(axis=1, keepdims=True) - 2 * negative_weights

    def _passages(self, texts: Sequence[str]) -> Iterable[list[tuple[int, str]]]:
        """Split texts into overlapping passages and return size-limited groups of (text index, passage) pairs."""
        groups, total_chars = defaultdict(list), 0
        for text_id, text in enumerate(texts):
            padded = f" {text} "
            for start in range(0, len(padded), _PASSAGE_CHARS):
                passage = padded[start : start + _PASSAGE_CHARS + self.ngram - 1]
                groups[total_chars // (2 * _PASSAGE_CHARS)].append((text_id, passage))
                total_chars += len(passage)
        return groups.values()

    def profiles(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield one hypervector per text, summed over all of its passages."""
        for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[batch_start : batch_start + _TEXT_BATCH_SIZE]
            vectors = np.zeros((len(batch), self.dimensions))
            for group in self._passages(batch):
                text_ids, passages = zip(*group)
                for text_id, vector in zip(text_ids, self._bundle(passages)):
                    vectors[text_id] += vector
            yield from vectors


@dataclass(frozen=True, eq=False)
class Prototypes:
    """One hypervector per language, sorted by language name, and the lowercase ``letters`` seen in training."""

    encoder: HypervectorEncoder
    languages: list[str]
    vectors: np.ndarray
    letters: frozenset[str] = frozenset()


def _sample_examples(
    docs: DataFrame, examples_per_language: int, max_languages: int
) -> DataFrame:
    """Sample about ``examples_per_language`` distinct texts per language by hash, or all if there are fewer."""
    labelled_df = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    count_exprs = count("*").alias("rows"), count_distinct(xxhash64("text")).alias(
        "texts"
    )
    top_langs_df = (
        labelled_df.groupBy("lang")
        .agg(*count_exprs)
        .orderBy(desc("rows"), "lang")
        .limit(max_languages)
    )
    joined_df = labelled_df.join(broadcast(top_langs_df), "lang")
    hash_fraction = pmod(xxhash64("text"), lit(_SAMPLING_STEPS)) / _SAMPLING_STEPS
    return (
        joined_df.filter(hash_fraction * col("texts") < examples_per_language)
        .select("lang", "text")
        .distinct()
    )


def learn_prototypes(
    docs: DataFrame,
    encoder: HypervectorEncoder = HypervectorEncoder(),
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> Prototypes:
    """Train one prototype per ``lang`` by summing the unit vectors of about ``examples_per_language`` sampled texts.

    Only the ``max_languages`` most frequent labels are used. Rows with a null ``lang`` or no letters are ignored,
    texts are deduplicated per language, and an empty table produces no prototypes.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions, np.int64))
        letters = defaultdict(set)
        for batch in batches:
            texts = [decode_utf8(text) for text in as_bytes(batch["text"])]
            for language, text, vector in zip(
                batch["lang"].to_pylist(), texts, encoder.profiles(texts)
            ):
                if _has_letter(text):
                    sums[language] += np.rint(
                        _UNIT_SCALE * vector / max(np.linalg.norm(vector), 1)
                    ).astype(np.int64)
                    letters[language].update(
                        letter.lower() for letter in set(text) if letter.isalpha()
                    )
        for language, vector in sums.items():
            yield pa.record_batch(
                {
                    "lang": [language],
                    "vector": [vector],
                    "letters": [sorted(letters[language])],
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    examples_df = _sample_examples(docs, examples_per_language, max_languages)
    partial_df = examples_df.mapInArrow(
        aggregate_partition, "lang string, vector array<long>, letters array<string>"
    )
    # Aggregate each language's letters on its first dimension to avoid a second scan of the examples.
    distinct_letters = array_distinct(
        flatten(collect_set(when(col("pos") == 0, col("letters"))))
    )
    by_dimension = partial_df.select("lang", "letters", posexplode("vector")).groupBy(
        "lang", "pos"
    )
    totals_df = by_dimension.agg(
        F.sum("col").alias("value"), distinct_letters.alias("letters")
    )
    table = totals_df.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = (
        table["value"].to_numpy().reshape(-1, encoder.dimensions).astype(np.float64)
    )
    alphabet = frozenset(table["letters"].combine_chunks().flatten().to_pylist())
    return Prototypes(encoder, table["lang"].unique().to_pylist(), vectors, alphabet)


def _build_language_classifier(
    spark: SparkSession, prototypes: Prototypes
) -> Callable[[list[bytes]], Iterator[tuple[str, float]]]:
    """Broadcast the prototypes and return an executor-side function that yields each text's language and score."""
    encoder = prototypes.encoder
    languages = prototypes.languages
    broadcast_vectors = spark.sparkContext.broadcast(prototypes.vectors)
    norms = np.linalg.norm(prototypes.vectors, axis=1)

    def classify(batch: list[bytes]) -> Iterator[tuple[str, float]]:
        texts = [decode_utf8(text) for text in batch]
        for text, vector in zip(texts, encoder.profiles(texts)):
            if languages and _has_letter(text):
                similarities = (
                    broadcast_vectors.value
                    @ vector
                    / np.maximum(norms * np.linalg.norm(vector), 1)
                )
                yield languages[similarities.argmax()], min(
                    max(similarities.max(), 0.0), 1.0
                )
            else:
                yield UNDETERMINED, 0.0

    return classify


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return each row's ``doc_id``, nearest prototype (``lang_pred``) and cosine similarity (``score``, 0 to 1).

    Predictions depend only on the text, and ties are broken by language name. The result is ``und`` with score 0 if
    the text is null or has no letters, or if there are no prototypes. Long texts are not truncated. Duplicate rows and
    null ids each produce a result, other columns are ignored, and an empty table produces no rows.
    """
    return map_texts(
        docs,
        _build_language_classifier(docs.sparkSession, prototypes),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any trained one) that score at least ``min_score``.

    Texts with fewer than ``SENTENCE_LETTERS`` letters bypass the threshold if most of their letters were seen in
    training. If there are no prototypes, the input is returned unfiltered.
    """
    if not prototypes.languages:
        return docs
    classify = _build_language_classifier(docs.sparkSession, prototypes)
    allowlist = set(prototypes.languages if languages is None else languages)
    letters = prototypes.letters

    def should_keep(texts: list[bytes]) -> Iterator[bool]:
        for text, (lang, score) in zip(texts, classify(texts)):
            yield lang in allowlist and (
                score >= min_score
                or _is_short_with_known_letters(decode_utf8(text), letters)
            )

    return filter_texts(docs, should_keep)
