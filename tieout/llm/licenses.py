"""Detect license texts and notices in documents, and report the coverage and span of each match.

Texts are tokenized into lowercase ASCII alphanumeric words, so layout, comment markers and punctuation are ignored.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects fingerprints such that two texts with a common substring of
``GUARANTEED_MATCH_LENGTH`` characters share at least one. An inverted index of template fingerprints finds candidate
locations in a document, and a banded word-level local alignment around those hits scores each match.

A single edit can change every fingerprint of a one-line notice, and many edits can do the same to a long text.
Templates are therefore also indexed by word, with a full alignment wherever enough of their words occur close together.
Every match meets that threshold regardless of insertions, deletions or substitutions. For long templates, fingerprint
matching avoids most of this fallback search.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tieout.llm.license_templates import TEMPLATES, Template
from tieout.llm.tasks import decode_utf8, map_texts

MIN_COVERAGE = 0.8

# Winnowing selects the minimum k-gram hash in each window. K-grams must be 8 to 16 characters long, and the window
# size must be a power of two.
_KGRAM_SIZE = 10
_WINNOWING_WINDOW = 8
GUARANTEED_MATCH_LENGTH = _KGRAM_SIZE + _WINNOWING_WINDOW - 1

# Odd multipliers that mix the two overlapping 8-byte halves of a k-gram.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# Shorter templates have too few fingerprints to define an alignment band, so they use only the word index.
_LONG_WORDS = 16
_BAND_MARGIN = 8

# Fraction of a template's fingerprints required to align a band. Changing one word in five preserves about a third.
_MIN_SHARED_FRACTION = 0.2
_PREFILTER_BITS = 18
_MATCH, _MISMATCH, _GAP = 2, -1, -1

_WORD = re.compile(r"[A-Za-z0-9]+")
_NON_ALNUM_BYTES = bytes(byte for byte in range(256) if not bytes([byte]).isalnum())
_NON_ALNUM_TO_SPACE = bytes.maketrans(_NON_ALNUM_BYTES, b" " * len(_NON_ALNUM_BYTES))

_MATCHES_SCHEMA = "matches array<struct<license: string, form: string, coverage: double, start: long, end: long>>"


class Alignment(NamedTuple):
    """A local alignment over document words ``[start, end)``. ``matched`` is a bitmask of matched template words."""

    score: int
    start: int
    end: int
    matched: int


def winnow(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's fingerprints and the offset, in alphanumeric characters, of the first window to select each."""
    normalized = text.translate(None, _NON_ALNUM_BYTES).lower()
    if len(normalized) < GUARANTEED_MATCH_LENGTH:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    blocks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1).copy()
    prefixes = blocks[: len(normalized) - _KGRAM_SIZE + 1]
    suffixes = blocks[_KGRAM_SIZE - 8 :]
    hashes = (
        (prefixes * _HASH_MULTIPLIERS[0] + suffixes * _HASH_MULTIPLIERS[1]) >> 32
    ).astype(np.uint32)
    for power in range(_WINNOWING_WINDOW.bit_length() - 1):
        hashes = np.minimum(hashes[: -(1 << power)], hashes[1 << power :])
    offsets = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[offsets], offsets


def _find_local_alignments(
    template: Sequence[str], words: Sequence[str], low: int, high: int
) -> list[Alignment]:
    """Return the best local alignment for each start position within the band."""
    empty_cell = (0, 0, 0)
    best_by_start, prev_row = {}, {}
    for row, template_word in enumerate(template):
        current_row = {}
        for column in range(max(row + low, 0), min(row + high + 1, len(words))):
            score, start, matched = prev_row.get(column - 1, empty_cell)
            if words[column] == template_word:
                cell = score + _MATCH, start if score else column, matched | 1 << row
            else:
                cell = score + _MISMATCH, start, matched
            score, start, matched = max(
                prev_row.get(column, empty_cell),
                current_row.get(column - 1, empty_cell),
            )
            cell = max(cell, (score + _GAP, start, matched))
            if cell[0] > 0:
                current_row[column] = cell
                if cell[0] > best_by_start.get(cell[1], empty_cell)[0]:
                    best_by_start[cell[1]] = Alignment(
                        cell[0], cell[1], column + 1, cell[2]
                    )
        prev_row = current_row
    return list(best_by_start.values())


def align(
    template: Sequence[str], words: Sequence[str], low: int, high: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment.

    Template word ``i`` can only align with document words ``i + low`` through ``i + high``.
    """
    return max(
        _find_local_alignments(template, words, low, high),
        key=lambda x: x.score,
        default=Alignment(0, 0, 0, 0),
    )


def _words(text: bytes) -> list[str]:
    return text.translate(_NON_ALNUM_TO_SPACE).lower().decode().split()


class _CompiledTemplate:
    """A template tokenized and fingerprinted for matching."""

    def __init__(self, template: Template, min_coverage: float) -> None:
        self.template = template
        self.words = _words(template.text.encode())
        self.hashes, self.windows = winnow(template.text.encode())
        if not len(self.hashes):
            raise ValueError(
                f"a template needs {GUARANTEED_MATCH_LENGTH} ASCII letters or digits: {template.text!r}"
            )
        self.min_hits = math.ceil(
            _MIN_SHARED_FRACTION
            * min(min_coverage / MIN_COVERAGE, 1)
            * len(self.hashes)
        )
        self._required = set(_words(template.required.encode()))
        self._word_ends = np.cumsum([len(word) for word in self.words])
        self._counts = Counter(self.words)
        self._min_words = sum(
            count / len(self.words) < min_coverage
            for count in range(len(self.words) + 1)
        )

    def keywords(self, word_counts: Counter[str]) -> set[str]:
        """Return index keywords, at least one of which occurs in every match.

        Uses a required word if there is one. Otherwise, selects one more word than a match is allowed to miss.
        """
        if self._required:
            return {
                min(
                    self._required,
                    key=lambda word: (word.isdigit(), word_counts[word], word),
                )
            }
        return set(
            sorted(self.words, key=len, reverse=True)[
                : len(self.words) - self._min_words + 1
            ]
        )

    def may_be_among(self, doc_terms: set[str]) -> bool:
        """Return whether a document with these distinct words could match the template."""
        if not self._required <= doc_terms:
            return False
        return (
            sum(self._counts[word] for word in self._counts.keys() & doc_terms)
            >= self._min_words
        )

    def chains(self, hits: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """Group (document offset, template offset) hits into collinear chains of at least ``min_hits`` hits."""
        length = int(self._word_ends[-1])
        max_drift = GUARANTEED_MATCH_LENGTH + length // 4
        chains, active_chains = [], []
        for doc_offset, template_offset in hits:
            active_chains = [
                chain
                for chain in active_chains
                if doc_offset - chain[0][0] <= length + max_drift
            ]
            eligible = (
                chain
                for chain in active_chains
                if chain[-1][0] < doc_offset and chain[-1][1] < template_offset
            )
            drifts = [
                (abs(doc_offset - template_offset - chain[-1][0] + chain[-1][1]), chain)
                for chain in eligible
            ]
            drift, chain = min(
                drifts, key=lambda pair: pair[0], default=(math.inf, None)
            )
            if drift > max_drift:
                chains.append(chain := [])
                active_chains.append(chain)
            chain.append((doc_offset, template_offset))
        return [chain for chain in chains if len(chain) >= self.min_hits]

    def coverage(self, alignment: Alignment) -> float:
        """Return the fraction of template words matched by the alignment."""
        return alignment.matched.bit_count() / len(self.words)

    def match(
        self, chain: list[tuple[int, int]], words: list[str], word_ends: np.ndarray
    ) -> Alignment | None:
        """Align the template along a chain of hits. Return None on insufficient coverage or missing required words."""
        doc_offsets, template_offsets = zip(*chain)
        diagonals = word_ends.searchsorted(
            doc_offsets, "right"
        ) - self._word_ends.searchsorted(template_offsets, "right")
        low = int(diagonals.min()) - _BAND_MARGIN
        high = int(diagonals.max()) + _BAND_MARGIN
        if not self._required.issubset(words[max(low, 0) : high + len(self.words)]):
            return None
        alignment = align(self.words, words, low, high)
        return alignment if self._is_match(alignment) else None

    def search(
        self,
        words: list[str],
        positions: Mapping[str, list[int]],
        existing: list[Alignment],
    ) -> list[Alignment]:
        """Find matches in addition to ``existing``. ``positions`` maps each word to its indexes in ``words``."""
        unmatched_positions = {
            pos for word in self._counts for pos in positions.get(word, ())
        }
        unmatched_positions.difference_update(
            *(range(alignment.start, alignment.end) for alignment in existing)
        )
        return [
            alignment._replace(start=start + alignment.start, end=start + alignment.end)
            for start, end in self._stretches(words, sorted(unmatched_positions))
            for alignment in _find_local_alignments(
                self.words, words[start:end], -len(self.words), end - start
            )
            if self._is_match(alignment)
        ]

    def _stretches(
        self, words: list[str], positions: list[int]
    ) -> list[tuple[int, int]]:
        """Slide a window over ``positions`` and return the merged spans with enough template words for a match."""
        # Over a longer span, gap and mismatch penalties would exceed the maximum match score.
        window_size = len(self.words) + len(self.words) * _MATCH // -max(
            _MISMATCH, _GAP
        )
        spans = []
        window_counts = Counter()
        num_shared = 0
        left = 0
        for pos in positions:
            window_counts[words[pos]] += 1
            num_shared += window_counts[words[pos]] <= self._counts[words[pos]]
            while positions[left] <= pos - window_size:
                evicted_word = words[positions[left]]
                num_shared -= window_counts[evicted_word] <= self._counts[evicted_word]
                window_counts[evicted_word] -= 1
                left += 1
            if num_shared >= self._min_words and all(
                window_counts[word] for word in self._required
            ):
                overlaps = spans and positions[left] < spans[-1][1]
                spans.append((spans.pop()[0] if overlaps else positions[left], pos + 1))
        return spans

    def _is_match(self, alignment: Alignment) -> bool:
        matched_words = (
            word for i, word in enumerate(self.words) if alignment.matched >> i & 1
        )
        return (
            alignment.matched.bit_count() >= self._min_words
            and self._required.issubset(matched_words)
        )


class LicenseIndex:
    """Inverted indexes mapping fingerprints to offsets in long templates, and keywords to templates."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ) -> None:
        self._patterns = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self._postings = defaultdict(list)
        # Vectorized prefilter that rejects nearly all of a document's fingerprints before the postings lookup.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        word_counts = Counter(
            word for pattern in self._patterns for word in pattern.words
        )
        self._vocabulary = set(word_counts)
        self._by_keyword = defaultdict(list)
        for pattern_id, pattern in enumerate(self._patterns):
            for word in pattern.keywords(word_counts):
                self._by_keyword[word].append(pattern_id)
            if len(pattern.words) >= _LONG_WORDS:
                self._sieve[pattern.hashes & (len(self._sieve) - 1)] = True
                for fingerprint, offset in zip(
                    pattern.hashes.tolist(), pattern.windows.tolist()
                ):
                    self._postings[fingerprint].append((pattern_id, offset))

    def _candidates(
        self, text: bytes
    ) -> Iterator[tuple[_CompiledTemplate, list[tuple[int, int]]]]:
        hashes, offsets = winnow(text)
        is_candidate = self._sieve.take(hashes & (len(self._sieve) - 1))
        hits_by_pattern = defaultdict(list)
        for fingerprint, doc_offset in zip(
            hashes[is_candidate].tolist(), offsets[is_candidate].tolist()
        ):
            for pattern_id, template_offset in self._postings.get(fingerprint, ()):
                hits_by_pattern[pattern_id].append((doc_offset, template_offset))
        for pattern_id, hits in sorted(hits_by_pattern.items()):
            pattern = self._patterns[pattern_id]
            if len(hits) >= pattern.min_hits:
                yield from ((pattern, chain) for chain in pattern.chains(hits))

    def _aligned(
        self, text: bytes, words: list[str]
    ) -> Iterator[tuple[Alignment, _CompiledTemplate]]:
        """Yield all matches in template order. Matches may overlap."""
        doc_terms = self._vocabulary.intersection(words)
        pattern_ids = sorted(
            {i for word in doc_terms for i in self._by_keyword.get(word, ())}
        )
        patterns = [
            self._patterns[i]
            for i in pattern_ids
            if self._patterns[i].may_be_among(doc_terms)
        ]
        if not patterns:
            return
        positions = defaultdict(list)
        banded = defaultdict(list)
        for pos, word in enumerate(words):
            if word in doc_terms:
                positions[word].append(pos)
        word_ends = np.cumsum([len(word) for word in words])
        for pattern, chain in self._candidates(text):
            if match := pattern.match(chain, words, word_ends):
                banded[pattern].append(match)
        for pattern in patterns:
            yield from (
                (match, pattern)
                for match in banded[pattern]
                + pattern.search(words, positions, banded[pattern])
            )

    def matches(self, text: bytes) -> list[tuple[str, str, float, int, int]]:
        """Return the license, form, coverage and span of each non-overlapping match, sorted by position."""
        words = _words(text)
        candidates = list(self._aligned(text, words))
        if not candidates:
            return []

        word_starts = [word.start() for word in _WORD.finditer(decode_utf8(text))]
        matches = []
        is_covered = np.zeros(len(words), bool)
        for alignment, pattern in sorted(
            candidates, key=lambda pair: (-pair[0].score, -pair[1].coverage(pair[0]))
        ):
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                span = word_starts[alignment.start], word_starts[
                    alignment.end - 1
                ] + len(words[alignment.end - 1])
                matches.append(
                    (
                        pattern.template.license,
                        pattern.template.form,
                        pattern.coverage(alignment),
                        *span,
                    )
                )
        return sorted(matches, key=lambda match: match[3])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` and license ``matches``, sorted by position. Requires no shuffle.

    Each match contains the template's ``license`` and ``form``, the fraction of template words matched (``coverage``),
    and the code point span ``[start, end)``. Overlaps are resolved by highest score, then highest coverage, then
    template order. Null texts have no matches, and long texts are not truncated. Duplicate rows and null ids each
    produce a result, other columns are ignored, and an empty table produces no rows.
    """
    index = LicenseIndex(templates, min_coverage)
    return map_texts(
        docs, lambda texts: ((index.matches(text),) for text in texts), _MATCHES_SCHEMA
    )
