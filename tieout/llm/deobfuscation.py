"""Normalize commonly obfuscated identifiers while tracking character offsets into the source text.

Each transducer takes a text and yields sorted, non-overlapping edits. Transducers are applied in sequence, and a
span in the normalized text can be mapped back through every pass to its span in the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

Edit = tuple[int, int, str]

# Confusable characters paired with their ASCII equivalents: Cyrillic letters, Greek letters, dots and dashes.
_CONFUSABLES = (
    ("асеіјорѕхуАВСЕНІЈКМОРЅТХУ", "aceijopsxyABCEHIJKMOPSTXY"),
    ("αιορνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aiopvABEHIKMNOPTXYZ"),
    ("。·", ".."),
    ("‐‑‒–−", "-----"),
)

# The digits from 0 to 9 in English, German, Spanish and French.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# This word is usually an article, so it only counts as a digit when adjacent to a different digit name.
_AMBIGUOUS_DIGIT_NAME = "un"


def _ascii_equivalent(character: str) -> str | None:
    """Return a character's ASCII equivalent, an empty string for a format character, or None if unsupported."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character)
    return (
        normalized
        if normalized.isascii() and (len(normalized) == 1 or normalized.isalnum())
        else None
    )


_HOMOGLYPHS = {
    **{
        chr(code): plain
        for code in range(0x80, 0x20000)
        if (plain := _ascii_equivalent(chr(code))) is not None
    },
    **{
        glyph: plain
        for pairs in _CONFUSABLES
        for glyph, plain in zip(*pairs, strict=True)
    },
}

_NOT_ASCII = re.compile(r"[^\x00-\x7F]")
_DIGIT_NAME_PATTERN = "|".join(_DIGITS)
_DIGIT_NAME_SEQUENCE = re.compile(
    rf"\b(?:{_DIGIT_NAME_PATTERN})\b(?:[ -](?:{_DIGIT_NAME_PATTERN})\b)*+",
    re.IGNORECASE,
)
_DIGIT_SEQUENCE_TOKEN = re.compile(r"[^ -]+|[ -]")


def _bracketed_pattern(pattern: str) -> str:
    return rf" ?[\[({{<] ?(?:{pattern}) ?[\])}}>] ?"


_DOMAIN_LABEL = r"[a-z0-9-]{1,63}+"
_OBFUSCATED_DOT = "(?:" + _bracketed_pattern(r"dot|\.") + "| dot |_dot_)"
_OBFUSCATED_AT = rf"{_bracketed_pattern('at|@')}|_at_| @ | at (?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}{_OBFUSCATED_DOT}[a-z])"
# Before an unobfuscated domain, "at" is treated as prose unless the preceding word looks like a username.
_AMBIGUOUS_AT = rf" at (?=(?:{_DOMAIN_LABEL}\.){{1,8}}(?:com|org|net|edu|gov)\b)"
_USER_NAME = re.compile(r"[A-Za-z](?:[0-9]|[._][A-Za-z0-9])[A-Za-z0-9]*\Z")
_MAX_USER_NAME = 64
_OBFUSCATED_SYMBOL = re.compile(
    rf"(?<=[a-z0-9])(?:(?P<at>{_OBFUSCATED_AT})|(?P<doubtful>{_AMBIGUOUS_AT})|(?P<dot>{_OBFUSCATED_DOT}))(?=[a-z0-9])"
    r"|(?P<plus>\bplus ?)(?=[0-9])",
    re.IGNORECASE | re.ASCII,
)
_SYMBOL_REPLACEMENTS = {"at": "@", "doubtful": "@", "dot": ".", "plus": "+"}

# RE2 pattern that matches every text whose normalized form contains a digit or an at sign. May match other texts too.
PREFILTER_PATTERN = (
    rf"[0-9@{''.join(sorted(_HOMOGLYPHS))}]"
    rf"|(?i:(?:^|[^a-z])(?:{'|'.join(name for name in _DIGITS if name != _AMBIGUOUS_DIGIT_NAME)}|dot)(?:[^a-z]|$)"
    r"|[\[({<_] ?(?:at|\.) ?[\])}>_]| at [a-z0-9-]+\.[a-z0-9-])"
)


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that fold full-width, styled and non-Latin homoglyphs to ASCII and remove invisible characters."""
    if not _HOMOGLYPHS.keys().isdisjoint(_NOT_ASCII.findall(text)):
        yield from (
            (*match.span(), _HOMOGLYPHS[match[0]])
            for match in _NOT_ASCII.finditer(text)
            if match[0] in _HOMOGLYPHS
        )


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits to numerals and remove the separators between them."""
    for sequence in _DIGIT_NAME_SEQUENCE.finditer(text):
        if sequence[0].lower().replace(_AMBIGUOUS_DIGIT_NAME, "").strip(" -"):
            for token in _DIGIT_SEQUENCE_TOKEN.finditer(text, *sequence.span()):
                yield *token.span(), _DIGITS.get(token[0].lower(), token[0].strip(" -"))


def read_named_symbols(text: str) -> Iterator[Edit]:
    """Yield edits that replace forms such as ``[at]``, `` dot `` and ``plus`` with their symbols."""
    for match in _OBFUSCATED_SYMBOL.finditer(text):
        start, end = match.span()
        if match.lastgroup != "doubtful" or _USER_NAME.search(
            text, max(start - _MAX_USER_NAME, 0), start
        ):
            yield start, end, _SYMBOL_REPLACEMENTS[match.lastgroup]


TRANSDUCERS = (fold_homoglyphs, read_spelled_digits, read_named_symbols)


class NormalizedText:
    """Deobfuscated ``text`` with offset mappings back to its source."""

    def __init__(
        self,
        source: str,
        transducers: Iterable[Callable[[str], Iterable[Edit]]] = TRANSDUCERS,
    ) -> None:
        self.text = source
        self._passes: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def _apply(self, edits: Iterable[Edit]) -> None:
        """Apply the edits and record ``(new_start, new_end, old_start, old_end)`` for each one."""
        segments = []
        mappings = []
        read_offset = 0
        write_offset = 0
        for start, end, replacement in edits:
            segments += [self.text[read_offset:start], replacement]
            write_offset += start - read_offset
            mappings.append((write_offset, write_offset + len(replacement), start, end))
            read_offset = end
            write_offset = write_offset + len(replacement)
        if mappings:
            self.text = "".join(segments) + self.text[read_offset:]
            self._passes.append(mappings)

    @staticmethod
    def _origin(
        mappings: list[tuple[int, int, int, int]], position: int
    ) -> tuple[int, int]:
        """Map the character at ``position`` in a pass's output to its span in that pass's input."""
        index = bisect_right(mappings, position, key=lambda mapping: mapping[0])
        _, new_end, old_start, old_end = mappings[index - 1] if index else (0, 0, 0, 0)
        if position < new_end:
            return old_start, old_end
        return old_end + position - new_end, old_end + position - new_end + 1

    def in_source(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span ``[start, end)`` in the normalized text to its span in the source."""
        for mappings in reversed(self._passes):
            start = self._origin(mappings, start)[0]
            end = self._origin(mappings, end - 1)[1]
        return start, end
