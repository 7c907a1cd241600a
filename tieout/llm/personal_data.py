"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run on the original and the normalized text, and matches found only in the latter are mapped back to
source offsets. Matches of each kind are leftmost and non-overlapping; a match that fails validation is dropped without
trying a shorter one. Detection runs in linear time on any text and needs no shuffle.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.llm.deobfuscation import PREFILTER_PATTERN, NormalizedText
from tieout.llm.tasks import decode_utf8, map_texts, make_text_udf

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match over code points ``[start, end)``. ``disguised`` is true if it is found only after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan left for the local part. Trying every start position is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 16 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= sum(map(str.isdigit, match[0])) <= 15
    )


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_DETECTORS)


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted in ``KINDS`` order and then by position."""
    normalized, spans = NormalizedText(text), []
    for kind, detect in _DETECTORS.items():
        plain = set(detect(text))
        deobfuscated = (
            {normalized.in_source(*span) for span in detect(normalized.text)}
            if normalized.text != text
            else set()
        )
        spans += [
            Span(kind, *span, span not in plain)
            for span in sorted(plain | deobfuscated)
        ]
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, with the fields of ``Span``. A null text has no spans.

    An obfuscated span may overlap a plain one, for example when only part of an address is obfuscated. Texts are
    scanned in full regardless of length. Duplicate rows and rows with null IDs each get a result, other columns are
    ignored, and empty input returns no rows.
    """

    def scan_chunk(chunk: list[bytes]) -> Iterator[tuple[list[Span]]]:
        texts = [decode_utf8(text) for text in chunk]
        prefilter_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), PREFILTER_PATTERN
        ).to_pylist()
        return (
            (find_spans(text) if is_candidate else [],)
            for text, is_candidate in zip(texts, prefilter_mask)
        )

    return map_texts(
        docs,
        scan_chunk,
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>",
    )


def _redact_text(source: bytes | None) -> str | None:
    if source is None:
        return None
    text, parts, offset = decode_utf8(source), [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span, or group of overlapping spans, with a tag such as ``<EMAIL>``. Null texts stay null."""
    return docs.withColumn(
        "text",
        make_text_udf(docs.sparkSession, _redact_text, "string")(
            col("text").cast("string")
        ),
    )
