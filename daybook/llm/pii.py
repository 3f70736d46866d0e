"""Detection and masking of personally identifiable information (PII).

A regular expression finds candidate spans, a validator checks them by checksum or range, and
context words raise or lower their confidence score. Every pattern runs in linear time.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from daybook.llm.corpus import sanitize_text
from daybook.llm.workers import map_values

DEFAULT_MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.25
_CONTEXT_WORD = regex.compile(r"\p{L}+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)

# Space-separated country codes for each IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN, given without spaces, has a valid mod-97 checksum."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _build_iban_pattern() -> regex.Pattern:
    """Build the IBAN regex.

    A match ends at its country's IBAN length, if known, to exclude any trailing code or amount.
    """
    known_length_pattern = "|".join(
        f"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return regex.compile(
        rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{known_length_pattern}|{fallback_pattern})\b"
    )


def _is_iban(text: str) -> bool:
    return 15 <= len(iban := text.replace(" ", "")) <= 34 and passes_mod97(iban)


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return bool(_extract_digits(text))


def _looks_random(text: str) -> bool:
    return 0 < len(_extract_digits(text)) < len(text) and len(set(text)) >= 10


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII type.

    `support` and `doubt` are space-separated context words that raise and lower the score.
    """

    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]
    score: float
    support: str
    doubt: str = ""

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches. Invalid matches are skipped, not rescanned."""
        for match in self.pattern.finditer(text):
            if self.is_valid(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _score(self, text: str, start: int, end: int) -> float:
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        words = set(
            _CONTEXT_WORD.findall(
                f"{before} {text[end : end + _CONTEXT_CHARS]}".lower()
            )
        )
        is_boosted = not words.isdisjoint(self.support.split())
        is_penalized = not words.isdisjoint(self.doubt.split())
        return round(
            min(self.score + _SUPPORT * is_boosted - _DOUBT * is_penalized, 1.0), 2
        )


# The first four types meet the default threshold in any context. The last three need a context
# boost to reach it. (*SKIP) prevents a failed run of characters from being retried at each offset.
RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        is_valid=bool,
        score=0.9,
        support="email mail contact correo courriel kontakt",
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip,
        score=0.75,
        support="ip host server address client login",
        doubt="version release build section",
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        score=0.8,
        support="card credit debit visa mastercard amex karte carte tarjeta",
        doubt="isbn order tracking serial",
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        score=0.75,
        support="phone tel call mobile fax telefon téléphone teléfono",
        doubt="sum total",
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        _is_iban,
        score=0.9,
        support="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])"),
        _is_ipv6,
        score=0.6,
        support="ip ipv host server address client login",
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        score=0.35,
        support="ssn social security taxpayer",
        doubt="part order invoice",
    ),
    Recognizer(
        "national_number",
        regex.compile(
            r"(?<![\w+-])\(?[0-9]{3,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"
        ),
        _is_phone,
        score=0.3,
        support="phone tel call mobile fax telefon téléphone teléfono",
        doubt="isbn order invoice",
    ),
    Recognizer(
        "secret",
        regex.compile(r"(?<![\w+/-])[A-Za-z0-9_+/-]{20,}+={0,2}"),
        _looks_random,
        score=0.25,
        support="token key apikey secret password passwd bearer credential",
        doubt="commit checksum sha",
    ),
)


def find_spans(text: str, min_score: float = DEFAULT_MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, in `RECOGNIZERS` order and then by start offset.

    Spans of different types may overlap, but a type that needs a context boost never matches text
    already covered by an earlier span.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        is_high_confidence = recognizer.score >= DEFAULT_MIN_SCORE
        for span in recognizer.find(text):
            span_slice = slice(span.start, span.end)
            if span.score >= min_score and (
                is_high_confidence or not any(covered[span_slice])
            ):
                covered[span_slice] = b"\1" * (span.end - span.start)
                spans.append(span)
    return spans


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a type placeholder such as "[EMAIL]", merging overlapping spans."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def find_pii(docs: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Return `doc_id` and the PII `spans` (kind, start, end, score) for each row of `docs`.

    Texts are never truncated, and no shuffle is needed. A null or empty text has no spans.
    Duplicate rows and null ids are preserved; extra columns are ignored.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [
            find_spans(text, min_score) if text else [] for text in texts.to_pylist()
        ]
        return pa.array(spans, _SPANS_TYPE)

    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    return docs.select(
        "doc_id",
        map_values(_prefilter_text(), detect_batch, return_type).alias("spans"),
    )


def mask_pii(docs: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Mask PII in the `text` column, preserving all rows and columns. Null texts stay null."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        results = [
            text and mask_spans(text, find_spans(text, min_score))
            for text in texts.to_pylist()
        ]
        return pa.array(results, pa.string())

    masked_text = map_values(_prefilter_text(), mask_batch, "string")
    return docs.withColumn("text", coalesce(masked_text, "text"))


def _prefilter_text() -> Column:
    """Return the sanitized text if it contains a digit or "@", and null otherwise.

    Every PII type requires one of these, so other texts need not leave the JVM.
    """
    return when(col("text").rlike("[0-9@]"), sanitize_text())
