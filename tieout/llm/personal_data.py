"""Detect personal data (PII) in text using regex matching, checksum validation and context-based scoring.

Valid matches of the four *base* kinds (email, ip, card and phone) are always reported, regardless of score.
The other kinds are prone to false positives, so they are reported only if they reach the minimum score.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, when

from tieout.llm.documents import select_id_and_text
from tieout.llm.texts import map_texts

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double, base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "base": pa.bool_(),
        }
    )
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CONTEXT_WEIGHT = 0.3
# Context words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum invoice isbn order release serial sku ticket tracking version".split()
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)\b"
)


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and then by ``RECOGNIZERS`` order.

    Spans of the same kind never overlap; spans of different kinds may. Null or empty texts have no spans, and
    scan time is linear in text length. Rows are scanned independently, so duplicate rows and null ids are
    preserved. Empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text, min_score) if text else [] for text in texts.to_pylist()],
            _SPANS_ARROW_TYPE,
        )

    # Every PII kind contains a digit or "@", so texts with neither don't need to leave the JVM.
    candidate_text = when(col("text").rlike("[0-9@]"), make_valid_utf8("text"))
    return select_id_and_text(docs).select(
        "doc_id",
        map_texts(lambda: scan_batch, _SPANS_SCHEMA, candidate_text).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, find_spans(text, min_score))
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    redacted = map_texts(lambda: redact_batch, "string", make_valid_utf8("text"))
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def find_spans(text: str, min_score: float) -> list[Span]:
    """Return the PII spans in a text. Candidates that fail validation are dropped without retrying substrings."""
    spans = [
        Span(
            recognizer.kind,
            start,
            end,
            recognizer.score_at(text, start, end),
            recognizer.base,
        )
        for recognizer in RECOGNIZERS
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    ]
    return sorted(
        (span for span in spans if span.base or span.score >= min_score),
        key=lambda span: span.start,
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII kind: a candidate finder, a validator, an initial score and context words."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    cues: str
    base: bool = False

    def score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - _CONTEXT_BEFORE, 0) : start]} {text[end : end + _CONTEXT_AFTER]}"
        words = set(_WORD_PATTERN.findall(context.lower()))
        context_score = bool(words.intersection(self.cues.split())) - bool(
            words & _NEGATIVE_CONTEXT_WORDS
        )
        return round(
            min(max(self.score + _CONTEXT_WEIGHT * context_score, 0.0), 1.0), 2
        )


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain, then scanning backwards over the local part.

    A forward search would take quadratic time on long words.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield start, domain.end()
        min_start = domain.end() if has_local_part else domain.start()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans.

    A space-separated match can include a short trailing uppercase word, so drop the last group if the checksum fails.
    """
    for match in _IBAN_PATTERN.finditer(text):
        iban = match[0] if passes_mod_97(match[0]) else match[0].rsplit(" ", 1)[0]
        yield match.start(), match.start() + len(iban)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str, lengths: range) -> bool:
    """Return whether a number has an allowed digit count and a valid Luhn check digit."""
    digits = _extract_digits(value)[::-1]
    if len(digits) not in lengths:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Return whether an IBAN has a valid length and ISO 7064 mod-97 checksum."""
    compact = value.replace(" ", "")
    as_number = int(
        "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    )
    return 15 <= len(compact) <= 34 and as_number % 97 == 1


def _is_routing_number(value: str) -> bool:
    weighted_sum = sum(
        weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, value, strict=True)
    )
    return weighted_sum > 0 and weighted_sum % 10 == 0


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_addresses,
        bool,
        0.9,
        "contact correo courriel email mail mailto",
        base=True,
    ),
    Recognizer(
        "ip",
        _make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
        0.6,
        "address client host ip login server",
        base=True,
    ),
    Recognizer(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9]++)+"),
        partial(passes_luhn, lengths=range(12, 20)),
        0.7,
        "amex card carte credit debit karte mastercard tarjeta visa",
        base=True,
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        0.7,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "us_ssn",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_valid_ssn,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "us_routing",
        _make_regex_finder(r"(?<![\w-])[0-9]{9}(?![\w-])"),
        _is_routing_number,
        0.3,
        "aba ach routing wire",
    ),
    Recognizer(
        "ca_sin",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}(?![\w-])"),
        partial(passes_luhn, lengths=range(9, 10)),
        0.3,
        "insurance nas sin",
    ),
    Recognizer(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w+(-])(?<![0-9][ .])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])"
        ),
        bool,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)
