"""Tests that PII detection matches the reference regexes for the base types and scores other types by context.

All addresses and numbers here are synthetic or are published test numbers.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expected import collect_rows, count_rows
from tests.llm.corpus import documents
from tieout.llm import queries
from tieout.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tieout.sources.tables import read_table


def is_luhn_valid(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}
FRAGMENTS = (
    *"a@.+- (_0é😀",
    "b.c",
    "@d.e",
    "1.",
    "0255",
    "256",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "000000",
    "+49 30",
)


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_spans(text, 2.0)] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay to DE89370400440532013000 today", [("iban", 0.8)]),
        ("IBAN BE68 5390 0754 7034 BIC", [("iban", 1.0)]),
        ("pay to DE89370400440532013001 today", []),
        ("SSN 219-09-9999", [("us_ssn", 0.8)]),
        ("order 219-09-9999", []),
        ("SSN 000-09-9999", []),
        ("routing number 011000015", [("us_routing", 0.6)]),
        ("we counted 011000015", []),
        ("SIN 046 454 286", [("ca_sin", 0.6)]),
        ("call (212) 555-0100", [("local_phone", 0.6)]),
        ("call +1 (212) 555-0100", [("phone", 1.0)]),
        ("visa 4111 1111 1111 1111", [("card", 1.0)]),
        ("version 1.2.3.4", [("ip", 0.3)]),
    ],
)
def test_validates_checksums_and_scores_by_context(text, expected):
    assert [(span.kind, span.score) for span in find_spans(text, 0.5)] == expected


def test_edge_cases(spark):
    long_text = (
        "x" * 1_000_000 + " " + "1" * 1_000_000 + "," + "1 " * 200_000 + "a@b.example"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 10.0.0.1"),
        (3, "😀 10.0.0.1"),
        (None, "nothing 4 you"),
        (4, long_text),
    ]
    actual = collect_rows(find_personal_data(documents(spark, rows)).orderBy("doc_id"))
    assert [
        (row["doc_id"], [(s["kind"], s["start"], s["end"]) for s in row["spans"]])
        for row in actual
    ] == [
        (None, []),
        (1, []),
        (2, []),
        *[(3, [("ip", 2, 10)])] * 2,
        (4, [("email", len(long_text) - 11, len(long_text))]),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark):
    docs = documents(spark, [(1, "to a@10.0.0.1 or 10.0.0.2."), (2, None)])
    expected = {("to [EMAIL] or [IP].", "extra"): 1, (None, "extra"): 1}
    assert count_rows(redact_personal_data(docs), "text", "spans") == expected


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_sample_data_matches_reference_regexes(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    summary = collect_rows(queries.personal_data_summary(spark, sample_dir))
    assert len(summary) == len(texts)
    assert all(any(row[f"n_{kind}"] for row in summary) for kind in REFERENCE_RULES)
    for row in summary:
        spans = find_reference_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            serialized.count(kind) for kind in REFERENCE_RULES
        ]
