"""Tests that the license scan identifies the correct license and reports the aligned span and coverage."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expected import collect_rows
from tests.llm.corpus import documents, prose
from tieout.llm import queries
from tieout.llm.license_templates import STANDARD_TEMPLATES, Template
from tieout.llm.licenses import align, scan_licenses, winnow
from tieout.sources.tables import read_table

WORDS = st.lists(st.integers(1, 3), min_size=1, max_size=12)
MIT_GRANT = next(
    template.text for template in STANDARD_TEMPLATES if template.license == "MIT"
)


def scan_texts(spark, texts: list[str | None]) -> list[list[tuple]]:
    """Return the matches for each text as ``(license, matched text, coverage)`` tuples."""
    rows = collect_rows(
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    return [
        [
            (match["license"], text[match["start"] : match["end"]], match["coverage"])
            for match in row["matches"]
        ]
        for text, row in zip(texts, rows, strict=True)
    ]


@settings(max_examples=300, deadline=None)
@given(WORDS, WORDS, st.integers(-12, 6), st.integers(1, 24))
def test_banded_alignment_matches_reference_smith_waterman(
    template, words, band_start, band_width
):
    band = range(band_start, band_start + band_width)
    scores = {}
    for i, template_word in enumerate(template):
        for j in (j for j in range(len(words)) if j - i in band):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                2 if template_word == words[j] else -1
            )
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    score, pairs = align(np.array(template), np.array(words), band)
    assert score == max(scores.values(), default=0) <= 2 * len(pairs)
    assert all(template[i] == words[j] and j - i in band for i, j in pairs)


@given(st.lists(st.integers(0, 9), min_size=4))
def test_winnowing_selects_minimum_hash_in_each_window(hashes):
    selected = winnow(hashes, 4)
    for start in range(len(hashes) - 3):
        assert min(hashes[start : start + 4]) in (
            hashes[index] for index in selected if start <= index < start + 4
        )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{prose(n, 30)}\n{template.text}\n{prose(n, 9)}"
        for n, template in enumerate(STANDARD_TEMPLATES)
    ]
    actual = [
        [(name, coverage) for name, _, coverage in matches]
        for matches in scan_texts(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in STANDARD_TEMPLATES]


def test_edited_notice_in_comment_has_lower_coverage(spark):
    words = MIT_GRANT.upper().replace("/", " ").split()
    edited = " \n * ".join(
        [*words[:20], "made", "up", "addition", *words[20:40], *words[48:]]
    )
    [[(name, span, coverage)]] = scan_texts(spark, [f"/* 😀 {edited} */ int main();"])
    assert (name, span) == ("MIT", edited.rstrip("."))
    assert coverage == pytest.approx(1 - 8 / len(words))


def test_detects_spdx_tags_and_common_phrasings(spark):
    cases = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1"],
        "This project is licensed under the terms of the MIT license.": ["MIT"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.": [
            "CC-BY-SA-4.0"
        ],
        "Photo licensed under CC BY-NC-SA 2.0": ["CC-BY-NC-SA-2.0"],
        "The code is released under the GPLv3.": ["GPL-3.0"],
        "SPDX-License-Identifier: Other-1.0": [],
        "Rooms are available under the terms of the lease, near MIT.": [],
    }
    assert [
        [name for name, _, _ in matches] for matches in scan_texts(spark, list(cases))
    ] == list(cases.values())


def test_edge_cases_and_near_misses(spark):
    reserved = ("LicenseRef-All-Rights-Reserved", "All rights reserved", 1.0)
    cases = [
        (None, []),
        ("", []),
        ("all rights", []),
        ("reserved", []),
        ("Released under the Other License.", []),
        (MIT_GRANT[:200], []),
        ("All rights reserved. " * 3, [reserved] * 3),
        (f"{prose(0, 300_000)} All rights reserved", [reserved]),
    ]
    assert scan_texts(spark, [text for text, _ in cases]) == [
        expected for _, expected in cases
    ]
    duplicate_rows = collect_rows(
        scan_licenses(
            documents(
                spark, [(None, "Licensed under CC BY 4.0. All rights reserved")] * 2
            )
        )
    )
    assert [(row["doc_id"], row["licenses"]) for row in duplicate_rows] == [
        (None, ["CC-BY-4.0", reserved[0]])
    ] * 2


def test_accepts_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [Template("MIT", "MIT License")])


def test_sample_data_matches_keyword_search(spark, sample_dir):
    keywords = {
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "gnu",
        "LicenseRef-All-Rights-Reserved": "reserved.",
        "MIT": "released",
    }
    texts = dict(
        read_table(spark, sample_dir, "documents")
        .selectExpr("doc_id", "lower(text)")
        .collect()
    )
    actual = {
        row["doc_id"]: row["licenses"]
        for row in collect_rows(queries.license_notices(spark, sample_dir))
    }
    assert any(actual.values())
    assert actual == {
        i: [name for name, keyword in keywords.items() if keyword in text.split()]
        for i, text in texts.items()
    }
