"""Detect license notices, using winnowed fingerprints to find candidates and banded alignment to score them.

Winnowing selects the word trigram with the minimum hash in each window of a template (Schleimer et al., SIGMOD
2003). These fingerprints form an inverted index, which is probed with every trigram of a text. Hits that imply
roughly the same template start position form a candidate, and only the band around that position is aligned, so
the cost is linear in text length. The index is small and ships in the task closure, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tieout.llm.documents import select_id_and_text
from tieout.llm.license_templates import STANDARD_TEMPLATES, Template
from tieout.llm.texts import unflatten_bytes, flatten_bytes, map_texts, split_words

_MATCHES_SCHEMA = (
    "array<struct<license: string, start: bigint, end: bigint, coverage: double>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "coverage": pa.float64(),
        }
    )
)

_WORD_PATTERN = re.compile("[A-Za-z0-9]+")
_NGRAM_SIZE = 3
_MAX_WINDOW_SIZE = 4
_MAX_BAND_WIDTH = 32
_MIN_FINGERPRINT_FRACTION = 0.2
_MATCH, _MISMATCH, _GAP = 2, -1, -1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return each row's ``doc_id``, distinct ``licenses``, and ``matches`` ordered by position.

    Each match has a span in code points, from its first to its last aligned word, and a ``coverage``: the fraction
    of template words aligned. Words are case-insensitive runs of ASCII letters and digits, so line breaks and
    comment markers are ignored. When matches overlap, the best alignment is kept, with ties broken by template order.

    Null or empty texts have no matches, and long texts are not truncated. Rows are scanned independently, so
    duplicate rows and null ids are preserved. Empty input returns no rows.
    """
    index = _TemplateIndex(templates, min_coverage)
    matches = map_texts(lambda: index.scan, _MATCHES_SCHEMA, make_valid_utf8("text"))
    return (
        select_id_and_text(docs)
        .select("doc_id", matches.alias("matches"))
        .selectExpr(
            "doc_id",
            "array_sort(array_distinct(matches.license)) AS licenses",
            "matches",
        )
    )


def winnow(hashes: Sequence[int], window_size: int) -> list[int]:
    """Return the position of the minimum hash in each sliding window, taking the rightmost on ties."""
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    return sorted(
        {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
    )


def align(
    template: np.ndarray, words: np.ndarray, band: range
) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and matched pairs (i, j) of the best Smith-Waterman alignment with ``j - i`` in ``band``."""
    positions = np.arange(band.start, band.stop + len(template) - 1)
    band_words = np.where(
        (positions >= 0) & (positions < len(words)),
        words.take(positions, mode="clip"),
        -1,
    )
    match_scores = np.where(
        sliding_window_view(band_words, len(band)) == template[:, None],
        _MATCH,
        _MISMATCH,
    )
    gap_penalties = _GAP * np.arange(len(band))
    table = np.zeros((len(template) + 1, len(band) + 1), np.int64)
    for row, row_scores in enumerate(match_scores):
        partial_scores = np.maximum(
            np.maximum(table[row, :-1] + row_scores, table[row, 1:] + _GAP), 0
        )
        table[row + 1, :-1] = (
            np.maximum.accumulate(partial_scores - gap_penalties) + gap_penalties
        )

    row, diagonal = divmod(int(table.argmax()), table.shape[1])
    score, pairs = int(table[row, diagonal]), []
    while table[row, diagonal] > 0:
        if (
            table[row, diagonal]
            == table[row - 1, diagonal] + match_scores[row - 1, diagonal]
        ):
            row -= 1
            if match_scores[row, diagonal] == _MATCH:
                pairs.append((row, row + band[diagonal]))
        elif table[row, diagonal] == table[row - 1, diagonal + 1] + _GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return score, pairs[::-1]


class _IndexedTemplate(NamedTuple):
    license: str
    words: np.ndarray
    telling: set[int]
    fingerprints: int


class _Alignment(NamedTuple):
    score: int
    coverage: float
    license: str
    first_word: int
    last_word: int


class _TemplateIndex:
    """An inverted index of templates. Word ids start at 1 (0 if unknown), so trigrams encode exactly as integers."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        tokenized = [
            [word.lower() for word in _WORD_PATTERN.findall(template.text)]
            for template in templates
        ]
        if not templates or min(map(len, tokenized)) < _NGRAM_SIZE:
            raise ValueError(
                f"A license scan needs templates, each of at least {_NGRAM_SIZE} words."
            )
        word_to_id = {
            word: word_id
            for word_id, word in enumerate(sorted(set().union(*tokenized)), 1)
        }
        self.vocabulary = pa.array(list(word_to_id), pa.binary())
        self.min_coverage = min_coverage
        self.templates: list[_IndexedTemplate] = []
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, words in zip(templates, tokenized, strict=True):
            word_ids = np.array([word_to_id[word] for word in words])
            ngrams = self._grams(word_ids).tolist()
            hashes = [
                xxhash.xxh3_64_intdigest(" ".join(words[i : i + _NGRAM_SIZE]))
                for i in range(len(ngrams))
            ]
            fingerprint_positions = winnow(
                hashes, min(max(len(ngrams) // 4, 1), _MAX_WINDOW_SIZE)
            )
            for position in fingerprint_positions:
                self.postings[ngrams[position]].append((len(self.templates), position))
            keyword_ids = {
                word_to_id[word.lower()]
                for word in _WORD_PATTERN.findall(template.telling)
            }
            self.templates.append(
                _IndexedTemplate(
                    template.license, word_ids, keyword_ids, len(fingerprint_positions)
                )
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        words, bounds = self._numbered(texts)
        ngrams = self._grams(np.append(words, np.zeros(_NGRAM_SIZE, np.int64)))
        hits = (
            pc.indices_nonzero(pc.is_in(ngrams, pa.array(list(self.postings))))
            .to_numpy()
            .astype(np.int64)
        )
        hit_rows = np.searchsorted(bounds, hits, "right") - 1
        hits_by_row = defaultdict(list)
        for row, position, ngram in np.column_stack(
            [hit_rows, hits - bounds[hit_rows], ngrams[hits]]
        ).tolist():
            hits_by_row[row].append((position, ngram))

        matches = [[] for _ in range(len(texts))]
        for row, row_hits in hits_by_row.items():
            row_words = words[bounds[row] : bounds[row + 1]]
            starts = self._placings(row_hits, row_words)
            alignments = [
                alignment
                for i in sorted(starts)
                for alignment in self._aligned(i, starts[i], row_words)
            ]
            matches[row] = (
                _remove_overlaps(alignments, texts[row].as_py()) if alignments else []
            )
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _placings(
        self, hits: list[tuple[int, int]], words: np.ndarray
    ) -> dict[int, list[int]]:
        """Return candidate start positions per template, skipping templates with a required keyword missing."""
        present_words = set(np.flatnonzero(np.bincount(words)).tolist())
        starts = defaultdict(list)
        for position, ngram in hits:
            for template_id, template_position in self.postings[ngram]:
                if self.templates[template_id].telling <= present_words:
                    starts[template_id].append(position - template_position)
        return starts

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        byte_map = np.array(
            [
                ord(chr(byte).lower() if _WORD_PATTERN.match(chr(byte)) else " ")
                for byte in range(256)
            ],
            np.uint8,
        )
        data, bounds = flatten_bytes(texts)
        words = split_words(unflatten_bytes(byte_map[data], bounds).view(pa.string()))
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        return word_ids[words.codes], words.bounds

    def _grams(self, words: np.ndarray) -> np.ndarray:
        count = len(words) - _NGRAM_SIZE + 1
        return sum(
            words[i : i + count] * (len(self.vocabulary) + 1) ** i
            for i in range(_NGRAM_SIZE)
        )

    def _aligned(
        self, template_id: int, starts: list[int], words: np.ndarray
    ) -> Iterator[_Alignment]:
        """Align a template at each cluster of start positions that has enough fingerprint hits."""
        template = self.templates[template_id]
        tolerance = min(len(template.words) // 3, _MAX_BAND_WIDTH)
        clusters = []
        for start in sorted(starts):
            if not clusters or start > clusters[-1][0] + tolerance:
                clusters.append([])
            clusters[-1].append(start)
        for cluster in clusters:
            if len(cluster) >= _MIN_FINGERPRINT_FRACTION * template.fingerprints:
                score, pairs = align(
                    template.words,
                    words,
                    range(cluster[0] - tolerance, cluster[-1] + tolerance + 1),
                )
                coverage = len(pairs) / len(template.words)
                if (
                    pairs
                    and coverage >= self.min_coverage
                    and template.telling <= {words[j] for _, j in pairs}
                ):
                    yield _Alignment(
                        score, coverage, template.license, pairs[0][1], pairs[-1][1]
                    )


def _remove_overlaps(
    alignments: list[_Alignment], text: str
) -> list[tuple[str, int, int, float]]:
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    covered, matches = np.zeros(len(spans), bool), []
    for match in sorted(alignments, key=lambda match: (-match.score, -match.coverage)):
        word_range = slice(match.first_word, match.last_word + 1)
        if not covered[word_range].any():
            covered[word_range] = True
            matches.append(
                (
                    match.license,
                    spans[match.first_word][0],
                    spans[match.last_word][1],
                    match.coverage,
                )
            )
    return sorted(matches, key=lambda match: match[1])
