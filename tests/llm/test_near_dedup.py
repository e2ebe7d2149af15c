"""Tests that near-duplicate detection finds the same connected components as an all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.expected import count_rows
from tests.llm.corpus import documents, prose
from tieout.llm import near_dedup, queries
from tieout.llm.minhash import CirculantMinHash, SimilarityConfig
from tieout.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tieout.operators import frames
from tieout.operators.groups import MAX_GROUP_ROWS_SETTING
from tieout.sources.tables import read_table


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows: list[tuple]) -> Counter:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(
        [(doc_id, s) for doc_id, s in shingle_sets if doc_id is not None and s], 2
    ):
        if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 7 * len(
            a & b
        ) >= 3 * (len(a) + len(b)):
            min_root, max_root = sorted((component[id_a], component[id_b]))
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return Counter(
        (i, len(s), component[i], i is not None and i == component[i])
        for i, s in shingle_sets
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def edited(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with shared boilerplate, edited and exact copies of one text, and isolated near-duplicate pairs."""
    boilerplate = prose(0, 80)
    base_text = prose(1, 150)
    texts = [f"{boilerplate} {prose(100 + n, n % 40 + 1)}" for n in range(120)]
    texts += [edited(base_text, n, 1 + n % 6) for n in range(120)]
    for n in range(20):
        pair_prefix = f"{boilerplate} {prose(500 + n, 30)}"
        texts += [
            f"{pair_prefix} {prose(600 + n, 16)}",
            f"{pair_prefix} {prose(700 + n, 16 + n % 5)}",
        ]
    texts += [base_text] * 30
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(SimilarityConfig())
    (shingle_hashes,) = minhash.similarity.shingle_sets(pa.array([prose(0, 3000)]))
    universe_size = len(minhash.scatter)
    permutation = np.roll(minhash.shifts[:, 0], 1)
    assert np.array_equal(np.sort(permutation), np.arange(universe_size))
    indices = minhash.scatter[shingle_hashes % universe_size]
    assert minhash.signature(shingle_hashes).tolist() == [
        permutation[(indices + k) % universe_size].min() for k in range(1, 129)
    ]


def test_pairs_at_similarity_threshold_share_lsh_bucket():
    texts = [
        make_numbered_words(100 * n, 100 * n + num_words)
        for n in range(2000)
        for num_words in (64, 84)
    ]
    buckets = (
        CirculantMinHash(SimilarityConfig())
        .sketch(pa.array(texts))
        .field("buckets")
        .to_pylist()
    )
    shared_counts = [
        len(set(left) & set(right))
        for left, right in zip(buckets[::2], buckets[1::2], strict=True)
    ]
    assert min(shared_counts) > 0
    assert np.mean(shared_counts) == pytest.approx(32 * 0.75**4, rel=0.03)


def test_edge_cases_threshold_boundary_and_transitive_matches(spark):
    long_text = prose(2, 200_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two Words"),
            (5, "two\twords"),
            (6, "words two"),
            (7, "É"),
            (8, "é"),
        ],
        *[
            (9, "sent twice"),
            (9, "sent twice"),
            (None, "sent twice"),
            (10, "a a a a a a a"),
            (11, "a a a a a"),
        ],
        *[
            (12, make_numbered_words(0, 34)),
            (13, make_numbered_words(0, 44)),
            (14, make_numbered_words(100, 134)),
            (15, make_numbered_words(100, 145)),
        ],
        *[
            (16, long_text),
            (-17, edited(long_text, 0, 2000)),
            (18, long_text[: len(long_text) // 2] + prose(3, 100_000)),
        ],
        *[
            (50 - step, make_numbered_words(1000 + 10 * step, 1100 + 10 * step))
            for step in range(12)
        ],
    ]
    expected = brute_force(rows)
    assert {(13, 40, 12, False), (15, 41, 15, True), (50, 96, 39, False)} <= set(
        expected
    )
    assert count_rows(find_near_duplicates(documents(spark, rows))) == expected


def test_finds_pairs_not_involving_bucket_representative(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_ROWS", 8)
    monkeypatch.setattr(
        CirculantMinHash, "_buckets", lambda self, shingle_hashes: np.zeros(1, np.int64)
    )
    rows = make_near_duplicate_rows()
    assert count_rows(find_near_duplicates(documents(spark, rows))) == brute_force(rows)


def test_avoids_all_pairs_comparison_for_documents_just_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup, "_confirmed", verify_spy := Mock(wraps=near_dedup._confirmed)
    )
    rows = [(n, edited(prose(1, 150), n, 4)) for n in range(600)]
    assert count_rows(find_near_duplicates(documents(spark, rows))) == brute_force(rows)
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 20 * len(
        rows
    )


def test_skewed_buckets_without_broadcast_joins(spark, set_conf, monkeypatch):
    set_conf(MAX_GROUP_ROWS_SETTING, 50)
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", 0)
    rows = make_near_duplicate_rows()
    assert count_rows(find_near_duplicates(documents(spark, rows))) == brute_force(rows)


def test_dedup_preserves_columns_and_keeps_one_row_per_cluster(spark):
    text = prose(0, 200)
    docs = documents(
        spark,
        [
            (2, text),
            (1, edited(text, 0, 1)),
            (3, None),
            (4, None),
            (5, "again"),
            (5, "again"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_rows(deduped_df, "doc_id") == {(1,): 1, (3,): 1, (4,): 1, (5,): 1}


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert count_rows(queries.near_duplicates(spark, sample_dir)) == brute_force(rows)
