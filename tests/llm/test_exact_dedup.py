"""Tests that exact deduplication is equivalent to grouping by whitespace-normalized text."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.expected import assert_matches_sql, count_rows
from tests.llm.corpus import documents, prose
from tieout.definitions import definition_sql
from tieout.llm import exact_dedup, queries
from tieout.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tieout.llm.radix_trie import Node, insert
from tieout.operators import frames

LONG_TEXT = prose(1, 300_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "\t\r\n \x0b\x0c"),
    (6, "a  b"),
    (5, "a\nb"),
    (7, "a b "),
    (8, "a\u00a0b"),
    (9, "A b"),
    (10, "twice"),
    (10, "twice"),
    (None, "twice"),
    (None, "nameless"),
    (None, "nameless"),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
    (-13, LONG_TEXT + "x"),
]


def brute_force(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id is not None and doc_id == keep_id,
                digest,
            )
            for doc_id in ids
        )
    return expected


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_trie_has_one_terminal_per_key_and_no_redundant_nodes(keys):
    root = Node()
    terminals = [insert(root, key, row_id) for row_id, key in enumerate(keys)]
    assert [(node.smallest_id, node.count) for node in terminals] == [
        (keys.index(k), keys.count(k)) for k in keys
    ]
    descendants = list(root.children.values())
    for node in descendants:
        assert node.count or len(node.children) > 1
        descendants.extend(node.children.values())


def test_edge_cases_match_brute_force(spark):
    assert count_rows(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    ) == brute_force(EDGE_CASE_ROWS)


@pytest.mark.parametrize("subtree_bytes", [0, 2])
def test_skewed_input_with_small_batches_and_trie_limit(
    spark, set_conf, hot_groups, monkeypatch, subtree_bytes
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(exact_dedup, "_SUBTREE_BYTES", subtree_bytes)
    rng = random.Random(0)
    rows = [
        (doc_id, prose(doc_id % 3 and rng.randrange(150), 8)) for doc_id in range(600)
    ]
    assert count_rows(
        find_exact_duplicates(documents(spark, rows), trie_bytes=1)
    ) == brute_force(rows)


def test_dedup_preserves_columns_and_keeps_one_copy_of_identical_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_rows(deduped_df, "doc_id", "kept") == {
        (doc_id, "extra"): 1 for doc_id in (1, 3, 5, 7, 8, 9, 10, 12, -13)
    }


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        definition_sql("exact_duplicates"),
        sample_dir,
    )
