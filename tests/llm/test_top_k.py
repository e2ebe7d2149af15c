"""Tests that top-k search exactly matches brute force and prunes candidates where possible."""

from __future__ import annotations

from collections import Counter
from math import floor, inf, nan

import numpy as np
from pyspark.sql.functions import lit

from tests.expected import assert_matches_sql, count_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tieout.definitions import definition_sql
from tieout.llm import queries
from tieout.llm.ball_tree import HIGHEST_ID, LOWEST_SCORE, TopKSearch
from tieout.llm.top_k import quantize, search_top_k
from tieout.operators.frames import create_small_df


def make_quantized_embeddings(spark, rows: list[tuple]):
    embeddings = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    return quantize(
        embeddings.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))),
        64,
    )


def brute_force(rows: list[tuple], query_ids, k: int) -> Counter:
    vectors = {vec_id: [floor(64 * x) for x in embedding] for vec_id, embedding in rows}
    hits = Counter()
    for query_id in query_ids:
        scores = {
            i: sum(map(int.__mul__, vectors[query_id], v))
            for i, v in vectors.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits.update(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )
    return hits


def run_search(
    points: np.ndarray, query_vectors: np.ndarray, bar: int = LOWEST_SCORE
) -> TopKSearch:
    sentinel_ids = np.full(len(query_vectors), HIGHEST_ID)
    search = TopKSearch(
        query_vectors, sentinel_ids, np.full(len(query_vectors), bar), sentinel_ids, 5
    )
    search.run(points, np.arange(len(points)))
    return search


def test_prunes_clusters_and_duplicates_without_losing_recall():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (64, 8))
    points = np.concatenate(
        [
            centres.repeat(256, 0) + rng.integers(-9, 9, (64 * 256, 8)),
            np.full((8000, 8), 900),
        ]
    )
    query_vectors = points[::97]
    search = run_search(points, query_vectors)
    assert np.array_equal(
        search.ids,
        np.argsort(-(query_vectors @ points.T), axis=1, kind="stable")[:, :5],
    )
    assert search.scored < 0.2 * len(points) * len(query_vectors)
    assert run_search(points, query_vectors, bar=10**9).scored == 0


def test_sharded_search_with_ties_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n - 50, [0.03] * 4 if n % 3 == 0 else (rng.integers(-3, 3, 4) / 64).tolist())
        for n in range(1500)
    ]
    vectors = make_quantized_embeddings(spark, rows)
    hits = search_top_k(
        vectors.filter("vec_id % 20 = 0"), vectors, 20, shard_rows=150, block_rows=30
    )
    assert count_rows(hits) == brute_force(rows, range(-40, 1450, 20), 20)


def test_handles_invalid_duplicate_and_extreme_embeddings(spark):
    large_magnitude = [(4, [3e7 + 0.02, 1.0, 2.0]), (5, [-3e7 - 0.04, 0.02])]
    valid = [(0, [0.5, -0.01]), (1, [0.0, 0.0]), (2, []), (3, [1.0]), *large_magnitude]
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [nan, 1.0]),
        (9, [-inf, 1.0]),
        (10, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = make_quantized_embeddings(spark, valid + invalid + valid[:2])
    assert count_rows(search_top_k(vectors, vectors, 20, shard_rows=2)) == brute_force(
        valid, range(6), 20
    )


def test_empty_or_single_vector_input_returns_no_hits(spark):
    for rows in ([], [(0, [1.0])]):
        assert (
            search_top_k(
                make_quantized_embeddings(spark, rows),
                make_quantized_embeddings(spark, rows),
                3,
            ).collect()
            == []
        )


def test_matches_sql_definition_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        definition_sql("nearest_embeddings"),
        sample_dir,
    )
