"""Tests that token budgets follow the weight hierarchy and each leaf samples a prefix of its seed-shuffled epochs."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.expected import collect_rows, count_rows
from tests.llm.corpus import documents
from tieout.llm import queries
from tieout.llm.mixing import Recipe, compute_leaf_budgets, mix_documents, select_mix
from tieout.llm.queries import VOCABULARY
from tieout.operators.frames import create_small_df

NESTED_RECIPE = Recipe(
    domain_of={"a": "web", "b": "web", "c": "books"},
    domains={"web": 3, "books": 1},
    languages={"en": 2, "de": 1},
    total_tokens=1200,
)


def compute_budgets(spark, supply: dict[str, int], recipe: Recipe) -> dict[str, int]:
    leaves = [(*leaf.split("/"), tokens) for leaf, tokens in supply.items()]
    budgets_df = compute_leaf_budgets(
        create_small_df(spark, leaves, "lang string, source string, tokens bigint"),
        recipe,
    )
    return {
        f"{row['lang']}/{row['source']}": row["budget"]
        for row in collect_rows(budgets_df)
    }


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        pytest.param(
            (9999, 9999, 9999, 9999), (300, 300, 300, 300), id="plenty everywhere"
        ),
        pytest.param(
            (100, 9999, 9999, 9999),
            (100, 500, 300, 300),
            id="the sibling source makes up for it",
        ),
        pytest.param(
            (100, 200, 9999, 9999), (100, 200, 600, 300), id="then the sibling language"
        ),
        pytest.param(
            (100, 200, 400, 9999),
            (100, 200, 400, 500),
            id="and only then another domain",
        ),
        pytest.param(
            (100, 200, 400, 50), (100, 200, 400, 50), id="too little altogether"
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, supply, expected):
    leaves = ("en/a", "en/b", "de/a", "en/c")
    assert compute_budgets(
        spark, dict(zip(leaves, supply, strict=True)), NESTED_RECIPE
    ) == dict(zip(leaves, expected, strict=True))


def test_rounding_preserves_total_and_zero_weight_gets_no_budget(spark):
    recipe = Recipe(sources={"x": 0}, total_tokens=100)
    budgets = compute_budgets(
        spark, {"en/a": 99, "en/b": 99, "en/c": 99, "de/x": 99}, recipe
    )
    assert sorted(budgets.values()) == [33, 33, 34]


def test_each_leaf_samples_prefix_of_shuffled_epochs(spark):
    recipe = replace(NESTED_RECIPE, total_tokens=4000, max_epochs=3, seed=5)
    leaves = (
        [("en", "a")] * 900
        + [("en", "b")] * 70
        + [("de", "a")] * 20
        + [("en", "c")] * 150
    )
    docs = documents(
        spark, [(n, "a " * (1 + n % 9), *leaf) for n, leaf in enumerate(leaves)]
    )
    result = collect_rows(select_mix(docs, VOCABULARY, recipe))

    remaining_budget = {
        (row["lang"], row["source"]): row["leaf_budget"] for row in result
    }
    assert sum(remaining_budget.values()) == 4000
    epochs_df = docs.selectExpr("doc_id", "explode(sequence(0L, 2L)) AS turn")
    epochs_df = epochs_df.selectExpr("*", "xxhash64(5, turn, doc_id) AS at")
    expected = Counter()
    for doc_id, epoch, _ in epochs_df.orderBy("turn", "at").collect():
        tokens = 1 + doc_id % 9
        if 2 * remaining_budget[leaves[doc_id]] >= tokens:
            expected[doc_id, epoch, tokens] += 1
        remaining_budget[leaves[doc_id]] -= tokens
    assert count_rows(result, "doc_id", "epoch", "n_tokens") == expected
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}

    mixed_df = mix_documents(docs.repartition(7), VOCABULARY, recipe)
    assert mixed_df.columns == docs.columns
    assert count_rows(mixed_df, "doc_id") == count_rows(result, "doc_id")


def test_edge_cases(spark):
    rows = [
        (1, "a b", None, None),
        (2, None, None, None),
        (3, "a b c", "en", "web"),
        (3, "a b c", "en", "web"),
        (None, "a", "en", "web"),
        (4, "a " * 300_000, "de", None),
        (5, "", "fr", "web"),
    ]
    result_df = select_mix(
        documents(spark, rows), VOCABULARY, Recipe(corpus_share=5, max_epochs=2)
    )
    assert count_rows(result_df, "doc_id", "n_tokens") == {
        (1, 2): 2,
        (2, 0): 2,
        (3, 3): 4,
        (None, 1): 2,
        (4, 300_000): 2,
    }


def test_empty_input(spark):
    assert mix_documents(documents(spark, []), VOCABULARY, Recipe()).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Recipe(sources={"a": -1})


def test_sample_data_matches_target_weights(spark, sample_dir):
    tokens_by_domain = defaultdict(int)
    for row in collect_rows(queries.source_mix(spark, sample_dir)):
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.4, "books": 0.25, "reference": 0.2, "forums": 0.15}, abs=0.015
    )
