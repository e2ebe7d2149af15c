"""Mix sources to target weights by allocating a token budget over a domain, language and source hierarchy.

Each node splits its budget among its children by weight, capped at the capacity of each child's subtree. A
child's shortfall is redistributed to its siblings first, and to an ancestor's siblings only once those are all
exhausted. Each leaf then samples its documents in epochs, each with its own seeded order, and takes the prefix
that fills its budget.

That prefix consists of a number of full epochs plus a cutoff in the next one. Finding the cutoff sorts only
about sqrt(n) of a leaf's n documents, and applying it is a lookup join, so no text is sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    expr,
    lag,
    least,
    lit,
    struct,
    xxhash64,
)

from tieout.llm.tokenizing import Vocabulary
from tieout.operators.frames import null_safe_join
from tieout.operators.groups import join_lookup
from tieout.workspace import scratch_table

_LEAF_KEY = ("lang", "source")


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    Weights are relative among siblings. Unlisted or null names default to 1, and a weight of 0 excludes the node.

    Attributes:
        domain_of: Mapping from source to domain. Unmapped sources belong to the domain 'other'.
        domains: Domain weights.
        languages: Language weights within a domain.
        sources: Source weights within a domain and language.
        total_tokens: Target size of the mix. If None, ``corpus_share`` times the corpus's token count.
        corpus_share: Fraction of the corpus to use when ``total_tokens`` is None. May exceed 1.
        max_epochs: Maximum number of times a document may appear. This cap can leave the mix below its target size.
        seed: Random seed for the document order in each epoch.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = chain(
            self.domains.values(), self.languages.values(), self.sources.values()
        )
        if (
            min(self.total_tokens or 0, self.corpus_share, self.max_epochs, *weights)
            < 0
        ):
            raise ValueError("A recipe's weights, size and epochs can't be negative.")


def select_mix(docs: DataFrame, vocabulary: Vocabulary, recipe: Recipe) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its zero-based ``epoch`` and leaf budget.

    Documents are never split. The one that crosses the budget is included if at least half of it fits, so a leaf
    deviates from its budget by at most half a document, however long that document is.

    A null language or source forms its own node. Null or empty texts have no tokens and are sampled like any
    other, unless their leaf has no budget. Rows in a leaf with the same id, including null, share a sort key in
    each epoch and are included or excluded together. Empty input returns no rows.
    """
    token_counts = _count_doc_tokens(docs, vocabulary)
    return _apply_sampling_plan(
        token_counts, _build_sampling_plan(token_counts, recipe), recipe
    ).selectExpr(
        "doc_id", "domain", *_LEAF_KEY, "epoch", "n_tokens", "budget AS leaf_budget"
    )


def mix_documents(docs: DataFrame, vocabulary: Vocabulary, recipe: Recipe) -> DataFrame:
    """Return the rows sampled by ``select_mix`` with all their columns, once per epoch they appear in."""
    keyed_docs = docs.select(*_identity_columns(), struct("*").alias("row"))
    return _apply_sampling_plan(
        keyed_docs,
        _build_sampling_plan(_count_doc_tokens(docs, vocabulary), recipe),
        recipe,
    ).select("row.*")


def compute_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the ``domain`` and ``budget`` of each (``lang``, ``source``) leaf that has ``tokens`` available."""
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    weights = {
        "domain": _lookup_or_default(recipe.domains, "domain", 1.0),
        "lang": _lookup_or_default(recipe.languages, "lang", 1.0),
        "source": _lookup_or_default(recipe.sources, "source", 1.0),
    }
    leaves = leaves.withColumn(
        "domain", _lookup_or_default(recipe.domain_of, "source", "other")
    )
    leaves = leaves.filter((col("tokens") > 0) & (least(*weights.values()) > 0))

    parent_keys, budgets = (), None
    for level, weight in weights.items():
        nodes = leaves.groupBy(*parent_keys, level).agg(
            (F.sum("tokens") * recipe.max_epochs).alias("capacity")
        )
        nodes = (
            null_safe_join(nodes, budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", lit(total_budget))
        )
        budgets = _allocate_budget(
            nodes.withColumn("weight", weight), parent_keys, level
        )
        parent_keys = (*parent_keys, level)
    return budgets


def _lookup_or_default(mapping: Mapping, name: str, default: object) -> Column:
    if not mapping:
        return lit(default)
    return coalesce(
        create_map(*map(lit, chain(*mapping.items())))[col(name)], lit(default)
    )


def _allocate_budget(
    nodes: DataFrame, parent_keys: Sequence[str], level: str
) -> DataFrame:
    """Replace the parent's ``budget`` on each child row with the child's share, using weighted water-filling.

    Children saturate in order of capacity per unit weight. The rest get the same ``rate`` per unit weight: the
    maximum over all possible numbers of saturated children. Rounding the running sum preserves the token total.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    saturation_order = struct(col("capacity") / col("weight"), level)
    asc_window = sibling_window.orderBy(saturation_order)
    desc_window = sibling_window.orderBy(saturation_order.desc())
    remaining_budget = (
        col("budget") - F.sum("capacity").over(asc_window) + col("capacity")
    )
    return (
        nodes.withColumn("rate", remaining_budget / F.sum("weight").over(desc_window))
        .withColumn(
            "share",
            least(col("capacity"), F.max("rate").over(sibling_window) * col("weight")),
        )
        .withColumn("so_far", F.round(F.sum("share").over(asc_window)).cast("bigint"))
        .withColumn(
            "budget",
            least(
                col("capacity"), col("so_far") - lag("so_far", 1, 0).over(asc_window)
            ),
        )
        .select(*parent_keys, level, "budget")
    )


def _identity_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint"),
        *(col(name).cast("string") for name in _LEAF_KEY),
    ]


def _count_doc_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return scratch_table(
        docs.select(*_identity_columns(), vocabulary.count("text").alias("n_tokens"))
    )


def _build_sampling_plan(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and the next epoch's ``cut_off`` sort key, inclusive if ``is_taken``."""
    leaves = scratch_table(
        token_counts.groupBy(*_LEAF_KEY).agg(
            count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
        )
    )
    plan = scratch_table(
        null_safe_join(
            leaves, compute_leaf_budgets(leaves, recipe).filter("budget > 0"), _LEAF_KEY
        ).selectExpr(
            "domain",
            *_LEAF_KEY,
            "budget",
            "budget div tokens AS whole_epochs",
            "budget % tokens AS due",
            "63 - int(log2(docs) / 2) AS block_bits",
        )
    )
    partial_epoch = join_lookup(
        token_counts, plan.filter("due > 0"), _LEAF_KEY
    ).withColumn("place", _epoch_sort_key(recipe))
    partial_epoch = partial_epoch.withColumn(
        "block", expr("shiftright(place, block_bits)")
    )
    cutoff_blocks = scratch_table(
        _find_budget_cutoff(partial_epoch, "block").drop("tokens")
    )
    cutoff_keys = _find_budget_cutoff(
        join_lookup(partial_epoch.drop("due"), cutoff_blocks, (*_LEAF_KEY, "block")),
        "place",
    )
    cutoffs = cutoff_keys.selectExpr(
        *_LEAF_KEY, "place AS cut_off", "2 * due >= tokens AS is_taken"
    )
    return scratch_table(
        null_safe_join(plan.drop("due", "block_bits"), cutoffs, _LEAF_KEY, "left")
    )


def _epoch_sort_key(recipe: Recipe) -> Column:
    """Return a document's seeded sort key for the partial epoch that follows its leaf's full epochs."""
    return xxhash64(lit(recipe.seed), "whole_epochs", "doc_id")


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the block or sort key where each leaf's remaining budget (``due``) runs out, and the amount left there."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*_LEAF_KEY).orderBy(order_col)
    ) - col("tokens")
    return (
        df.groupBy(*_LEAF_KEY, "due", order_col)
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("due", col("due") - preceding_tokens)
        .filter("due >= 0 AND due < tokens")
    )


def _apply_sampling_plan(df: DataFrame, plan: DataFrame, recipe: Recipe) -> DataFrame:
    within_cutoff = "coalesce(place < cut_off OR (place = cut_off AND is_taken), false)"
    return (
        join_lookup(df, plan, _LEAF_KEY)
        .withColumn("place", _epoch_sort_key(recipe))
        .withColumn("epochs", expr(f"int(whole_epochs) + int({within_cutoff})"))
        .filter("epochs > 0")
        .withColumn("epoch", expr("explode(sequence(0, epochs - 1))"))
    )
