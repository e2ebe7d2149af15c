"""Cluster near-duplicate documents using circulant MinHash and LSH banding, verified on full shingle sets.

Clusters are the connected components of the verified pairs, so already connected documents need no comparison.
This avoids an all-pairs comparison in buckets with millions of documents:

1. Documents with identical shingle sets are connected directly, and only one representative is banded.
2. Each member of a bucket is compared only with the bucket's leader.
3. A bucket that still spans multiple components is *unresolved*, usually because its documents only share a
   passage. Their remaining edges are found exactly, by prefix filtering on their rarest shingles.

Buckets are never capped or sampled, and recall is no lower than with an all-pairs comparison of every bucket.
The cost is linear except in one case: a large group of documents whose similarities all fall just below the
threshold is filtered pairwise, using small bitmaps and a tiled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    desc,
    expr,
    max_by,
    row_number,
)

from tieout.llm.documents import select_id_and_text, filter_kept_documents
from tieout.llm.minhash import (
    BITMAP_WORDS,
    SKETCH_SCHEMA,
    CirculantMinHash,
    SimilarityConfig,
)
from tieout.llm.texts import map_texts
from tieout.operators.components import connected_components
from tieout.operators.frames import choose_partition_count
from tieout.operators.groups import join_lookup, detect_skew
from tieout.workspace import scratch_table

DEFAULT_SIMILARITY = SimilarityConfig()

_TILE_ROWS = 256


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's ``n_shingles``, the smallest id in its connected component, and a ``kept`` flag.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are compared in full regardless of length.
    Texts that are null or have no words have no shingles and no matches. Rows with the same id get the same
    ``component_id``. Rows with a null id have no component, match nothing and are never kept. Empty input
    returns no rows.
    """
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "node")
    sketch = map_texts(
        lambda: CirculantMinHash(similarity).sketch, SKETCH_SCHEMA, "text"
    )
    sketches = scratch_table(
        texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")
    )
    roots = _find_components(
        sketches.filter("size > 0 AND node IS NOT NULL"), texts, similarity
    )
    return _with_component(sketches.select("node", "size"), roots).selectExpr(
        "node AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "coalesce(node = component, false) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns. Duplicate rows appear once."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    representatives = sketches.groupBy("digest").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    with_representative = join_lookup(
        sketches,
        scratch_table(representatives.filter("other < last").drop("last")),
        ["digest"],
        "left",
    )
    duplicate_edges = with_representative.filter("node <> other").select(
        "node", "other"
    )

    members = scratch_table(
        _find_shared_buckets(
            with_representative.filter("other IS NULL OR node = other")
        )
    )
    texts = scratch_table(
        join_lookup(texts, members.select("node"), ["node"], "left_semi").distinct()
    )
    edges = duplicate_edges.union(
        _confirmed(_pair_with_leaders(members), texts, similarity)
    )
    roots = connected_components(edges, "node", "other")

    unresolved_docs = scratch_table(
        _find_unresolved_docs(_with_component(members, roots))
    )
    if unresolved_docs.isEmpty():
        return roots
    prefix_index = scratch_table(
        _build_prefix_index(join_lookup(texts, unresolved_docs, ["node"]), similarity)
    )
    pairs = _find_cross_component_pairs(prefix_index, similarity)
    if pairs.isEmpty():
        return roots
    return connected_components(
        roots.union(_confirmed(pairs, texts, similarity)), "node", "root"
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        join_lookup(df, roots, ["node"], "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each document that shares ``buckets`` with others, and the total size of those buckets as ``company``."""
    assignments = sketches.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = scratch_table(
        assignments.groupBy("bucket").count().filter("count > 1")
    )
    return (
        join_lookup(assignments, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(collect_set("bucket").alias("buckets"), F.sum("count").alias("company"))
    )


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each bucket member with its leader: the member with the most collisions, which tends to be the original."""
    assignments = members.selectExpr("node", "company", "explode(buckets) AS bucket")
    leaders = scratch_table(
        assignments.groupBy("bucket").agg(
            expr("max(struct(company, node)).node AS other")
        )
    )
    return scratch_table(
        join_lookup(assignments, leaders, ["bucket"])
        .filter("node <> other")
        .select("node", "other")
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    The text of ``other`` is joined last to avoid shuffling a leader's text once per pair.
    """
    node_skew, other_skew = detect_skew(pairs, ["node"], ["other"])
    text_pairs = other_skew.join(
        node_skew.join(pairs, texts), texts.toDF("other", "other_text")
    )
    return text_pairs.filter(
        map_texts(lambda: similarity.holds, "boolean", "text", "other_text")
    ).select("node", "other")


def _find_unresolved_docs(members: DataFrame) -> DataFrame:
    """Return the documents in buckets that span multiple components.

    Buckets of size two are skipped because their only pair has already been compared.
    """
    assignments = members.selectExpr("node", "component", "explode(buckets) AS bucket")
    is_unresolved = expr("count(*) > 2 AND min(component) < max(component) AS spans")
    unresolved_buckets = scratch_table(
        assignments.groupBy("bucket")
        .agg(is_unresolved)
        .filter("spans")
        .select("bucket")
    )
    return (
        join_lookup(assignments, unresolved_buckets, ["bucket"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each document by the shingles that could be the rarest one it shares with a near duplicate.

    Only shingles that occur in multiple components can merge them. ``reach`` counts a shingle plus the more
    frequent ones in its document. It is an upper bound on the overlap when that shingle is the rarest one shared
    (Xiao et al., WWW 2008).
    """
    shingle_sets = map_texts(lambda: similarity.shingles, "array<bigint>", "text")
    shingles = texts.select(
        "node", "component", shingle_sets.alias("shingles")
    ).selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        expr("min(component) < max(component) AS spans"),
    )
    bitmap = map_texts(lambda: similarity.bitmaps, "array<bigint>", "text")
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return (
        join_lookup(
            shingles,
            scratch_table(shingle_stats.filter("spans").drop("spans")),
            ["shingle"],
        )
        .withColumn("reach", row_number().over(frequency_window).cast("bigint"))
        .filter(
            f"100 * reach >= {similarity.percent} * size AND {_meets_threshold_sql('reach', 'size + smallest', similarity)}"
        )
        .select("shingle", "node", "component", "size", "reach")
        .join(texts.select("node", bitmap.alias("bitmap")), "node")
    )


def _find_cross_component_pairs(
    prefix_index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and pass the positional and bitmap filters.

    For each shingle, only documents outside its largest component probe the index, so that component is never
    self-joined. The join is tiled to limit each task to a few hundred rows from either side per shingle.
    """
    tile_grids = (
        prefix_index.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            max_by("component", "count").alias("largest"),
            expr(f"ceil(sum(count) / {_TILE_ROWS}) AS columns"),
            expr(f"ceil((sum(count) - max(count)) / {_TILE_ROWS}) AS lines"),
        )
    )
    postings = join_lookup(
        prefix_index, scratch_table(tile_grids.filter("lines > 0")), ["shingle"]
    )
    tile_keys = ["shingle", "x", "y"]
    probes = postings.filter("component <> largest").selectExpr(
        "shingle",
        "explode(sequence(0, columns - 1)) AS x",
        "pmod(xxhash64(node), lines) AS y",
        "struct(node, component, size, reach, bitmap) AS probe",
    )
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{word}] ^ probe.bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    max_overlap = (
        f"least(reach, probe.reach, (size + probe.size - ({hamming_distance})) div 2)"
    )
    return scratch_table(
        postings.selectExpr(
            "*",
            "pmod(xxhash64(node), columns) AS x",
            "explode(sequence(0, lines - 1)) AS y",
        )
        .repartition(choose_partition_count(prefix_index), *tile_keys)
        .join(probes, tile_keys)
        .filter("component = largest OR component < probe.component")
        .filter(_meets_threshold_sql(max_overlap, "size + probe.size", similarity))
        .selectExpr("node", "probe.node AS other")
        .distinct()
    )


def _meets_threshold_sql(
    overlap: str, total_size: str, similarity: SimilarityConfig
) -> str:
    """Build a SQL predicate for the Jaccard threshold, given two sets' ``overlap`` and the sum of their sizes."""
    return f"{100 + similarity.percent} * {overlap} >= {similarity.percent} * ({total_size})"
