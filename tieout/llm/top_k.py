"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, and each (block, shard) tile is searched
independently. Shards are processed in rounds of increasing size. After each round, a query's kth hit becomes
the threshold for all shards in the next, which prune against it from the root and return only better hits.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from tieout.llm.ball_tree import HIGHEST_ID, LOWEST_SCORE, TopKSearch
from tieout.operators.frames import create_small_df
from tieout.workspace import scratch_table

_HIT_COLUMNS = ["query_id", "vec_id", "score"]
_TILE_KEY = ("block", "shard")
_ROUND_GROWTH_FACTOR = 8


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` by multiplying by ``scale`` and rounding down.

    Rows are dropped if the id or embedding is null, a component is null or not finite, or the norm is so large
    that scores could overflow 64 bits. Rows are deduplicated by ``vec_id``, keeping the greatest vector.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + (F.abs(component) + 1) ** 2
    )
    return (
        embeddings.filter(col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(
            F.max(transform(scaled, lambda component: floor(component))).alias("vector")
        )
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. Self-matches are excluded, and ties are broken by the smaller id.
    If there are fewer than ``k`` other vectors, all are returned; if there are none, the query has no rows.
    Shorter vectors, including empty ones, are zero-padded. Each task holds about ``shard_rows`` vectors and
    ``block_rows`` queries.
    """
    spark = vectors.sparkSession
    vectors = scratch_table(vectors)
    queries = scratch_table(queries.withColumnRenamed("vec_id", "query_id"))
    num_shards = ceil(vectors.count() / shard_rows)
    num_queries = queries.count()
    vectors = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))

    top_hits = create_small_df(
        spark, [], "query_id bigint, rank int, vec_id bigint, score bigint"
    )
    next_shard = 0
    while next_shard < num_shards:
        shard_ids = range(
            next_shard, min(max(next_shard * _ROUND_GROWTH_FACTOR, 1), num_shards)
        )
        num_blocks = max(
            ceil(num_queries / block_rows),
            ceil(spark.sparkContext.defaultParallelism / len(shard_ids)),
        )
        thresholds = top_hits.filter(f"rank = {k}").selectExpr(
            "query_id", "score AS bar_score", "vec_id AS bar_id"
        )
        hits = _search_round(
            queries.join(thresholds, "query_id", "left"),
            vectors,
            shard_ids,
            num_blocks,
            k,
        )
        top_hits = scratch_table(
            _rank_top_k(top_hits.select(*_HIT_COLUMNS).union(hits), k)
        )
        next_shard = shard_ids.stop
    return top_hits


def _search_round(
    queries: DataFrame, vectors: DataFrame, shard_ids: range, num_blocks: int, k: int
) -> DataFrame:
    query_tiles = queries.selectExpr(
        "*",
        f"pmod(xxhash64(query_id), {num_blocks}) AS block",
        f"explode(sequence({shard_ids[0]}L, {shard_ids[-1]}L)) AS shard",
    )
    vector_tiles = vectors.filter(
        col("shard").between(shard_ids[0], shard_ids[-1])
    ).selectExpr("*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block")
    # Tiles are compute-heavy relative to their size, so partitions must not be coalesced by size.
    num_partitions = min(
        4 * num_blocks * len(shard_ids),
        64 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    query_tiles, vector_tiles = (
        df.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (query_tiles, vector_tiles)
    )
    return query_tiles.cogroup(vector_tiles).applyInArrow(
        partial(_search_tile, k=k), ", ".join(f"{c} bigint" for c in _HIT_COLUMNS)
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _search_tile(block: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.table([np.empty(0, np.int64)] * len(_HIT_COLUMNS), _HIT_COLUMNS)
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    thresholds = (
        block["bar_score"].fill_null(LOWEST_SCORE).to_numpy(),
        block["bar_id"].fill_null(HIGHEST_ID).to_numpy(),
    )
    search = TopKSearch(
        _to_matrix(block["vector"], dim), block["query_id"].to_numpy(), *thresholds, k
    )
    return pa.table(
        list(search.run(_to_matrix(shard["vector"], dim), shard["vec_id"].to_numpy())),
        _HIT_COLUMNS,
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
