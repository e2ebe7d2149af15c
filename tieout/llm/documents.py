"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, struct, xxhash64

from tieout.operators.groups import join_lookup
from tieout.workspace import scratch_table

_OVERSAMPLING = 2


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def seeded_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``size`` distinct rows by taking those with the lowest key hashes.

    The rows are counted first to estimate a hash threshold, so each task emits only its share of the sample.
    """
    key_hash = xxhash64(lit(seed), *keys)
    fraction = _OVERSAMPLING * (size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(key_hash, *keys)
        .limit(size)
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has one row of ``doc_id`` and ``kept`` per input row.

    Rows that share an id are retained if any of them is kept, and are deduplicated by text. Since most documents
    are kept, the lookup table holds only dropped or duplicate ids.
    """
    per_id = keep_flags.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    exceptions = scratch_table(per_id.filter("NOT kept OR copies > 1"))
    # Wrap the input columns in a struct to avoid name collisions with columns added by the join.
    wrapped = docs.select("doc_id", struct("*").alias("row"))
    unique_docs = join_lookup(
        wrapped, exceptions.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
    duplicate_ids = exceptions.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = join_lookup(
        wrapped, duplicate_ids, ["doc_id"], "left_semi"
    ).withColumn("text", col("row.text"))
    return unique_docs.union(
        duplicate_docs.dropDuplicates(["doc_id", "text"]).select("row.*")
    )
