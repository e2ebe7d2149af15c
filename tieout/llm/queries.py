"""Entry points that run the corpus operators with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.licenses import scan_licenses
from tieout.llm.mixing import Recipe, select_mix
from tieout.llm.near_dedup import find_near_duplicates
from tieout.llm.packing import split_into_pieces
from tieout.llm.personal_data import BASE_KINDS, find_personal_data
from tieout.llm.quality import QualityModel, fit_quality_model, score_quality
from tieout.llm.tokenizing import Vocabulary
from tieout.llm.top_k import quantize, search_top_k
from tieout.sources.tables import read_table, read_tables

VOCABULARY = Vocabulary("word_bpe_49k.json", word_level=True)
END_ID = 2
PAD_ID = 0

_SOURCE_NUMBERS = {
    "web": range(8),
    "books": range(8, 12),
    "reference": range(12, 16),
    "forums": range(16, 20),
}
RECIPE = Recipe(
    domain_of={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for number in numbers
    },
    domains={"web": 8, "books": 5, "reference": 4, "forums": 3},
    languages={"en": 11, "de": 3, "fr": 3, "es": 3},
    corpus_share=0.8,
    max_epochs=2,
)

_EMBEDDING_SCALE = 64
_QUERY_STRIDE = 20
_NUM_NEIGHBOURS = 20


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the 25% evaluation holdout."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return fit_quality_model(docs, labels.filter(~_is_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def _is_holdout() -> Column:
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def personal_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII count per base kind, a SHA-256 digest of those spans, and all spans as a string."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('filter(spans, span -> span.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return split_into_pieces(
        read_table(spark, data_dir, "documents"), VOCABULARY, END_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in the training mix, once per epoch they appear in."""
    return select_mix(read_table(spark, data_dir, "documents"), VOCABULARY, RECIPE)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), _EMBEDDING_SCALE)
    return search_top_k(
        vectors.filter(f"vec_id % {_QUERY_STRIDE} = 0"), vectors, _NUM_NEIGHBOURS
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the span and coverage of every notice."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
