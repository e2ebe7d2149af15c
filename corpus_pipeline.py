"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is materialized as Parquet before the next one starts.
Every stage except the last preserves the ``documents`` schema. To run it as a job:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.exact_dedup import drop_exact_duplicates
from tieout.llm.mixing import mix_documents
from tieout.llm.near_dedup import drop_near_duplicates
from tieout.llm.packing import assemble_sequences, split_into_pieces
from tieout.llm.quality import drop_low_quality
from tieout.llm.queries import END_ID, PAD_ID, RECIPE, VOCABULARY, train_quality_model
from tieout.session import build_session
from tieout.sources.tables import read_table
from tieout.workspace import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the recipe's weights."""
    return mix_documents(docs, VOCABULARY, RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and document boundaries."""
    return assemble_sequences(split_into_pieces(docs, VOCABULARY, END_ID), PAD_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
