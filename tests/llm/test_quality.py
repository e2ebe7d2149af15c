"""Tests for the quality classifier's weighted k-NN scoring and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.expected import collect_rows, count_rows
from tests.llm.corpus import documents, prose
from tieout.llm import quality, queries
from tieout.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tieout.llm.texts import split_words
from tieout.operators.frames import create_small_df
from tieout.sources.tables import read_table, read_tables

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouted(seed: int, words: int) -> str:
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, (prose if n % 2 else shouted)(n, 60)) for n in range(60)] + [
        (60, None),
        (1, prose(1, 60)),
        (None, "x"),
    ]
    labels = [(n, n % 2) for n in range(61)] + [(3, 1), (5, None), (None, 0), (999, 0)]
    return documents(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_held_out_accuracy(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    counts = count_rows(scores.filter("held_out"), "quality", "predicted")
    assert counts[0, 0] >= 0.85 * (counts[0, 0] + counts[0, 1]) > 0
    assert counts[1, 1] >= 0.98 * (counts[1, 1] + counts[1, 0]) > 0


def test_scores_ignore_held_out_labels_language_and_source(spark, sample_dir, tmp_path):
    docs, labels = read_tables(spark, sample_dir, "documents", "labels")
    docs.withColumns({"lang": lit("xx"), "source": lit("yy")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = expr("if(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_rows(queries.quality_scores(spark, d).orderBy("doc_id"))
        for d in (sample_dir, str(tmp_path))
    )
    assert [row["score"] for row in after] == pytest.approx(
        [row["score"] for row in before]
    )


def test_score_is_weighted_vote_of_nearest_neighbours(model):
    texts = pa.array(
        [f"{prose(100 + n, 30)} {shouted(200 + n, 15 + n)}" for n in range(30)]
    )
    (terms,) = quality._iter_term_blocks(split_words(texts), 1024)
    expected = []
    for latent in terms @ model.projection:
        cosines = [
            example @ latent / np.linalg.norm(latent) for example in model.examples
        ]
        votes = sorted(zip(cosines, model.labels, strict=True), reverse=True)[
            : model.neighbours
        ]
        expected.append(
            sum(cosine * label for cosine, label in votes)
            / sum(cosine for cosine, _ in votes)
        )
    assert any(0.1 < score < 0.9 for score in expected)
    assert model.score_texts(texts).to_pylist() == pytest.approx(expected)


def test_score_includes_all_tied_neighbours(spark):
    docs = documents(spark, [(n, "the very same text") for n in range(4)])
    tied_model = fit_quality_model(
        docs,
        create_small_df(spark, [(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA),
        neighbours=1,
    )
    assert [
        row["score"] for row in collect_rows(score_quality(docs, tied_model))
    ] == pytest.approx([0.75] * 4)


def test_handles_null_blank_duplicate_and_long_documents(spark, model):
    long_mixed_text = f"{prose(0, 20_000)} {shouted(0, 200_000)}"
    clean = prose(500, 50)
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " "),
            (4, clean),
            (4, clean),
            (None, clean),
            (5, long_mixed_text),
        ],
    )
    expected = {
        (1, 0.0, 0): 1,
        (2, 0.0, 0): 1,
        (3, 0.0, 0): 1,
        (4, 1.0, 1): 2,
        (None, 1.0, 1): 1,
        (5, 0.0, 0): 1,
    }
    assert count_rows(score_quality(docs, model)) == expected
    assert count_rows(drop_low_quality(docs, model), "doc_id", "score") == {
        (4, "extra"): 2,
        (None, "extra"): 1,
    }


def test_max_examples_limits_training_set_size(training, model):
    assert len(model.labels) == 60
    assert len(fit_quality_model(*training, max_examples=10).labels) in (9, 10)


def test_handles_empty_corpus_and_training_set(spark, model):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, model).collect() == []
    untrained = fit_quality_model(empty_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert count_rows(
        score_quality(documents(spark, [(1, "a"), (2, "")]), untrained)
    ) == {(1, 1.0, 1): 1, (2, 0.0, 0): 1}
