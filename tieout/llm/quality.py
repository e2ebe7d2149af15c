"""Score document quality with a k-nearest-neighbours classifier in a latent semantic (LSA) space.

The features are words and word *shapes*: the first and last byte classes, the length, and whether the word
repeats the previous one. Words capture the topic, while shapes separate prose from all-caps text, menus and noise
in any language. The latent space is a truncated SVD of the labelled examples' TF-IDF matrix. The number of
examples is capped, so their vectors are broadcast and scoring a corpus takes one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from tieout.llm.documents import select_id_and_text, seeded_sample
from tieout.llm.texts import (
    TokenizedTexts,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    split_words,
)

QUALITY_THRESHOLD = 0.7

_BLOCK_ROWS = 256
_TIE_TOLERANCE = 1e-9
_SHAPE_WEIGHT = 2.0
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 6, 9, 13, 21)
# Byte classes for word shapes. All other bytes, including those of non-ASCII letters, are treated as lowercase.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-[]",
    b"#$%&*+/<=>@\\^_`{|}~",
)
_SHAPE_DIMENSIONS = (
    len(_BYTE_CLASSES) + 1,
    len(_BYTE_CLASSES) + 1,
    len(_LENGTH_BUCKET_BOUNDS) + 1,
    2,
)
_NUM_SHAPE_TERMS = int(np.prod(_SHAPE_DIMENSIONS))


@dataclass(frozen=True)
class QualityModel:
    """A k-nearest-neighbours quality classifier over labelled examples in a latent space.

    Attributes:
        projection: Matrix mapping term weights to latent coordinates, with IDF weighting included.
        examples: L2-normalized latent vectors of the training examples.
        labels: Training labels, where 1 means high quality.
        neighbours: Number of nearest neighbours (k). Examples tied with the k-th neighbour are also included.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the mean label of a text's nearest neighbours, weighted by cosine similarity.

        Texts that are null or have no words score 0. Texts with no similar examples default to 1, including
        when the model has no examples at all.
        """
        broadcast_state = spark.sparkContext.broadcast(vars(self))
        return map_texts(
            lambda: QualityModel(**broadcast_state.value).score_texts, "double", text
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        blocks = _iter_term_blocks(
            split_words(texts), len(self.projection) - _NUM_SHAPE_TERMS
        )
        return pa.array(np.concatenate([self._vote(block) for block in blocks]))

    def _vote(self, terms: np.ndarray) -> np.ndarray:
        default_scores = terms.any(axis=1).astype(float)
        if not len(self.labels):
            return default_scores
        similarities = _normalize_rows(terms @ self.projection) @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_indices, neighbour_indices = np.nonzero(similarities >= cutoff)
        weights = similarities[text_indices, neighbour_indices]
        votes, total_weights = (
            np.bincount(text_indices, values, len(terms))
            for values in (weights * self.labels[neighbour_indices], weights)
        )
        return np.divide(
            votes, total_weights, out=default_scores, where=total_weights > 0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    word_terms: int = 1024,
    dimensions: int = 48,
    neighbours: int = 9,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a seeded sample of at most ``max_examples`` documents that have a ``quality`` in ``labels``.

    Words are hashed into ``word_terms`` features. Null labels and labels with no matching document are ignored,
    and multiple labels for a document are averaged. Rows with the same id count as one example, and texts
    without words are skipped.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    packed_terms = map_texts(
        lambda: partial(_pack_term_vectors, word_terms=word_terms), "binary", "text"
    )
    sample = (
        select_id_and_text(docs)
        .join(
            broadcast(seeded_sample(doc_labels, ["doc_id"], max_examples, seed)),
            "doc_id",
        )
        .select("doc_id", "label", packed_terms.alias("terms"))
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .collect()
    )
    rows = [row for row in sorted(sample) if any(row.terms)]
    terms = np.empty((len(rows), _NUM_SHAPE_TERMS + word_terms), np.float32)
    for i, row in enumerate(rows):
        terms[i] = np.frombuffer(row.terms, np.float16)
    projection = _fit_latent_space(terms, dimensions, seed)
    examples = _normalize_rows((terms @ projection).astype(float))
    return QualityModel(
        projection.astype(float),
        examples,
        np.array([row.label for row in rows]),
        neighbours,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` between 0 and 1, and ``predicted`` label.

    Texts are scored in full and independently, so duplicate rows and null ids are preserved.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, with all their columns."""
    return docs.filter(model.score(docs.sparkSession, "text") >= min_score)


def _fit_latent_space(terms: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Compute the leading right singular vectors of the TF-IDF matrix by randomized subspace iteration."""
    if not len(terms):
        return np.zeros((terms.shape[1], 1), np.float32)
    idf = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(
        np.float32
    )
    row_norms = np.sqrt(np.einsum("ij,ij,j->i", terms, terms, idf**2))[:, None]

    def project_onto(basis: np.ndarray) -> np.ndarray:
        """Multiply ``basis.T`` by the row-normalized TF-IDF matrix without materializing that matrix."""
        return (basis / row_norms).T @ terms * idf

    basis = np.random.default_rng(seed).standard_normal(
        (len(terms), 2 * dimensions), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(terms @ (project_onto(basis) * idf).T / row_norms)[0]
    return (
        np.linalg.svd(project_onto(basis), full_matrices=False)[2][:dimensions] * idf
    ).T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    return matrix


def _pack_term_vectors(texts: pa.Array, word_terms: int) -> pa.Array:
    terms = np.concatenate(
        [
            block.astype(np.float16)
            for block in _iter_term_blocks(split_words(texts), word_terms)
        ]
    )
    return unflatten_bytes(terms.ravel(), np.arange(len(terms) + 1) * terms[0].nbytes)


def _iter_term_blocks(words: TokenizedTexts, word_terms: int) -> Iterator[np.ndarray]:
    """Yield the square roots of the relative term frequencies, one block of texts at a time."""
    num_features = _NUM_SHAPE_TERMS + word_terms
    text_indices = words.owners()
    shape_columns = _compute_shape_terms(words, text_indices)
    word_columns = (_NUM_SHAPE_TERMS + words.hashes() % word_terms).astype(np.int64)[
        words.codes
    ]
    for block_start in range(0, len(words.bounds) - 1, _BLOCK_ROWS):
        offsets = words.bounds[block_start : block_start + _BLOCK_ROWS + 1]
        word_slice = slice(offsets[0], offsets[-1])
        lengths = np.diff(offsets)
        row_starts = (text_indices[word_slice] - block_start) * num_features
        flat_indices = np.concatenate(
            [
                row_starts + shape_columns[word_slice],
                row_starts + word_columns[word_slice],
            ]
        )
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * num_features
        ).reshape(-1, num_features)
        terms = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
        terms[:, :_NUM_SHAPE_TERMS] *= _SHAPE_WEIGHT
        yield terms


def _compute_shape_terms(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    byte_to_class = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = flatten_bytes(words.vocabulary)
    # The vocabulary may contain an unused empty entry, so pad by one byte to keep its offset in bounds.
    data = np.append(data, np.uint8(0))
    length_buckets = np.searchsorted(_LENGTH_BUCKET_BOUNDS, np.diff(offsets), "right")
    shapes = np.ravel_multi_index(
        (
            byte_to_class[data[offsets[:-1]]],
            byte_to_class[data[offsets[1:] - 1]],
            length_buckets,
            0,
        ),
        _SHAPE_DIMENSIONS,
    )
    terms = shapes[words.codes]
    terms[1:] += (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return terms
