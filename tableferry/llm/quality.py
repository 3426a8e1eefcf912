"""Score text quality with k-nearest neighbours (kNN) over labelled examples in a latent semantic space.

The features are hashed words, character-class trigrams and the distances between repeated words. Each text's
TF-IDF vector is projected onto the top singular vectors of the labelled examples. The examples are broadcast and
searched by exact, brute-force matrix multiplication, so scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.texts import (
    BlockFunction,
    map_texts,
    lengths_to_parent_indices,
    split_words,
    whole_text,
)

_WORD_TERMS = 496
_SHAPE_TERMS = 512
_REPEAT_TERMS = 16
TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS

# Upweight short-distance repeats so that the far more numerous character trigrams do not dominate them.
_REPEAT_WEIGHTS = np.maximum(64 >> np.arange(_REPEAT_TERMS), 1)

# Character classes, numbered from 1. Bytes of non-ASCII characters map to class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    string.punctuation.replace(".", "").replace(",", ""),
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

# Texts per batch, which bounds the size of the in-memory similarity matrix.
_MATMUL_BATCH_ROWS = 128


class QualityModel(NamedTuple):
    """IDF weights, the latent-space projection matrix, and the examples' normalized embeddings and labels."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 64
) -> QualityModel:
    """Fit the latent space on up to ``max_examples`` documents that have a ``quality`` of 0 or 1 in ``labels``.

    Examples are sampled by a hash of their id, so the model is independent of row order. Null labels and labels
    with no matching document are ignored. Duplicate ids are resolved by taking the mean label and the
    lexicographically smallest text.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def make_block_fn() -> BlockFunction:
        return lambda texts: pa.array(
            [row.tobytes() for row in term_frequencies(texts)], pa.binary()
        )

    examples = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", map_texts(make_block_fn, pa.binary()).alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    frequencies = np.frombuffer(
        b"".join(examples["terms"].to_pylist()), np.float32
    ).reshape(-1, TERMS)
    idf = (
        1 + np.log((1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0)))
    ).astype(np.float32)
    tfidf = _normalize_rows(frequencies * idf)
    _, singular_vectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = np.ascontiguousarray(singular_vectors[:, -dimensions:])
    return QualityModel(
        idf,
        projection,
        _normalize_rows(tfidf @ projection),
        examples["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` column with the mean label of the nearest examples, weighted by cosine similarity.

    Uses the top ``neighbours`` examples plus any ties, excluding those with non-positive similarity. A text with no
    neighbours, such as a null or empty one, falls back to the overall mean label, or 0.5 if there are no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_block_fn() -> BlockFunction:
        local_model = QualityModel(*broadcast_model.value)
        return lambda texts: pa.array(
            _compute_knn_scores(embed(texts, local_model), local_model, neighbours)
        )

    return docs.withColumn("score", map_texts(make_block_fn, pa.float64()))


def embed(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Return L2-normalized embeddings in the model's latent space. An empty text maps to the zero vector."""
    return _normalize_rows(
        (term_frequencies(texts) * model.idf) @ model.projection.astype(np.float64)
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a matrix of square-root-scaled term counts with one row per text."""
    words = split_words(pc.ascii_lower(texts))
    text_indices = lengths_to_parent_indices(words.counts)

    def count_terms(rows: np.ndarray, terms: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(
            rows * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)

    counts = [
        count_terms(
            text_indices, (words.hashes() % _WORD_TERMS).astype(np.intp), _WORD_TERMS
        ),
        np.stack(
            [
                _count_shape_trigrams(data)
                for data in texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        count_terms(*_repeat_distances(words.codes, text_indices), _REPEAT_TERMS)
        * _REPEAT_WEIGHTS,
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _count_shape_trigrams(data: bytes) -> np.ndarray:
    classes = np.frombuffer(data.translate(_BYTE_TO_CHAR_CLASS), np.uint8).astype(
        np.uint16
    )
    return np.bincount(
        classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:], minlength=_SHAPE_TERMS
    )


def _repeat_distances(
    codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and log2 distance to the previous occurrence for each word repeated within a text."""
    sorted_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    words = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    rows = text_indices[positions]
    is_repeat = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    return rows[1:][is_repeat], np.minimum(
        np.log2(np.diff(positions)[is_repeat]).astype(np.intp), _REPEAT_TERMS - 1
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-20)


def _compute_knn_scores(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), model.labels.mean())
    examples = model.vectors.T.astype(np.float64)
    kth = -min(neighbours, len(model.labels))
    for start in range(0, len(vectors), _MATMUL_BATCH_ROWS):
        similarities = vectors[start : start + _MATMUL_BATCH_ROWS] @ examples
        # Floating-point error varies with a row's position in the block, so use a tolerance to preserve ties.
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-12, 1e-12
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(model.labels)
        )
        weights = similarities[rows, neighbour_indices]
        weight_sums = np.bincount(rows, weights, len(similarities))
        weighted_labels = np.bincount(
            rows, weights * model.labels[neighbour_indices], len(similarities)
        )
        np.divide(
            weighted_labels,
            weight_sums,
            out=scores[start : start + _MATMUL_BATCH_ROWS],
            where=weight_sums > 0,
        )
    return scores
