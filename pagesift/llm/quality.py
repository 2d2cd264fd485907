"""Document quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

The LSA space (Deerwester et al., 1990) and training embeddings come from a bounded labelled sample.
Scoring is a single pass with no shuffle: each batch of documents is multiplied by the broadcast
training embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagesift.llm.texts import (
    hash_words,
    map_texts,
    remix_hashes,
    broadcast_model,
    split_words,
)
from pagesift.llm.training import sample_labelled_docs

# Feature hashing avoids out-of-vocabulary terms. Words and word shapes each get this many columns.
_NUM_FEATURES = 1024
# Map words to shapes: "Hello," becomes "Aa," and "X-15" becomes "A-0".
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)
_POWER_ITERATIONS = 6
# Treat cosine similarities this close as ties, so that summation order does not matter.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model of labelled unit embeddings and the LSA projection for term weights."""

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4096,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> QualityModel:
        """Train on the full texts of up to ``max_examples`` rows of ``labels`` (``doc_id, label``).

        Each example takes 8 KiB during fitting and ``dimensions`` values in the fitted model.
        """
        featurized = sample_labelled_docs(docs, labels, max_examples).select(
            "doc_id",
            "label",
            map_texts(_serialize_term_weights, "binary").alias("terms"),
        )
        sample = featurized.toArrow().sort_by("doc_id")
        weights = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32)
        weights = weights.reshape(-1, 2 * _NUM_FEATURES)
        idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
        basis = _top_singular_basis(
            _normalize_rows(weights * idf.astype(np.float32)), dimensions
        )
        projection = idf[:, None] * basis
        return cls(
            projection,
            _normalize_rows(weights @ projection),
            sample["label"].to_numpy(),
            neighbours,
        )

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Score each text by the similarity-weighted fraction of its neighbours with label 1.

        Examples tied with the k-th neighbour are included. Null or blank texts score 0. Other texts
        score 0.5 if no example is similar or the model has no examples. Rows are scored
        independently, so duplicates are preserved. An existing ``column`` is replaced.
        """
        model = broadcast_model(docs.sparkSession, self)
        return docs.withColumn(
            column, map_texts(lambda texts: model.value._vote(texts), "double")
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalized LSA embedding, or a zero vector if it has no words."""
        return _normalize_rows(_compute_term_weights(texts) @ self.projection)

    def _vote(self, texts: pa.Array) -> pa.Array:
        scores = np.where(
            pc.match_substring_regex(texts, r"[^\x09-\x0D\x20]"), 0.5, 0.0
        )
        if len(self.voters):
            similarities = self.embed(texts) @ self.voters.T
            kth = max(len(self.voters) - self.neighbours, 0)
            cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
            rows, neighbours = np.nonzero(
                similarities >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
            )
            total_weight = np.bincount(rows, similarities[rows, neighbours], len(texts))
            positive_weight = np.bincount(
                rows,
                similarities[rows, neighbours] * self.labels[neighbours],
                len(texts),
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return pa.array(scores.round(9))


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's word, word shape and shape bigram counts.

    A word that repeats the previous word gets a separate shape hash to detect keyword stuffing.
    """
    rows, word_ids, vocabulary = split_words(texts)
    shapes = vocabulary
    for pattern, symbol in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_words(shapes.dictionary)[shapes.indices.to_numpy()][word_ids]
    same_doc = rows[1:] == rows[:-1]
    shape_hashes[1:] += same_doc & (word_ids[1:] == word_ids[:-1])

    def count_terms(term_rows: np.ndarray, term_hashes: np.ndarray) -> np.ndarray:
        indices = term_rows * _NUM_FEATURES + (
            term_hashes & (_NUM_FEATURES - 1)
        ).astype(np.int64)
        return np.bincount(indices, minlength=len(texts) * _NUM_FEATURES).reshape(
            -1, _NUM_FEATURES
        )

    word_counts = count_terms(rows, hash_words(pc.utf8_lower(vocabulary))[word_ids])
    bigram_counts = count_terms(
        rows[1:][same_doc],
        (remix_hashes(shape_hashes[:-1]) + shape_hashes[1:])[same_doc],
    )
    return np.sqrt(
        np.hstack([word_counts, count_terms(rows, shape_hashes) + bigram_counts]),
        dtype=np.float32,
    )


def _serialize_term_weights(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in _compute_term_weights(texts)], pa.binary()
    )


def _top_singular_basis(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute an orthonormal basis for the top right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], dimensions), np.float32
    )
    basis = basis[:, : len(matrix)]
    for _ in range(_POWER_ITERATIONS):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
