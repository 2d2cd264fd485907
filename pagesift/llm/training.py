"""Shared classifier utilities: fold assignment, bounded sampling and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

_NEWTON_STEPS = 40


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` cast to string. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for up to ``max_examples`` of ``labels`` (``doc_id, label``).

    Sampling is hash-based and deterministic. Labels other than 0 and 1 are ignored. Conflicting
    labels are resolved by majority vote (ties are dropped), and multiple texts for an id by taking
    the minimum. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("share"))
        .filter("share != 0.5")
    )
    sampled = votes.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    sampled = sampled.selectExpr("doc_id", "int(share > 0.5) AS label")
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration whose probability is non-decreasing in every feature."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
    ) -> Calibration:
        """Fit by Newton's method with an L2 penalty, dropping features with negative weights."""
        design = np.column_stack([features, np.ones(len(features))])
        ridge = l2_penalty * np.eye(design.shape[1])
        while True:
            coefs = np.zeros(design.shape[1])
            for _ in range(_NEWTON_STEPS):
                probs = sigmoid(design @ coefs)
                hessian = (design.T * (probs * (1 - probs))) @ design + ridge
                coefs -= np.linalg.solve(
                    hessian, design.T @ (probs - labels) + ridge @ coefs
                )
            if coefs[:-1].min() >= 0:
                return cls(coefs[:-1], coefs[-1])
            design[:, coefs[:-1].argmin()] = 0

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights).sum(axis=1) + self.intercept)
