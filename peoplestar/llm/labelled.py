"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label, part`` of at most ``rows`` documents for each label 0 and 1.

    Documents are taken in the order of a hash of their id, so the sample is the
    same on each run and free of the table's order. ``part`` in 0..3 splits it for
    calibration. Only the ids, whose number is bounded, are broadcast.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("_order"))
    chosen = None
    for value in (0, 1):
        own = known.where(F.col("label") == value).orderBy("_order", "doc_id").limit(rows)
        chosen = own if chosen is None else chosen.unionAll(own)
    chosen = chosen.select("doc_id", "label", F.pmod("_order", F.lit(4)).cast("int").alias("part"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Newton's method for a weighted logistic regression; the last coefficient is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w
