"""Labelled documents to learn from, and a small logistic model fitted on their features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 16_384


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """True for the rows kept for testing: CRC-32 of the id, written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """(_id, label) of the labelled ids outside the held-out fold; an id labelled both ways, or without a label, is left out."""
    return (labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
            .where("label = other").select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label")))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is the labelled ids with the smallest hashes. The sampled labels are at most
    ``max_rows`` narrow rows, so they are sent to every task that reads the documents.
    """
    ids = training_labels(labels, label, folds, fold).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).select("text", "label"))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def logistic_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Slope (first row) and curvature (the others) of the logistic loss at weights ``w``, summed over the rows of ``x``."""
    total = np.zeros((len(w) + 1, len(w)))
    for start in range(0, len(x), ROWS_AT_ONCE):
        part = x[start:start + ROWS_AT_ONCE].astype("float64")
        p = sigmoid(part @ w)
        total[0] += part.T @ (p - y[start:start + ROWS_AT_ONCE])
        total[1:] += (part * (p * (1 - p))[:, None]).T @ part
    return total


def most_probable(sums: Callable[[np.ndarray], np.ndarray], prior: np.ndarray, strength: float, steps: int = 50) -> np.ndarray:
    """Weights of the most probable logistic model under a Gaussian prior around ``prior`` (Newton steps).

    ``sums`` gives :func:`logistic_sums` of all rows at some weights, wherever the rows are.
    """
    w = prior.astype("float64").copy()
    for _ in range(steps):
        total = sums(w)
        step = np.linalg.solve(strength * np.eye(len(w)) + total[1:], strength * (w - prior) + total[0])
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float) -> np.ndarray:
    """:func:`most_probable` weights for rows held in memory."""
    return most_probable(lambda w: logistic_sums(x, y, w), prior, strength)
