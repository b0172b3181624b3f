"""Helpers shared by the two text classifiers: sparse matrices, the sigmoid and bounded sampling."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.arrays import is_run_start


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, height: int, rows: np.ndarray, columns: np.ndarray
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        packed_keys = np.sort(rows << 32 | columns)
        run_starts = np.flatnonzero(is_run_start(packed_keys))
        counts = np.diff(run_starts, append=len(packed_keys))
        return cls(
            height,
            packed_keys[run_starts] >> 32,
            packed_keys[run_starts] & 0xFFFFFFFF,
            counts,
        )

    def offsets(self) -> np.ndarray:
        """Return CSR row offsets: the start of each row, followed by the end of the last row."""
        return np.searchsorted(self.rows, np.arange(self.height + 1))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per labelled ``doc_id`` in ``docs``, resolving conflicts to 1."""
    return (
        labels.select("doc_id", F.col("label").cast("int"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )


def sample_ids(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` rows by ``doc_id`` hash, so partitioning does not affect the result."""
    return df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(limit)
