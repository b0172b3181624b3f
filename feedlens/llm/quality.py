"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Shards of the examples are trained in parallel
on the executors, and their states are averaged after every round (iterative parameter mixing).
The model has one weight per hash slot, so its size does not depend on the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.llm.arrays import Texts, from_lists, to_lists
from feedlens.llm.execution import (
    map_texts,
    checkpoint_and_clean_shuffles,
    use_small_batches,
    to_utf8_bytes,
)
from feedlens.llm.linear import SparseRows, resolve_labels, sample_ids, sigmoid
from feedlens.llm.words import LETTERS_AND_SYMBOLS, Words, extend_ngram_hashes

_EXAMPLES_PER_SHARD = 4_000
_INTERCEPT_SLOT, _REPEATS_SLOT = 0, 1


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word n-grams up to ``order`` into ``slots`` features. A run of symbols is one word."""

    order: int = 2
    slots: int = 1 << 18

    def of(self, texts: Texts) -> SparseRows:
        """Vectorize each text as the square root of its relative n-gram frequency per slot.

        Two slots are reserved: a constant 1 for the intercept, and an n-gram repetition score,
        which detects repetitive text regardless of its vocabulary.
        """
        words = Words.of(texts, LETTERS_AND_SYMBOLS)
        text_indices = words.owners()
        hashes = words.hashes()
        rows = [np.repeat(np.arange(len(texts)), 2)]
        slots = [np.tile([_INTERCEPT_SLOT, _REPEATS_SLOT], len(texts))]
        ngrams = hashes
        for offset in range(self.order):
            in_same_text = text_indices[: len(ngrams)] == text_indices[offset:]
            rows.append(text_indices[offset:][in_same_text])
            slots.append(2 + (ngrams[in_same_text] % (self.slots - 2)).astype(np.int64))
            ngrams = extend_ngram_hashes(ngrams[:-1], hashes[offset + 1 :])
        counts = SparseRows.counting(
            len(texts), np.concatenate(rows), np.concatenate(slots)
        )
        totals = np.bincount(counts.rows, counts.values)
        values = np.sqrt(counts.values / totals[counts.rows])
        values[counts.columns == _INTERCEPT_SLOT] = 1
        values[counts.columns == _REPEATS_SLOT] = (
            1 - np.bincount(counts.rows) / totals
        ) ** 2
        return counts._replace(values=values)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-weight learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties.

    The state is two sums per weight: ``z`` of adjusted gradients and ``n`` of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the regularized objective over all past gradients."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, z: np.ndarray, n: np.ndarray, features: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the state in place, one example at a time."""
        offsets = features.offsets()
        for start, end, label in zip(offsets, offsets[1:], labels):
            slots = features.columns[start:end]
            values = features.values[start:end]
            old_z, old_n = z[slots], n[slots]
            weights = self.weights(old_z, old_n)
            gradient = (sigmoid(weights @ values) - label) * values
            n[slots] = new_n = old_n + gradient**2
            z[slots] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hash slot. The L1 penalty keeps weights sparse."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1. Null or empty text uses only the intercept."""
        return map_texts(
            lambda texts: pa.array(sigmoid(self.features.of(texts).dot(self.weights))),
            "double",
            text,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectorizer: HashedNgrams = HashedNgrams(),
    optimizer: Ftrl = Ftrl(),
    rounds: int = 4,
    max_examples: int = 48_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the texts of ``docs`` that have a ``label`` of 0 or 1 in ``labels``.

    Labelled documents are hash-sampled down to at most ``max_examples``. Null labels and ids are
    ignored, and each duplicate of a document counts as a separate example. With no examples,
    every text scores 0.5. The model does not depend on input order or partitioning.
    """
    require_positive(rounds=rounds, max_examples=max_examples)
    use_small_batches(docs.sparkSession)
    sampled = checkpoint_and_clean_shuffles(
        sample_ids(resolve_labels(docs, labels), max_examples, seed)
    )
    num_shards = max(1, math.ceil(sampled.count() / _EXAMPLES_PER_SHARD))
    examples = checkpoint_and_clean_shuffles(
        docs.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .select(F.xxhash64("doc_id", F.lit(seed)).alias("turn"), "text", "label")
        .repartitionById(num_shards, F.pmod("turn", F.lit(num_shards)).cast("int"))
        .sortWithinPartitions("turn", "text")
    )
    state = np.zeros((2, vectorizer.slots))
    for _ in range(rounds):
        state = (
            state
            + _sum_shard_updates(examples, state, vectorizer, optimizer) / num_shards
        )
    return QualityModel(vectorizer, optimizer.weights(*state))


def _sum_shard_updates(
    examples: DataFrame, state: np.ndarray, vectorizer: HashedNgrams, optimizer: Ftrl
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and sum the state deltas."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state.copy()
        for batch in batches:
            labels = batch["label"].to_numpy()
            for sub_batch in Texts.of(batch["text"]).slabs():
                optimizer.learn(
                    *local_state, vectorizer.of(sub_batch), labels[: len(sub_batch)]
                )
                labels = labels[len(sub_batch) :]
        delta = (local_state - state).astype(np.float32).ravel()
        yield pa.record_batch({"change": to_lists(delta, np.array([0, len(delta)]))})

    deltas = examples.mapInArrow(train_shard, "change array<float>").toArrow()["change"]
    values, _ = from_lists(deltas.combine_chunks())
    return values.reshape(-1, *state.shape).sum(axis=0, dtype=np.float64)
