"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
each order. The reliability of longer contexts depends on their frequency, so mixture weights are
bucketed by the length of the longest observed context and the log2 of its count. To fit them, a
fraction of the training documents is held out ("deleted") from the counts, and
expectation-maximisation (EM) finds the weights that maximise the held-out likelihood.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive, require_fraction
from feedlens.llm.arrays import lengths_to_offsets
from feedlens.llm.execution import checkpoint_and_clean_shuffles, to_utf8_bytes
from feedlens.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    CountedChunk,
    NgramCounts,
    CorpusTotals,
)
from feedlens.llm.packing import encode_varints, decode_varints

_BUCKETS_PER_ORDER = 48
_LOCAL_STEPS, _MAX_STEPS = 20, 100
# Convergence threshold on the improvement in log-likelihood per token.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ScoringResult:
    """Per-document ``scores`` and per-bucket mixture ``weights`` (uniform component first)."""

    scores: DataFrame
    weights: np.ndarray


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    chunk_tokens: int = 800_000,
    waves: int = 2,
) -> ScoringResult:
    """Train a model on the rows of ``docs`` where ``is_training`` is true, and score all rows.

    The scores contain ``doc_id``, ``n_tokens`` (words plus an end-of-document token), ``n_known``
    (tokens seen in training), ``train_tokens``, ``score`` (the model's log10 probability) and
    ``base_score`` (the same for an add-half unigram baseline). Scoring uses counts from all
    training text, so training documents get inflated scores. ``chunk_tokens`` controls memory per
    task, and more counting passes (``waves``) reduce peak disk usage.

    Null or empty text is a single end-of-document token, a null ``is_training`` is treated as
    false, and duplicate rows are counted each time. Identical texts are held out together to avoid
    leakage. Without training text, every token is out of vocabulary and every score is 0.
    """
    require_positive(order=order, chunk_tokens=chunk_tokens, waves=waves)
    require_fraction(deleted_share=deleted_share)
    is_held_out = F.crc32(to_utf8_bytes("text")) < deleted_share * 2**32
    split = F.when(
        is_training, F.when(is_held_out, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    counts = NgramCounts(docs, split, order, chunk_tokens, waves)
    weights = _fit_mixture_weights(counts, chunk_tokens)
    train_totals = counts.training
    vocab_size = counts.vocabulary

    def score_chunk(chunk: CountedChunk) -> pa.Table:
        buckets, probs = _compute_component_probabilities(
            chunk.lengths, chunk.counts, train_totals, vocab_size
        )
        baseline_probs = (chunk.counts[0] + 0.5) / (
            train_totals.tokens + 0.5 * (vocab_size + 1)
        )
        mixture_probs = sum(
            bucket_weights[buckets] * p for bucket_weights, p in zip(weights.T, probs)
        )
        doc_starts = lengths_to_offsets(chunk.lengths)[:-1]
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_tokens": chunk.lengths,
                "n_known": np.add.reduceat(
                    chunk.counts[0] > 0, doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_starts), train_totals.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), doc_starts),
                "score": np.add.reduceat(np.log10(mixture_probs), doc_starts),
            }
        )

    schema = (
        "doc_id long, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double"
    )
    return ScoringResult(counts.map_all(score_chunk, schema), weights)


def get_context_bucket(
    context_length: int | np.ndarray, context_count: int | np.ndarray
) -> np.ndarray:
    """Return the bucket for the longest observed context, given its length in words and count."""
    return context_length * _BUCKETS_PER_ORDER + np.frexp(context_count)[1]


def _compute_component_probabilities(
    lengths: np.ndarray, counts: np.ndarray, totals: CorpusTotals, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability per component (0 for an unseen context)."""
    context_counts = np.empty_like(counts)
    context_counts[0] = totals.tokens
    # Every token except end-of-document has one successor, so n-gram counts serve as context counts.
    context_counts[1:] = np.roll(counts[:-1], 1, axis=1)
    context_counts[1:, lengths_to_offsets(lengths)[:-1]] = totals.documents
    max_lengths = np.count_nonzero(context_counts[1:], axis=0)
    buckets = get_context_bucket(
        max_lengths, np.take_along_axis(context_counts, max_lengths[None], axis=0)[0]
    )
    probs = np.empty((len(counts) + 1, counts.shape[1]))
    probs[0] = 1 / (vocab_size + 1)
    np.divide(counts, np.maximum(context_counts, 1, out=context_counts), out=probs[1:])
    return buckets, probs


def _expectation_step(
    weights: np.ndarray, buckets: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the expected token counts per bucket and component, and the log-likelihood."""
    weighted_probs = weights.T[:, buckets] * probs
    mixture_probs = weighted_probs.sum(axis=0)
    expected_counts = [
        np.bincount(buckets, p / mixture_probs, len(weights)) for p in weighted_probs
    ]
    return np.column_stack(expected_counts), np.log(mixture_probs).sum()


def _maximisation_step(expected_counts: np.ndarray) -> np.ndarray:
    """Return mixture weights proportional to each component's expected count.

    Each bucket is smoothed with one pseudocount distributed by the previous bucket's weights, which
    also fills empty buckets. Bucket 0 represents no counts and can only use the uniform component.
    """
    weights = np.zeros_like(expected_counts)
    for bucket, bucket_counts in enumerate(expected_counts):
        context_length, exponent = divmod(bucket, _BUCKETS_PER_ORDER)
        is_active = np.arange(len(bucket_counts)) <= (
            context_length + 1 if bucket else 0
        )
        prior = weights[bucket - 1] if exponent > 1 else is_active / is_active.sum()
        smoothed = bucket_counts + prior + 1e-3 * is_active
        weights[bucket] = smoothed / smoothed.sum()
    return weights


def _fit_mixture_weights(counts: NgramCounts, chunk_tokens: int) -> np.ndarray:
    """Fit the weights with EM over all held-out tokens, running one Spark job per iteration."""
    order = counts.order
    retained_totals = counts.retained
    vocab_size = counts.vocabulary
    weights = _maximisation_step(np.zeros((order * _BUCKETS_PER_ORDER, order + 1)))
    held_out_tokens = counts.training.tokens - retained_totals.tokens
    if not held_out_tokens:
        return weights
    held_out = counts.map_deleted(
        lambda chunk: pa.table(
            {
                "lengths": encode_varints(chunk.lengths),
                "counts": encode_varints(chunk.counts),
            }
        ),
        "lengths binary, counts binary",
    )
    held_out = checkpoint_and_clean_shuffles(held_out).coalesce(
        math.ceil(2 * held_out_tokens / chunk_tokens)
    )

    def run_em_step(
        initial_weights: np.ndarray, local_steps: int
    ) -> tuple[np.ndarray, float]:
        def compute_chunk_stats(
            lengths: np.ndarray, flat_counts: np.ndarray
        ) -> np.ndarray:
            inputs = _compute_component_probabilities(
                lengths, flat_counts.reshape(order, -1), retained_totals, vocab_size
            )
            expected_counts, log_likelihood = _expectation_step(
                initial_weights, *inputs
            )
            for _ in range(local_steps):
                expected_counts, _ = _expectation_step(
                    _maximisation_step(expected_counts), *inputs
                )
            return np.append(expected_counts, log_likelihood)

        stats = _sum_over_rows(held_out, compute_chunk_stats, initial_weights.size + 1)
        return (
            _maximisation_step(stats[:-1].reshape(initial_weights.shape)),
            stats[-1] / held_out_tokens,
        )

    # Warm-start with local EM iterations on each chunk, which avoids most of the Spark jobs.
    weights, prev_log_likelihood = run_em_step(weights, _LOCAL_STEPS)
    for _ in range(_MAX_STEPS):
        weights, log_likelihood = run_em_step(weights, 0)
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
    return weights


def _sum_over_rows(
    df: DataFrame, row_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply ``row_fn`` to each row's varint-decoded columns and sum the length-``size`` results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for row_index in range(len(batch)):
                columns = batch.slice(row_index, 1).columns
                total += row_fn(
                    *(decode_varints(column)[0].view(np.int64) for column in columns)
                )
        yield pa.record_batch({"place": np.arange(size), "part": total})

    partial_sums = df.mapInArrow(sum_partition, "place long, part double")
    return np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("place").sum("part").collect())
        ]
    )
