import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.llm.arrays import lengths_to_offsets, to_lists
from feedlens.llm.interpolation import get_context_bucket, score_documents
from feedlens.llm.packing import encode_delta_varints, decode_delta_varints
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return list(zip(*(tokens[offset:] for offset in range(order))))


class ReferenceNgramModel:
    """Interpolated n-gram model backed by in-memory counts."""

    def __init__(self, texts, order: int) -> None:
        all_ngrams = [
            ngram[n:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for n in range(order)
        ]
        self.counts = Counter(all_ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in all_ngrams)
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def estimates(self, ngram: tuple, vocab_size: int) -> tuple[int, list[float]]:
        suffixes = [ngram[-n:] for n in range(1, len(ngram) + 1)]
        longest_context = [
            suffix[:-1] for suffix in suffixes if self.contexts[suffix[:-1]]
        ][-1]
        frequencies = [
            self.counts[suffix] / (self.contexts[suffix[:-1]] or 1)
            for suffix in suffixes
        ]
        return get_context_bucket(
            len(longest_context), self.contexts[longest_context]
        ), [1 / (vocab_size + 1), *frequencies]

    def probability(self, ngram: tuple, weights: np.ndarray) -> float:
        bucket, estimates = self.estimates(ngram, len(self.words))
        return weights[bucket] @ estimates


def generate_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(80):
        words.append(
            (words[-1] * 3 + words[-2]) % 23
            if rng.random() < 0.7
            else rng.randrange(60)
        )
    return " ".join(f"W{word}" for word in words)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, order):
    rows = [(i, generate_markov_text(i)) for i in range(60)] + make_edge_case_rows()[
        : None if order == 1 else -1
    ]
    result = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 != 3, order, 0.2, 20_000
    )
    model = ReferenceNgramModel(
        [text for i, text in rows if i is not None and i % 4 != 3], order
    )
    total_tokens = model.contexts[()]

    def compute_expected_row(doc_id, text) -> tuple:
        counts = [model.counts[ngram] for ngram in extract_ngrams(text, 1)]
        base_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (len(model.words) + 1)))
            for c in counts
        )
        score = sum(
            math.log10(model.probability(ngram, result.weights))
            for ngram in extract_ngrams(text, order)
        )
        return (
            doc_id,
            len(counts),
            sum(c > 0 for c in counts),
            total_tokens,
            base_score,
            score,
        )

    assert_same_rows(
        result.scores.collect(), [compute_expected_row(*row) for row in rows]
    )
    for context in [
        ("start", "start"),
        (b"w0", b"w1"),
        (b"new", b"w1"),
        (b"w1", b"new"),
    ]:
        continuations = [
            (*context, word)[-order:] for word in [*model.words, "unknown"]
        ]
        assert sum(
            model.probability(ngram, result.weights) for ngram in continuations
        ) == pytest.approx(1)


def test_weights_maximise_held_out_likelihood(spark):
    texts = [generate_markov_text(seed) for seed in range(500)]
    weights = score_documents(
        documents(spark, list(enumerate(texts))), F.lit(True), 3, 0.3
    ).weights
    held_out = [text for text in texts if zlib.crc32(text.encode()) < 0.3 * 2**32]
    model = ReferenceNgramModel(set(texts) - set(held_out), 3)
    token_estimates = [
        model.estimates(ngram, 61)
        for text in held_out
        for ngram in extract_ngrams(text, 3)
    ]
    buckets, estimates = map(np.array, zip(*token_estimates))

    em_weights = np.full_like(weights, 0.25)
    for _ in range(300):
        joint_probs = em_weights[buckets] * estimates
        em_weights = np.full_like(em_weights, 1e-12)
        np.add.at(
            em_weights, buckets, joint_probs / joint_probs.sum(axis=1, keepdims=True)
        )
        em_weights /= em_weights.sum(axis=1, keepdims=True)
    actual, optimum = (
        np.log((w[buckets] * estimates).sum(axis=1)).mean()
        for w in (weights, em_weights)
    )
    assert actual == pytest.approx(optimum, abs=0.005)
    assert (
        weights[get_context_bucket(2, 50), 3]
        > 0.5
        > weights[get_context_bucket(2, 1), 3]
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores = score_documents(documents(spark, [(1, "a b")]), F.lit(False)).scores
    assert scores.collect() == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), F.lit(True)).scores.collect() == []


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_delta_varints_round_trip(runs):
    values = np.array([value for run in runs for value in run], np.uint64)
    encoded = encode_delta_varints(
        values, lengths_to_offsets([len(run) for run in runs])
    )
    assert to_lists(*decode_delta_varints(encoded)).to_pylist() == runs
