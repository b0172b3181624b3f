import math
import random

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.arrays import Texts
from feedlens.llm.linear import SparseRows, sigmoid
from feedlens.llm.quality import Ftrl, HashedNgrams, train_quality_model
from feedlens.llm.toxicity import minimise_pu_risk, train_toxicity_model
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

# Fictional insults used as test data.
TOXIC_WORDS = ["grobwit", "grobface", "snarlpig", "dunkhead"]


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text with junk separators or repeated words."""
    words = generate_text(seed, 60).split()
    return ["### ".join(words), " | ".join(words), " ".join(words[:3] * 30)][seed % 3]


def abuse(seed: int, words: int = 60) -> str:
    return " ".join(
        [generate_text(seed, words), *random.Random(seed).sample(TOXIC_WORDS, 2)]
    )


def make_labels_df(spark, rows):
    return documents(spark, rows, "doc_id long, label int")


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, list(enumerate(texts))).select(model.score("text"))
    return [score for (score,) in scored_df.collect()]


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=0.2)
    features = rng.random((30, 4))
    labels = rng.integers(0, 2, 30)
    z, n = [0.0] * 4, [0.0] * 4
    for x, label in zip(features, labels):
        w = [
            (
                0
                if abs(zi) <= 0.1
                else -(zi - math.copysign(0.1, zi)) / ((1 + ni**0.5) / 0.5 + 0.2)
            )
            for zi, ni in zip(z, n)
        ]
        for i, g in enumerate((1 / (1 + math.exp(-(x @ w))) - label) * x):
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += g * g
    state = np.zeros((2, 4))
    optimizer.learn(
        *state, SparseRows(30, *np.nonzero(features), features.ravel()), labels
    )
    assert state == pytest.approx(np.array([z, n]))


def test_ngrams_do_not_cross_document_boundaries():
    texts = [b"a b", b"", b"c", b"d e f"]
    batched = HashedNgrams(order=3).of(Texts.of(pa.array(texts)))
    per_document = [
        HashedNgrams(order=3).of(Texts.of(pa.array([text]))) for text in texts
    ]
    assert batched.columns.tolist() == [
        feature_index for rows in per_document for feature_index in rows.columns
    ]
    assert np.diff(batched.offsets()).tolist() == [2 + 3, 2, 2 + 1, 2 + 6]


def test_quality_model_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = [
        (i, generate_corrupted_text(i) if i % 4 == 0 else generate_text(i, 20 + i))
        for i in range(240)
    ] + make_edge_case_rows()
    edge_case_labels = [(900, 1), (901, None), (None, 0), (905, 1), (905, 1), (5000, 0)]
    labels = make_labels_df(
        spark, [(i, int(i % 4 != 0)) for i in range(240)] + edge_case_labels
    )
    model = train_quality_model(documents(spark, rows), labels)
    assert (
        min(
            scores(
                spark, model, [generate_text(seed, 80) for seed in range(1000, 1030)]
            )
        )
        >= 0.7
    )
    assert (
        max(
            scores(
                spark,
                model,
                [generate_corrupted_text(seed) for seed in range(1000, 1030)],
            )
        )
        < 0.7
    )
    null_score, empty_score, *other_scores = scores(
        spark, model, [text for _, text in make_edge_case_rows()]
    )
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in [empty_score, *other_scores]
    )
    assert np.count_nonzero(model.weights) < len(model.weights) / 10
    retrained = train_quality_model(documents(spark, rows[::-1]).repartition(3), labels)
    assert np.array_equal(model.weights, retrained.weights)


def test_quality_model_trains_across_shards_of_capped_sample(spark):
    rows = [(i, "buy ### now" if i % 2 else generate_text(i, 4)) for i in range(12_000)]
    labels = make_labels_df(spark, [(i, 1 - i % 2) for i in range(12_000)])
    model = train_quality_model(
        documents(spark, rows), labels, rounds=2, max_examples=9_000
    )
    clean_score, spam_score = scores(spark, model, [generate_text(1, 9), "buy ### now"])
    assert clean_score > 0.9 and spam_score < 0.1


def test_toxicity_model_trains_without_negative_labels(spark):
    rows = [
        (i, abuse(i) if i % 5 == 0 else generate_text(i, 60)) for i in range(600)
    ] + make_edge_case_rows()
    positive_labels = make_labels_df(
        spark, [(i, 1) for i in range(0, 600, 15)] + [(None, 1), (900, None)]
    )
    model = train_toxicity_model(documents(spark, rows), positive_labels, prior=0.2)
    toxic_texts = [
        *map(abuse, range(1000, 1020)),
        abuse(1, 100_000),
        "You GROBBLER, snarlpig!",
    ]
    assert min(scores(spark, model, toxic_texts)) >= 0.7
    clean_texts = [text for _, text in make_edge_case_rows()] + [
        generate_text(seed, 200) for seed in range(1000, 1020)
    ]
    assert 0 <= max(scores(spark, model, clean_texts)) < 0.1
    retrained = train_toxicity_model(
        documents(spark, rows[::-1]).repartition(3), positive_labels, prior=0.2
    )
    assert np.array_equal(model.weights, retrained.weights)


def test_pu_negative_class_risk_stays_non_negative():
    # Each positive example has a unique feature, which encourages the model to overfit.
    indices = np.arange(20)
    positive = SparseRows(20, indices, indices, np.ones(20))
    unlabelled = SparseRows(1, indices[:0], indices[:0], np.ones(0))
    weighted_samples = (positive, np.ones(20)), (unlabelled, np.full(1, 10_000))
    weights, intercept = minimise_pu_risk(
        *weighted_samples, prior=0.3, start=np.full(20, 0.1)
    )
    assert sigmoid(intercept) - 0.3 * sigmoid(weights + intercept).mean() > -0.02


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["empty", "unlabelled"]
)
def test_models_return_default_scores_without_training_examples(spark, rows):
    docs = documents(spark, rows)
    labels = make_labels_df(spark, [])
    quality_model = train_quality_model(docs, labels, rounds=1)
    toxicity_model = train_toxicity_model(docs, labels)
    assert scores(spark, quality_model, ["anything"]) == [0.5]
    assert scores(spark, toxicity_model, ["anything"]) == [0]
    assert scores(spark, quality_model, []) == scores(spark, toxicity_model, []) == []


def test_rejects_out_of_range_prior(spark):
    with pytest.raises(ValueError, match="prior"):
        train_toxicity_model(documents(spark, []), make_labels_df(spark, []), prior=10)
