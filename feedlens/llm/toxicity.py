"""A toxicity classifier trained only on positive (confirmed toxic) and unlabelled texts.

Unlabelled text is toxic with some prior probability, so the loss on clean text can be estimated as
the loss on unlabelled text minus the prior-weighted loss on toxic text. Overfitting drives this
estimate below zero; non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017) takes a
gradient ascent step on it whenever that happens.

The model has one weight per feature, or "cue": a word or stem that is much more frequent in the
positive texts than in the corpus. A text's margin is a smooth maximum (p-norm) of its feature
weights. One clear insult is therefore enough, padding cannot dilute it, and weak features in a long
harmless text do not add up to a toxic prediction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.llm.arrays import Texts, from_lists, offsets_to_run_ids, to_lists
from feedlens.llm.execution import (
    map_texts,
    checkpoint_and_clean_shuffles,
    use_small_batches,
    to_utf8_bytes,
)
from feedlens.llm.linear import SparseRows, resolve_labels, sample_ids, sigmoid
from feedlens.llm.words import LETTERS_ONLY, Words, extend_ngram_hashes, hash_spans

_STEM_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: document frequency in the deduplicated positive texts,
# log-likelihood ratio against chance, and the factor by which it raises the odds of toxicity.
_MIN_CONFIRMED = 3
_MIN_EVIDENCE = 6.0
_MIN_ODDS_RATIO = 3.0
# Prior log odds against a word being predictive, which its log-likelihood ratio must overcome.
_UNCERTAINTY_PENALTY = 11.0
# L2 penalty on a feature's margin moving from its initial value, in units of the loss on one text.
_REGULARIZATION_STRENGTH = 0.1
_STEPS, _LEARNING_RATE = 400, 0.05
# Order of the p-norm used as a smooth maximum.
_POOLING_EXPONENT = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes (``cues``), their weights and an intercept."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Score text from 0 (clean) to 1 (toxic). A null or empty text gets the lowest score."""

        def score_batch(texts: Texts) -> pa.Array:
            margins = _p_norm_pool(
                _build_feature_matrix(texts, self.cues), self.weights
            )
            return pa.array(sigmoid(margins + self.intercept))

        return map_texts(score_batch, "double", text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_examples: int = 50_000,
    max_features: int = 1_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model using documents with ``label`` 1 as positives and all of ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents. By default it is estimated from the labelled
    documents, which is the only use of label 0. The ``max_features`` most frequent words and stems
    in the positive texts are counted over the full corpus. The weights are fitted on hash-based
    samples of at most ``max_examples`` positive and ``max_examples`` unlabelled documents.

    Null labels and ids are ignored, and duplicate documents count as separate examples. If no
    features are selected, every text scores 0. The model is independent of input order and
    partitioning.
    """
    require_positive(max_examples=max_examples, max_cues=max_features)
    if prior is not None and not 0 < prior < 1:
        raise ValueError(f"prior must lie strictly between 0 and 1, not {prior}")
    use_small_batches(docs.sparkSession)
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    labelled_df = checkpoint_and_clean_shuffles(resolve_labels(docs, labels))
    if prior is None:
        prior = labelled_df.agg(
            F.expr("(count_if(label = 1) + 0.5D) / (count(*) + 2)")
        ).first()[0]

    def sample_texts(ids: DataFrame) -> DataFrame:
        sampled_ids = sample_ids(ids.select("doc_id").dropna(), max_examples, seed)
        return texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")

    positive_df = checkpoint_and_clean_shuffles(
        sample_texts(labelled_df.where("label = 1")).hint("rebalance")
    )
    features, log_odds_ratios = _select_features(
        positive_df, texts, prior, max_features
    )
    if not len(features):
        return ToxicityModel(features, log_odds_ratios, -np.inf)
    positive, unlabelled = (
        _count_feature_sets(df, features) for df in (positive_df, sample_texts(docs))
    )
    return ToxicityModel(
        features, *minimise_pu_risk(positive, unlabelled, prior, log_odds_ratios)
    )


def minimise_pu_risk(
    positive: tuple[SparseRows, np.ndarray],
    unlabelled: tuple[SparseRows, np.ndarray],
    prior: float,
    start: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the non-negative PU risk under sigmoid loss.

    ``positive`` and ``unlabelled`` each hold distinct feature sets and their document counts.
    Optimisation uses Adam, with ``start`` as the initial weights.
    """

    def compute_clean_loss(
        feature_sets: SparseRows, counts: np.ndarray
    ) -> tuple[float, np.ndarray]:
        sample_weights = counts / counts.sum()
        margins = _p_norm_pool(feature_sets, params[:-1])
        scores = sigmoid(margins + params[-1])
        margin_grads = sample_weights * scores * (1 - scores)
        scaled_grads = margin_grads / np.maximum(margins, 1e-9) ** (
            _POOLING_EXPONENT - 1
        )
        gradient = np.bincount(
            feature_sets.columns, scaled_grads[feature_sets.rows], len(start)
        )
        return sample_weights @ scores, np.append(
            gradient * params[:-1] ** (_POOLING_EXPONENT - 1), margin_grads.sum()
        )

    params = np.append(start, _log_odds(prior))
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        positive_loss, positive_gradient = compute_clean_loss(*positive)
        unlabelled_loss, unlabelled_gradient = compute_clean_loss(*unlabelled)
        clean_gradient = unlabelled_gradient - prior * positive_gradient
        if unlabelled_loss - prior * positive_loss < 0:
            gradient = -clean_gradient
        else:
            # The sigmoid losses for the toxic and clean labels sum to 1, hence the second term.
            gradient = clean_gradient - prior * positive_gradient
        margin_drift = params[:-1] + params[-1] - start - _log_odds(prior)
        gradient[:-1] += _REGULARIZATION_STRENGTH * margin_drift / unlabelled[1].sum()
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        adam_step = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9)
        )
        params -= _LEARNING_RATE * adam_step
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _p_norm_pool(feature_sets: SparseRows, weights: np.ndarray) -> np.ndarray:
    return feature_sets.dot(weights**_POOLING_EXPONENT) ** (1 / _POOLING_EXPONENT)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _hash_words_and_stems(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every word and stem."""
    words = Words.of(texts, LETTERS_ONLY)
    hashes = [words.hashes()]
    doc_indices = [words.owners()]
    for stem_length in _STEM_BYTES:
        is_longer = words.lengths > stem_length
        starts = words.starts[is_longer]
        hashes.append(hash_spans(words.data, starts, np.full(len(starts), stem_length)))
        doc_indices.append(doc_indices[0][is_longer])
    return np.concatenate(hashes).view(np.int64), np.concatenate(doc_indices)


def _build_feature_matrix(texts: Texts, features: np.ndarray) -> SparseRows:
    """Build a binary document-feature matrix. ``features`` must be sorted."""
    hashes, doc_indices = _hash_words_and_stems(texts)
    # Prefilter with a lookup table of the features' low bits, so most hashes skip the binary search.
    low_bits_mask = (1 << 22) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[features & low_bits_mask] = True
    candidates = np.flatnonzero(prefilter[hashes & low_bits_mask])
    feature_indices = np.minimum(
        np.searchsorted(features, hashes[candidates]), len(features) - 1
    )
    is_match = features[feature_indices] == hashes[candidates]
    counts = SparseRows.counting(
        len(texts), doc_indices[candidates][is_match], feature_indices[is_match]
    )
    return counts._replace(values=np.ones(len(counts.values)))


def _select_features(
    positive_df: DataFrame, corpus_df: DataFrame, prior: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes of features overrepresented in the positives, with conservative weights."""
    candidates = (
        _compute_document_frequencies(_deduplicate_by_minhash(positive_df))
        .where(F.col("texts") >= _MIN_CONFIRMED)
        .orderBy(F.desc("texts"), "cue")
        .limit(max_features)
        .toArrow()
        .sort_by("cue")
    )
    features = candidates["cue"].to_numpy()
    deduped_counts = candidates["texts"].to_numpy()
    if not len(features):
        return features, np.zeros(0)
    positive_counts, corpus_counts = (
        _compute_document_frequencies(docs, features)
        .toArrow()
        .sort_by("cue")["texts"]
        .to_numpy()
        for docs in (positive_df, corpus_df)
    )
    expected_counts = corpus_counts * positive_df.count() / corpus_df.count()
    other_counts = corpus_counts - positive_counts
    llr = positive_counts * np.log(positive_counts / expected_counts)
    llr += other_counts * np.log(
        (other_counts + 1e-9) / (corpus_counts - expected_counts + 1e-9)
    )
    # Discount the log-likelihood ratio for near-duplicates. Otherwise every harmless word in a
    # heavily duplicated toxic text would look strongly predictive.
    llr *= deduped_counts / positive_counts
    toxic_rate = np.clip(
        prior * positive_counts / expected_counts, prior, 1 - (1 - prior) / 100
    )
    is_strong = _log_odds(toxic_rate) - _log_odds(prior) >= np.log(_MIN_ODDS_RATIO)
    is_selected = is_strong & (llr >= _MIN_EVIDENCE)
    smoothed_rate = prior + sigmoid(llr - _UNCERTAINTY_PENALTY) * (toxic_rate - prior)
    return features[is_selected], _log_odds(smoothed_rate[is_selected]) - _log_odds(
        prior
    )


def _deduplicate_by_minhash(docs: DataFrame) -> DataFrame:
    """Drop near-duplicates by keeping the smallest ``doc_id`` for each word-trigram MinHash."""

    def compute_minhashes(texts: Texts) -> pa.Array:
        words = Words.of(texts, LETTERS_ONLY)
        hashes = words.hashes()
        doc_indices = words.owners()
        trigrams = extend_ngram_hashes(
            extend_ngram_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]
        )
        is_same_doc = doc_indices[:-2] == doc_indices[2:]
        minhashes = hash_spans(texts.data, texts.offsets[:-1], np.diff(texts.offsets))
        np.minimum.at(minhashes, doc_indices[2:][is_same_doc], trigrams[is_same_doc])
        return pa.array(minhashes.view(np.int64))

    signatures = docs.select(
        "doc_id", map_texts(compute_minhashes, "long", "text").alias("family")
    )
    canonical_ids = signatures.groupBy("family").agg(F.min("doc_id").alias("doc_id"))
    return docs.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _compute_document_frequencies(
    docs: DataFrame, features: np.ndarray | None = None
) -> DataFrame:
    """Count the ``texts`` containing each of ``features``, or each word and stem by default."""

    def count_all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, doc_indices = _hash_words_and_stems(Texts.of(batch["text"]))
            vocabulary, term_indices = np.unique(hashes, return_inverse=True)
            term_counts = SparseRows.counting(len(batch), doc_indices, term_indices)
            yield pa.record_batch(
                {"cue": vocabulary, "texts": np.bincount(term_counts.columns)}
            )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(features), np.int64)
        for batch in batches:
            for chunk in Texts.of(batch["text"]).slabs():
                counts += np.bincount(
                    _build_feature_matrix(chunk, features).columns,
                    minlength=len(features),
                )
        yield pa.record_batch(
            {"cue": features[counts > 0], "texts": counts[counts > 0]}
        )

    count_fn = count_all_terms if features is None else count_features
    partial_counts = docs.select("text").mapInArrow(count_fn, "cue long, texts long")
    return partial_counts.groupBy("cue").agg(F.sum("texts").alias("texts"))


def _count_feature_sets(
    docs: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the distinct feature sets in a bounded sample, and the document count of each."""

    def extract_feature_indices(texts: Texts) -> pa.Array:
        matrix = _build_feature_matrix(texts, features)
        return to_lists(matrix.columns.astype(np.int32), matrix.offsets())

    encoded_df = docs.select(
        map_texts(extract_feature_indices, "array<int>", "text").alias("cues")
    )
    set_counts = (
        encoded_df.groupBy("cues")
        .count()
        .withColumn("order", F.xxhash64("cues"))
        .toArrow()
    )
    set_counts = set_counts.sort_by("order")
    columns, offsets = from_lists(set_counts["cues"].combine_chunks())
    feature_sets = SparseRows(
        len(set_counts), offsets_to_run_ids(offsets), columns, np.ones(len(columns))
    )
    return feature_sets, set_counts["count"].to_numpy()
