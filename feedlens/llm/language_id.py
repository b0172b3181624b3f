"""Language identification of web pages by Bayesian fusion of four kinds of evidence.

The posterior of a language is the product of

- the likelihood of the page's visible text under a naive Bayes model of byte trigrams,
- the likelihood of the language declared in the markup, estimated from how often declarations
  agree with the text across the crawl, and
- a hierarchical prior from the URL: the language distribution of the host's other pages, smoothed
  towards that of its domain, then its suffix, and finally the crawl and the suffix's country.

The text likelihood dominates for long texts. The other evidence disambiguates short and
mixed-language texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.llm import pages as page_parts
from feedlens.llm.arrays import Texts, from_lists, to_lists
from feedlens.llm.execution import (
    map_texts,
    checkpoint_and_clean_shuffles,
    use_small_batches,
    to_utf8_bytes,
)
from feedlens.operators.frames import broadcast_if_small

UNDETERMINED = "und"

# Dominant language by country-code TLD, for countries that have one.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_SLOT_BITS = 16
_GRAM = 3
# Lowercase ASCII letters and map all other ASCII bytes to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
# Prior reliability of a declared language or country suffix, before observing the crawl.
_INITIAL_RELIABILITY = 0.8


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model holding the log probability of each trigram hash bucket per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return an array of log-likelihoods, one per language; all 0 for text without letters."""

        def score_texts(texts: Texts) -> pa.Array:
            buckets, offsets = _hash_trigrams(texts)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            totals = np.zeros((len(texts), len(self.languages)))
            for lang_index, log_probs in enumerate(self.log_probabilities):
                totals[nonempty_rows, lang_index] = np.add.reduceat(
                    log_probs[buckets], offsets[nonempty_rows]
                )
            # Correct for overlap: each byte is in three trigrams, which are not independent.
            return _matrix_to_lists(totals / _GRAM)

        return map_texts(score_texts, "array<double>", text)


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a model from trigram counts grouped by ``lang``, a tag such as ``en`` or ``pt-BR``.

    Rows without a valid tag or without letters are ignored, and duplicate rows are counted each
    time. If there are no trigrams, the model's only language is `UNDETERMINED`. The model has
    65,536 hash buckets per language, regardless of corpus size.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << _SLOT_BITS, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for chunk in Texts.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ).slabs():
                    counts[lang] += np.bincount(
                        _hash_trigrams(chunk)[0], minlength=1 << _SLOT_BITS
                    )
        for lang, bucket_counts in counts.items():
            buckets = np.flatnonzero(bucket_counts)
            lang_tags = pa.repeat(lang, len(buckets))
            yield pa.record_batch(
                {"lang": lang_tags, "slot": buckets, "count": bucket_counts[buckets]}
            )

    use_small_batches(docs.sparkSession)
    trigram_counts = (
        docs.select(
            page_parts.primary_language("lang").alias("lang"),
            to_utf8_bytes("text").alias("text"),
        )
        .dropna()
        .mapInArrow(count_trigrams, "lang string, slot long, count long")
        .groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(trigram_counts["lang"].unique().to_pylist()) or [UNDETERMINED]
    lang_indices = pc.index_in(trigram_counts["lang"], pa.array(languages)).to_numpy()
    smoothed = np.full((len(languages), 1 << _SLOT_BITS), 0.5)
    smoothed[lang_indices, trigram_counts["slot"].to_numpy()] += trigram_counts[
        "count"
    ].to_numpy()
    return TextModel(
        tuple(languages), np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict ``lang`` and its ``probability`` for each row of ``page_id``, ``url`` and ``html``.

    The output also includes ``host``, ``declared_lang`` and ``text_lang``, the text-only
    prediction. Each level of the prior adds a pseudocount of ``smoothing`` pages to the level
    below, and a page is excluded from its own prior.

    Evidence that is null, empty or for a language unknown to the model is ignored; a page with no
    evidence gets the crawl's most common language. Ties are broken alphabetically, and duplicate
    rows are counted each time.
    """
    require_positive(smoothing=smoothing)
    n_langs = len(model.languages)
    evidence = checkpoint_and_clean_shuffles(
        pages.select(
            "page_id",
            page_parts.host("url").alias("host"),
            page_parts.declared_language("html").alias("declared_lang"),
            model.log_likelihoods(page_parts.visible_text("html")).alias("by_text"),
        )
    )
    declared_index = _get_language_index(F.col("declared_lang"), model).alias(
        "declared"
    )
    page_votes = evidence.select(
        "host", declared_index, _soft_vote_column("by_text").alias("votes")
    )
    vote_totals = checkpoint_and_clean_shuffles(
        page_votes.groupBy("host", "declared").agg(_sum_votes(n_langs))
    )

    votes_by_declared = np.zeros((n_langs + 1, n_langs))
    for lang_index, votes in (
        vote_totals.groupBy("declared").agg(_sum_votes(n_langs)).collect()
    ):
        votes_by_declared[lang_index] = votes
    country_map = F.create_map(
        *(F.lit(code) for pair in COUNTRY_LANGUAGES.items() for code in pair)
    )
    country_index = _get_language_index(
        F.try_element_at(country_map, page_parts.suffix("host")), model
    )
    vote_cols = ["suffix_votes", "domain_votes", "host_votes"]
    posterior = _build_posterior_fn(votes_by_declared, smoothing)(
        "by_text", declared_index, country_index, *vote_cols
    )
    enriched = evidence.join(
        _aggregate_site_votes(vote_totals, n_langs), "host", "left"
    )
    return enriched.withColumn("fused", posterior).select(
        "page_id",
        _most_likely_language("fused", model).alias("lang"),
        F.array_max("fused").alias("probability"),
        "host",
        "declared_lang",
        F.when(
            F.array_min("by_text") < 0, _most_likely_language("by_text", model)
        ).alias("text_lang"),
    )


def _hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each trigram centred on a letter, and the per-text offsets."""
    normalized = np.frombuffer(
        texts.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    padded = np.insert(normalized, texts.offsets, ord(" ")).astype(np.uint32)
    is_letter = padded[1:-1] != ord(" ")
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[is_letter]
    starts = texts.offsets + np.arange(len(texts.offsets))
    offsets = np.searchsorted(np.flatnonzero(is_letter), starts)
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS).astype(
        np.intp
    ), offsets


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert lists of length ``width`` to a matrix, with a row of zeros for each null list."""
    values, offsets = from_lists(lists)
    matrix = np.zeros((len(lists), width))
    matrix[np.diff(offsets) > 0] = values.reshape(-1, width)
    return matrix


def _normalize(weights: np.ndarray, axis: int = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return _normalize(np.exp(logits - logits.max(axis=1, keepdims=True)))


def _compute_soft_votes(log_likelihoods: np.ndarray) -> np.ndarray:
    """Return each page's text-only language probabilities, or zeros if it has no text."""
    return _softmax(log_likelihoods) * log_likelihoods.any(axis=1, keepdims=True)


def _soft_vote_column(log_likelihood_col: str) -> Column:
    @F.arrow_udf("array<double>")
    def compute_votes(lists: pa.Array) -> pa.Array:
        return _matrix_to_lists(
            _compute_soft_votes(from_lists(lists)[0].reshape(len(lists), -1))
        )

    return compute_votes(log_likelihood_col)


def _sum_votes(n_langs: int, output_col: str = "votes") -> Column:
    return F.array(*(F.sum(F.col("votes")[i]) for i in range(n_langs))).alias(
        output_col
    )


def _get_language_index(language: Column, model: TextModel) -> Column:
    """Return the language's index in the model, or -1 if it is unknown."""
    return (
        F.coalesce(F.array_position(F.lit(list(model.languages)), language), F.lit(0))
        - 1
    )


def _most_likely_language(scores_col: str, model: TextModel) -> Column:
    best_position = F.array_position(F.col(scores_col), F.array_max(scores_col)).cast(
        "int"
    )
    return F.element_at(F.lit(list(model.languages)), best_position)


def _aggregate_site_votes(vote_totals: DataFrame, n_langs: int) -> DataFrame:
    """Return each host's vote totals at the host, domain and suffix levels."""
    site_votes = vote_totals.where("host IS NOT NULL").withColumns(
        {"domain": page_parts.domain("host"), "suffix": page_parts.suffix("host")}
    )
    hosts = site_votes.groupBy("host", "domain", "suffix").agg(
        _sum_votes(n_langs, "host_votes")
    )
    for level in ("domain", "suffix"):
        votes = checkpoint_and_clean_shuffles(
            site_votes.groupBy(level).agg(_sum_votes(n_langs, f"{level}_votes"))
        )
        hosts = hosts.join(broadcast_if_small(votes, votes.count() * n_langs), level)
    return hosts.drop("domain", "suffix")


def _build_posterior_fn(votes_by_declared: np.ndarray, smoothing: float):
    """Build a UDF that computes a page's language posterior from its evidence.

    ``votes_by_declared`` holds crawl-wide vote totals by declared language. Its last row is for
    pages without a declaration.
    """
    n_langs = votes_by_declared.shape[1]
    crawl_prior = _normalize(votes_by_declared.sum(axis=0) + 1)
    reliability = _INITIAL_RELIABILITY * np.eye(n_langs)
    confusion_matrix = votes_by_declared[:-1] + smoothing * (
        reliability + (1 - _INITIAL_RELIABILITY) / n_langs
    )
    # Append fallback rows, selected by index -1 when there is no declaration or no country.
    declared_likelihoods = np.vstack(
        [_normalize(confusion_matrix, axis=0), np.ones(n_langs)]
    )
    country_priors = np.vstack(
        [reliability + (1 - _INITIAL_RELIABILITY) * crawl_prior, crawl_prior]
    )

    @F.arrow_udf("array<double>")
    def compute_posterior(
        text_scores: pa.Array,
        declared: pa.Array,
        country: pa.Array,
        *level_votes: pa.Array,
    ) -> pa.Array:
        log_likelihoods = _lists_to_matrix(text_scores, n_langs)
        page_votes = _compute_soft_votes(log_likelihoods)
        prior = country_priors[country.to_numpy()]
        for votes in level_votes:
            prior = _normalize(
                np.maximum(_lists_to_matrix(votes, n_langs) - page_votes, 0)
                + smoothing * prior
            )
        return _matrix_to_lists(
            _softmax(
                log_likelihoods
                + np.log(prior * declared_likelihoods[declared.to_numpy()])
            )
        )

    return compute_posterior
