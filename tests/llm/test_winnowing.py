import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.llm import winnowing
from feedlens.llm.arrays import Texts, splitmix64_mix
from feedlens.llm.winnowing import (
    digest,
    matching_positions,
    jaccard_similarity,
    window_minima,
    winnow,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def reference_window_minima(
    text: bytes, ngram_size: int, window_size: int
) -> list[int]:
    """Return the position of each window's rightmost minimum, hashing each n-gram independently."""
    hashes = [
        sum(
            byte * winnowing.HASH_BASE**exponent
            for exponent, byte in enumerate(text[offset : offset + ngram_size])
        )
        for offset in range(len(text) - ngram_size + 1)
    ]
    ranks = splitmix64_mix(
        np.array([hash_value % 2**64 for hash_value in hashes], np.uint64)
    )
    ranks = (ranks >> winnowing.POSITION_BITS).tolist()
    return [
        min(
            range(start, start + window_size),
            key=lambda offset: (ranks[offset], -offset),
        )
        for start in range(len(ranks) - window_size + 1)
    ]


def assert_minima_match_reference(
    strings: list[bytes], ngram_size: int, window_size: int
) -> None:
    texts = Texts.of(pa.array(strings, pa.binary()))
    actual = [[] for _ in strings]
    for text_index, position, _, first_window, last_window in zip(
        *window_minima(texts, ngram_size, window_size)
    ):
        actual[text_index] += [position - texts.offsets[text_index]] * (
            last_window - first_window + 1
        )
    assert actual == [
        reference_window_minima(text, ngram_size, window_size) for text in strings
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 4),
    st.integers(1, 7),
)
def test_each_window_selects_rightmost_minimum_hash(texts, ngram_size, window_size):
    assert_minima_match_reference(
        [text.encode() for text in texts], ngram_size, window_size
    )


def test_window_minima_match_reference_for_long_text():
    assert_minima_match_reference([generate_text(1, 12_000).encode(), b"a" * 300], 5, 9)


def test_edge_case_texts_have_valid_fingerprints(spark):
    fingerprints_df = documents(spark, make_edge_case_rows()).select(
        "doc_id", winnow("text").alias("print")
    )
    fingerprint = F.col("print")
    rows = fingerprints_df.select(
        "doc_id",
        "print.*",
        digest(fingerprint),
        jaccard_similarity(fingerprint, fingerprint),
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert by_id[900].hashes == by_id[901].hashes == []
    assert by_id[903].positions == [0]
    assert [row[-1] for row in rows] == [1.0] * len(make_edge_case_rows())
    assert len({row[-2] for row in rows}) == len(
        {text or "" for _, text in make_edge_case_rows()}
    )
    long_id, long_text = make_edge_case_rows()[-1]
    assert (
        max(np.diff([-1, *by_id[long_id].positions, len(long_text.encode()) - 15]))
        <= 25
    )


def test_shared_passage_of_guaranteed_length_matches_at_correct_offsets(spark):
    passages = [
        (generate_text(seed, 30).encode("ascii", "ignore").decode())[:40]
        for seed in range(50)
    ]
    rows = [
        ("<" * n + text + "[" * 50, ">" * 77 + text) for n, text in enumerate(passages)
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string")
    actual = pairs_df.select(matching_positions(winnow("a"), winnow("b"))).collect()
    for offset, (matches,) in enumerate(actual):
        assert matches and all(left - offset == right - 77 for left, right in matches)


def test_jaccard_similarity_approximates_text_overlap(spark):
    shared_prefix = generate_text(1, 2000)
    other_texts = shared_prefix + generate_text(3, 2000), generate_text(4, 900), None
    rows = [
        (shared_prefix + generate_text(2, 2000), other_text)
        for other_text in other_texts
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string")
    similarities = [
        value
        for (value,) in pairs_df.select(
            jaccard_similarity(winnow("a"), winnow("b"))
        ).collect()
    ]
    assert similarities == pytest.approx([1 / 3, 0, 0], abs=0.03)


def test_empty_input_returns_no_fingerprints(spark):
    assert documents(spark, []).select(winnow("text")).collect() == []
