import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from feedlens.llm import bpe
from feedlens.llm.arrays import Texts, to_lists
from feedlens.llm.jobs import read_vocabulary
from feedlens.llm.merge_replay import MergeTable, apply_merges
from tests.llm.corpora import documents, make_edge_case_rows

BYTE_TOKENS = [bytes([value]) for value in range(256)]


def build_tiktoken_encoder(
    tokens: list[bytes], pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return read_vocabulary()


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([value]) for value in word]
    while True:
        pairs = [a + b for a, b in zip(parts, parts[1:])]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, index = min(candidates)
        parts[index : index + 2] = [pairs[index]]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=6),
)
def test_apply_merges_matches_reference_bpe_for_any_ranks(tokens, words):
    ranks = {
        token: rank
        for rank, token in enumerate([*BYTE_TOKENS, *map(str.encode, tokens)])
    }
    actual = to_lists(*apply_merges(Texts.of(pa.array(words)), MergeTable.of(ranks)))
    assert actual.to_pylist() == [
        reference_bpe_encode(word.encode(), ranks) for word in words
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\xa0 　'1٣½.é語🙂́",
        " ",
        "  ",
        "'s",
        "'LL",
        "the",
        "aa",
    ]
    texts = [text for _, text in make_edge_case_rows()] + [
        "a" * 30_001,
        " " * 5000,
        "<|endoftext|>",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    ids = bpe.encode("text", vocabulary)
    encoded_df = documents(spark, list(enumerate(texts))).select(
        ids, bpe.decode(ids, vocabulary), bpe.round_trip("text", vocabulary)
    )
    encoder = build_tiktoken_encoder(vocabulary.tokens.to_pylist())
    for text, row in zip(texts, encoded_df.collect(), strict=True):
        expected = encoder.encode_ordinary(text or "")
        raw = (text or "").encode()
        assert row == (
            expected,
            raw,
            (struct.pack(f"<{len(expected)}I", *expected), raw),
        )


def test_pretokenization_matches_tiktoken_across_code_points(spark, vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    probes = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = [
        " ".join(probes[start : start + 4096]) for start in range(0, len(probes), 4096)
    ]
    encoded_df = documents(spark, list(enumerate(texts))).select(
        bpe.encode("text", vocabulary)
    )
    expected = build_tiktoken_encoder(
        vocabulary.tokens.to_pylist()
    ).encode_ordinary_batch(texts)
    assert [
        ids == expected_ids
        for (ids,), expected_ids in zip(encoded_df.collect(), expected)
    ] == [True] * len(texts)


def test_in_vocabulary_word_is_one_token_even_if_unreachable_by_merges(spark):
    tokens = [*BYTE_TOKENS, b"x y", b"ab"]
    text = "x y,abab,x yx y"
    custom_vocabulary = bpe.Vocabulary.of(
        {token: rank for rank, token in enumerate(tokens)}, "[^,]+|,"
    )
    [(ids,)] = (
        documents(spark, [(1, text)])
        .select(bpe.encode("text", custom_vocabulary))
        .collect()
    )
    assert ids == build_tiktoken_encoder(
        tokens, custom_vocabulary.pattern
    ).encode_ordinary(text)


def test_round_trip_handles_empty_tables_and_missing_text(spark, vocabulary):
    round_trip_col = bpe.round_trip("text", vocabulary)
    assert documents(spark, []).select(round_trip_col).collect() == []
    assert (
        documents(spark, [(1, None), (2, "")]).select(round_trip_col).collect()
        == [((b"", b""),)] * 2
    )


def test_unknown_ids_and_missing_byte_tokens_raise(spark, vocabulary):
    ids = spark.createDataFrame([(None,), ([10**6],)], "ids array<int>")
    assert ids.where("ids IS NULL").select(bpe.decode("ids", vocabulary)).collect() == [
        (b"",)
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        ids.select(bpe.decode("ids", vocabulary)).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})
