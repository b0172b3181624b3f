"""Byte-level BPE encoding and decoding, with merges applied in bulk across a corpus.

Each task buffers documents, deduplicates their words, and applies every merge once to the distinct
words (see `merge_replay`). Documents are then reassembled from the tokens of their words. No
shuffle is needed, and the ids match those from encoding each word independently.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.arrays import Texts, from_lists, lengths_to_offsets, to_lists
from feedlens.llm.execution import use_small_batches, to_utf8_bytes
from feedlens.llm.merge_replay import MergeTable, apply_merges

# GPT-2 pre-tokenization pattern. Merges apply only within the words it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_LETTER_OR_NUMBER = regex.compile(r"[\p{L}\p{N}]")
_MERGE_BATCH_BYTES = 12 << 20
_PHRASES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes by id, the derived merges and the pre-tokenization pattern."""

    tokens: pa.Array
    merges: MergeTable
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary from token ranks, which are also the token ids."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        return cls(tokens, MergeTable.of(ranks), pattern)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            fields = [line.split() for line in lines if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in fields}, pattern
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of integer token ids. Null or empty text gives an empty array.

    There are no special tokens, and invalid UTF-8 is treated as U+FFFD. The ids depend only on the
    text. When pairs tie on rank, the leftmost merges first. Characters newer than Arrow's Unicode
    tables are not classified as letters or numbers.
    """
    use_small_batches(SparkSession.active())

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    return encode_udf(to_utf8_bytes(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array gives empty bytes; an unknown id raises an error."""
    use_small_batches(SparkSession.active())

    @F.arrow_udf("binary")
    def decode_udf(batch: pa.Array) -> pa.Array:
        return _decode_batch(batch, vocabulary)

    return decode_udf(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one UDF, returning a struct of ``packed_ids`` and ``decoded`` bytes.

    The ids are packed as little-endian 32-bit integers, the format training loaders memory-map.
    """
    use_small_batches(SparkSession.active())

    @F.arrow_udf("struct<packed_ids: binary, decoded: binary>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _encode_batches(batches, vocabulary):
            ids, offsets = from_lists(batch)
            packed = Texts(ids.astype("<u4").view(np.uint8), 4 * offsets).to_arrow()
            columns = [packed, _decode_batch(batch, vocabulary)]
            yield pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    return round_trip_udf(to_utf8_bytes(text))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    corpus = []
    for batch in batches:
        corpus.append(Texts.of(batch))
        if (
            sum(texts.data.nbytes + texts.offsets.nbytes for texts in corpus)
            >= _MERGE_BATCH_BYTES
        ):
            yield from _encode_corpus(corpus, vocabulary)
            corpus = []
    if corpus:
        yield from _encode_corpus(corpus, vocabulary)


def _encode_corpus(corpus: list[Texts], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Deduplicate phrases and then words, encode the words, and reassemble the ids of each text."""
    phrase_batches = [
        _split_into_phrases(texts, vocabulary.pattern) for texts in corpus
    ]
    phrases = pa.concat_arrays(
        [batch.to_arrow() for batch in phrase_batches]
    ).dictionary_encode()
    words, word_offsets = _split_into_words(phrases.dictionary, vocabulary.pattern)
    word_tokens = _encode_words(words.dictionary.cast(pa.binary()), vocabulary)
    phrase_tokens = _concat_list_groups(word_tokens.take(words.indices), word_offsets)
    start = 0
    for texts, batch in zip(corpus, phrase_batches):
        batch_tokens = phrase_tokens.take(phrases.indices[start : start + len(batch)])
        yield _concat_list_groups(
            batch_tokens, np.searchsorted(batch.offsets, texts.offsets)
        )
        start += len(batch)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode words. An in-vocabulary word maps to its token even if merges would not produce it."""
    exact_ids = pc.index_in(words, vocabulary.tokens)
    merged = to_lists(*apply_merges(Texts.of(words), vocabulary.merges))
    return pc.if_else(
        exact_ids.is_valid(), to_lists(exact_ids, np.arange(len(words) + 1)), merged
    )


def _split_into_phrases(texts: Texts, pattern: str) -> Texts:
    """Split texts at guaranteed word boundaries so the pattern runs once per distinct phrase.

    For `SPLIT_PATTERN`, a space followed by a non-whitespace character always starts a word.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
        is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[texts.data[spaces + 1]]
    is_boundary[texts.offsets] = True
    return Texts(texts.data, np.flatnonzero(is_boundary))


def _split_into_words(
    phrases: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, counts = [pa.array([], pa.string())], []
    for start in range(0, len(phrases), _PHRASES_PER_BATCH):
        batch = Texts.of(phrases[start : start + _PHRASES_PER_BATCH])
        matches = _find_words(
            [phrase.decode(errors="replace") for phrase in batch], pattern
        )
        words.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
        counts += map(len, matches)
    return pa.concat_arrays(words).dictionary_encode(), lengths_to_offsets(
        np.array(counts, np.int64)
    )


def _find_words(phrases: list[str], pattern: str) -> list[list[str]]:
    """Return the matches in each phrase, treating characters unknown to tiktoken as symbols.

    ``regex`` adopts new Unicode versions sooner than tiktoken, whose tables match Arrow's.
    """
    word_re = regex.compile(pattern)
    alnum_chars = pa.array(
        _LETTER_OR_NUMBER.findall("".join(set("".join(phrases)))), pa.string()
    )
    unknown_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_alnum(alnum_chars))
    ).to_pylist()
    if not unknown_chars:
        return [word_re.findall(phrase) for phrase in phrases]
    replacements = str.maketrans(
        dict.fromkeys(unknown_chars, "\N{REPLACEMENT CHARACTER}")
    )
    return [
        [
            phrase[slice(*match.span())]
            for match in word_re.finditer(phrase.translate(replacements))
        ]
        for phrase in phrases
    ]


def _concat_list_groups(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate ``lists[group_offsets[i]:group_offsets[i + 1]]`` into output list ``i``."""
    values, offsets = from_lists(lists)
    return to_lists(values, offsets[group_offsets])


def _decode_batch(batch: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids, offsets = from_lists(batch)
    is_in_range = ((ids >= 0) & (ids < len(vocabulary.tokens))).all()
    if not is_in_range or (tokens := vocabulary.tokens.take(ids)).null_count:
        raise ValueError("A token id is not in the vocabulary")
    token_bytes = Texts.of(tokens)
    return Texts(token_bytes.data, token_bytes.offsets[offsets]).to_arrow()
