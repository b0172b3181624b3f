"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np

from feedlens.llm.arrays import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_run_ids,
    splitmix64_mix,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES = [bytes([value]) for value in range(256)]
_SPACE = np.array([byte.isspace() for byte in _BYTES])
_LETTER = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])

# Tokenizer lookup tables from byte to class. A word is a run of one class; class 0 is a delimiter.
WHITESPACE_DELIMITED = np.where(_SPACE, 0, 1).astype(np.uint8)
LETTERS_ONLY = np.where(_LETTER, 1, 0).astype(np.uint8)
LETTERS_AND_SYMBOLS = np.select([_SPACE, _LETTER], [0, 1], 2).astype(np.uint8)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, class_table: np.ndarray) -> "Words":
        """Lowercase ASCII letters and tokenize the texts using the given byte class table."""
        lowercased = texts.data.tobytes().lower()
        byte_classes = np.frombuffer(
            lowercased.translate(class_table.tobytes()), np.uint8
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = byte_classes[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(np.frombuffer(lowercased, np.uint8), starts, lengths, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_run_ids(self.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64_mix(
            uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )

    hashes = hash_blocks(starts, lengths)
    long_span_ids = np.flatnonzero(lengths > 8)
    if len(long_span_ids):
        tail_block_counts = (lengths[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            starts[span_ids] + offsets, lengths[span_ids] - offsets
        ) + offsets.astype(np.uint64)
        hashes[long_span_ids] += np.add.reduceat(
            splitmix64_mix(tail_hashes), lengths_to_offsets(tail_block_counts)[:-1]
        )
    return splitmix64_mix(hashes + lengths.astype(np.uint64))


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's hash from the hashes of its first n - 1 words and its last word."""
    return splitmix64_mix(prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes)
