"""Vectorized varint encoding and decoding of integer sequences, with no per-sequence Python loop.

Each integer is stored as a variable number of 7-bit groups (LEB128).
"""

import numpy as np
import pyarrow as pa

from feedlens.llm.arrays import Texts, lengths_to_offsets

_CONTINUATION_BIT = 0x80
_VARINT_SIZE_THRESHOLDS = np.array(
    [1 << 7 * num_bytes for num_bytes in range(1, 10)], np.uint64
)


def encode_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative ``values`` as one byte string per sequence (one sequence by default)."""
    values = values.astype(np.uint64).ravel()
    starts = lengths_to_offsets(
        np.searchsorted(_VARINT_SIZE_THRESHOLDS, values, side="right") + 1
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _CONTINUATION_BIT
        has_more = values >= _CONTINUATION_BIT
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    data[starts[1:] - 1] ^= _CONTINUATION_BIT
    return Texts(data, starts[[0, -1] if offsets is None else offsets]).to_arrow()


def decode_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into unsigned values and sequence offsets."""
    encoded = Texts.of(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    ends = np.flatnonzero(encoded.data < _CONTINUATION_BIT)
    values = encoded.data[ends].astype(np.uint64)
    pending = np.arange(len(ends))
    positions = ends - 1
    while len(positions):
        has_more = encoded.data[positions] >= _CONTINUATION_BIT
        pending = pending[has_more]
        positions = positions[has_more]
        values[pending] = (
            values[pending] << 7 | encoded.data[positions] ^ _CONTINUATION_BIT
        )
        positions -= 1
    return values, np.searchsorted(ends, encoded.offsets)


def encode_delta_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode sequences with `encode_varints`. Each must be ascending and non-empty."""
    deltas = np.diff(values, prepend=values[:1])
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_varints(deltas, offsets)


def decode_delta_varints(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_delta_varints` into values and sequence offsets."""
    deltas, offsets = decode_varints(column)
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums - np.repeat((prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
