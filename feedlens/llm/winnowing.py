"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every n-gram of ``gram`` bytes, and the minimum of every ``window``
consecutive hashes is selected along with its position. Two texts with a common substring of
``gram + window - 1`` bytes are guaranteed to share a selected hash within it, and common
substrings shorter than ``gram`` bytes are ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.llm.arrays import Texts, splitmix64_mix, is_run_start, to_lists
from feedlens.llm.execution import map_texts
from feedlens.llm.words import hash_spans

HASH_BASE = 0x9E3779B97F4A7C15
# Hashes are compared by their high bits. The low bits store the position as a tiebreaker.
POSITION_BITS = 24

_POSITION_MASK = np.uint64((1 << POSITION_BITS) - 1)
_WINDOWS_PER_BATCH = 1 << 15


class Minima(NamedTuple):
    """Selected n-grams in text order, with the first and last window that selected each one.

    Positions and windows are byte offsets from the start of the batch.
    """

    owners: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def winnow(text: Column | str, gram: int = 16, window: int = 25) -> Column:
    """Return a text's fingerprint as a struct of selected ``hashes`` and their byte ``positions``.

    Ties within a window resolve to the rightmost hash. A text shorter than one window gets a single
    hash of all its bytes at position 0, and a null or empty text gets no hashes. The result depends
    only on the text, so duplicate rows get identical fingerprints.
    """
    require_positive(gram=gram, window=window)
    return map_texts(
        lambda texts: _compute_fingerprints(texts, gram, window),
        "struct<hashes: array<bigint>, positions: array<int>>",
        text,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first ``left`` and ``right`` position of each hash found in both fingerprints."""

    @F.arrow_udf("array<struct<left: int, right: int>>")
    def match(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pair_type = pa.struct([("left", pa.int32()), ("right", pa.int32())])
        return pa.array(
            map(_find_matches, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.list_(pair_type),
        )

    return match(left, right)


def digest(fingerprint: Column) -> Column:
    """Return the SHA-256 hex digest of the hashes and positions, for grouping and storage."""
    return F.sha2(F.to_json(fingerprint), 256)


def window_minima(texts: Texts, gram: int, window: int) -> Minima:
    """Select the rightmost minimum n-gram hash of each window contained in a single text."""
    window_bytes = gram + window - 1
    num_windows = len(texts.data) - window_bytes + 1
    if num_windows <= 0:
        empty = np.zeros(0, np.int64)
        return Minima(empty, empty, empty.astype(np.uint64), empty, empty)

    batch_bytes = min(_WINDOWS_PER_BATCH, num_windows) + window_bytes - 1
    powers, inverse_powers = (
        _powers(pow(HASH_BASE, sign, 1 << 64), batch_bytes) for sign in (1, -1)
    )
    tiebreakers = _POSITION_MASK - np.arange(batch_bytes, dtype=np.uint64)
    batch_results = []
    for start in range(0, num_windows, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            texts.data[start : start + batch_bytes], gram, powers, inverse_powers
        )
        minima = _sliding_minima(
            hashes & ~_POSITION_MASK | tiebreakers[: len(hashes)], window
        )
        first_windows = np.flatnonzero(is_run_start(minima))
        min_positions = (~minima[first_windows] & _POSITION_MASK).astype(np.int64)
        batch_results.append(
            (min_positions + start, hashes[min_positions], first_windows + start)
        )
    positions, hashes, first_windows = map(np.concatenate, zip(*batch_results))
    is_new = is_run_start(positions)
    positions, hashes, first_windows = (
        positions[is_new],
        hashes[is_new],
        first_windows[is_new],
    )

    text_ids = texts.owners(positions)
    last_windows = np.minimum(
        np.append(first_windows[1:], num_windows) - 1,
        texts.offsets[text_ids + 1] - window_bytes,
    )
    first_windows = np.maximum(first_windows, texts.offsets[text_ids])
    in_bounds = first_windows <= last_windows
    return Minima(
        *(
            values[in_bounds]
            for values in (text_ids, positions, hashes, first_windows, last_windows)
        )
    )


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _rolling_hashes(
    data: np.ndarray, gram: int, powers: np.ndarray, inverse_powers: np.ndarray
) -> np.ndarray:
    """Compute Karp-Rabin hashes modulo 2^64, vectorized as differences of prefix sums."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return splitmix64_mix(
        (prefix_sums[gram:] - prefix_sums[:-gram])
        * inverse_powers[: len(data) - gram + 1]
    )


def _sliding_minima(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        shift = min(width, window - width)
        values = np.minimum(values[:-shift], values[shift:])
        width += shift
    return values


def _compute_fingerprints(texts: Texts, gram: int, window: int) -> pa.Array:
    minima = window_minima(texts, gram, window)
    lengths = np.diff(texts.offsets)
    short_text_ids = np.flatnonzero((lengths > 0) & (lengths < gram + window - 1))
    insert_indices = np.searchsorted(minima.owners, short_text_ids)
    short_text_hashes = hash_spans(
        texts.data, texts.offsets[short_text_ids], lengths[short_text_ids]
    )
    hashes = np.insert(minima.hashes, insert_indices, short_text_hashes).view(np.int64)
    positions = np.insert(
        minima.positions - texts.offsets[minima.owners], insert_indices, 0
    )
    offsets = np.searchsorted(
        np.insert(minima.owners, insert_indices, short_text_ids),
        np.arange(len(texts) + 1),
    )
    columns = [to_lists(hashes, offsets), to_lists(positions.astype(np.int32), offsets)]
    return pa.StructArray.from_arrays(columns, ["hashes", "positions"])


def _find_matches(left: dict | None, right: dict | None) -> list[tuple[int, int]]:
    if left is None or right is None:
        return []
    _, left_indices, right_indices = np.intersect1d(
        left["hashes"], right["hashes"], return_indices=True
    )
    return sorted(
        (left["positions"][i], right["positions"][j])
        for i, j in zip(left_indices, right_indices)
    )
