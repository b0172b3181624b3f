"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, whose 12-bit index
is the word's hash. Similar words usually decode to the same codeword. To match those that do not,
the word's one-bit neighbours are decoded too. This gives six distinct codewords for a word at
distance 3 from its own codeword, and one otherwise.
"""

from itertools import combinations

import numpy as np

BITS = 23
INDEX_BITS = 12
NO_INDEX = -1

_CHECK_BITS = BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b1100_0111_0101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (0 for a codeword)."""
    for bit in range(BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks from a word to its own and its 23 neighbours' codewords."""
    bit_masks = 1 << np.arange(BITS)
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    neighbour_table = (
        bit_masks
        ^ errors[np.arange(len(errors))[:, None] ^ _compute_syndromes(bit_masks)]
    )
    table = np.full((len(errors), 6), NO_INDEX)
    for row, error_mask, neighbour_masks in zip(
        table, errors.tolist(), neighbour_table.tolist()
    ):
        distinct_masks = list(dict.fromkeys([error_mask, *neighbour_masks]))
        row[: len(distinct_masks)] = distinct_masks
    return table


_CORRECTIONS = _build_correction_table()


def indices_within_two(words: np.ndarray) -> np.ndarray:
    """Return six columns of hash indices such that words within Hamming distance 2 share an index.

    The word's own index comes first, and unused columns hold `NO_INDEX`. The shared index belongs
    to a word halfway between the two.
    """
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    indices = (words[:, None] ^ corrections) >> _CHECK_BITS
    return np.where(corrections == NO_INDEX, NO_INDEX, indices)


def indices_within_one(words: np.ndarray) -> np.ndarray:
    """Return hash indices such that words within Hamming distance 1 share an index.

    Two neighbours each list the other's own index, so both list the smaller of the two. Dropping
    indices above a word's own leaves about half as many as `indices_within_two`.
    """
    indices = indices_within_two(words)
    return np.where(indices > indices[:, :1], NO_INDEX, indices)
