"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

The words are stored as one linked list of symbols. An inverted index maps each merge to the
positions of its token pair. Merges are applied in rank order, each to all its positions at once,
and only the affected neighbours are looked up and reindexed.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from feedlens.llm.arrays import Texts, lengths_to_offsets, is_run_start

_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SYMBOL = -1


@dataclass(frozen=True)
class MergeTable:
    """Lookup tables from byte to token and from token pair to merged token."""

    byte_tokens: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "MergeTable":
        """Build the table. A pair merges if its concatenation is a token, whose id is the rank."""
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ids = zip(*merges, (np.iinfo(np.int64).max, _NO_MERGE))
        byte_tokens = [ranks[bytes([value])] for value in range(256)]
        return cls(
            np.array(byte_tokens, np.int32),
            np.array(pairs),
            np.array(merged_ids, np.int32),
        )

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (above every rank) if it has none."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.joined[indices], _NO_MERGE)


def apply_merges(words: Texts, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``words`` and return the tokens and per-word offsets. Each word must be non-empty."""
    symbols = _Symbols(words, table)
    while symbols.index:
        symbols.merge(*symbols.index.pop_lowest())
    is_token = symbols.tokens != _EMPTY_SYMBOL
    return symbols.tokens[is_token], lengths_to_offsets(is_token)[words.offsets]


class _PairIndex:
    """Inverted index from merge rank to pair positions. Entries may go stale after insertion."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort()[: np.count_nonzero(ranks != _NO_MERGE)]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


class _Symbols:
    """A doubly linked list per word. Links past a word's ends point to a shared empty sentinel."""

    def __init__(self, words: Texts, table: MergeTable) -> None:
        self.words, self.table = words, table
        self.tokens = np.append(table.byte_tokens[words.data], np.int32(_EMPTY_SYMBOL))
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[words.offsets] = self.after[words.offsets - 1] = len(words.data)
        # Every token starts as a single byte, so a 256x256 table covers all initial lookups.
        byte_pair_ranks = table.rank(table.byte_tokens[:, None], table.byte_tokens)
        self.ranks = np.full(len(self.tokens), _NO_MERGE, np.int32)
        self.ranks[:-2] = byte_pair_ranks[words.data[:-1], words.data[1:]]
        self.ranks[words.offsets - 1] = _NO_MERGE
        self.index = _PairIndex()
        self.index.add(self.ranks, positions)

    def merge(self, rank: int, candidates: np.ndarray) -> None:
        """Apply one merge at the candidate positions, skipping stale index entries."""
        lefts = np.sort(candidates[self.ranks[candidates] == rank])
        if not len(lefts):
            return
        lefts = self._due(rank, lefts[is_run_start(lefts)])
        rights = self.after[lefts]
        self.tokens[lefts], self.tokens[rights], self.ranks[rights] = (
            rank,
            _EMPTY_SYMBOL,
            _NO_MERGE,
        )
        self.after[lefts] = successors = self.after[rights]
        self.before[successors] = lefts
        affected = np.concatenate([self.before[lefts], lefts])
        ranks = self.table.rank(
            self.tokens[affected], self.tokens[self.after[affected]]
        )
        self.ranks[affected] = ranks
        self.index.add(ranks, affected)

    def _due(self, rank: int, lefts: np.ndarray) -> np.ndarray:
        """Select the pairs to merge now so the result matches sequential, leftmost-first BPE.

        In a run of overlapping pairs, every other pair is selected. If a merge creates a pair of
        lower rank, that pair takes priority, so the word's remaining positions are requeued.
        """
        word_ids = self.words.owners(lefts)
        if is_run_start(word_ids).all():
            return lefts
        indices = np.arange(len(lefts))
        overlaps = np.append(False, self.after[lefts[:-1]] == lefts[1:])
        is_eligible = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0
        eligible = lefts[is_eligible]
        successors = self.after[self.after[eligible]]
        follows_merge = np.append(False, successors[:-1] == eligible[1:])
        prev_tokens = np.where(follows_merge, rank, self.tokens[self.before[eligible]])
        preempts = np.zeros(len(lefts), bool)
        preempts[is_eligible] = (self.table.rank(prev_tokens, rank) < rank) | (
            self.table.rank(rank, self.tokens[successors]) < rank
        )
        is_deferred = (
            np.append(-1, np.maximum.accumulate(np.where(preempts, word_ids, -1))[:-1])
            == word_ids
        )
        if is_deferred.any():
            self.index.add(self.ranks[lefts[is_deferred]], lefts[is_deferred])
        return lefts[is_eligible & ~is_deferred]
