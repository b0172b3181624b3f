"""NumPy views of Arrow batches, and array utilities shared by the operators."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a binary Arrow array, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        offsets = self.offsets.tolist()
        return (data[start:end] for start, end in zip(offsets, offsets[1:]))

    def slabs(self, size: int = 1 << 20) -> Iterator["Texts"]:
        """Yield whole texts in chunks of about ``size`` bytes to keep temporary arrays small."""
        start = 0
        while start < len(self):
            end = min(
                np.searchsorted(self.offsets, self.offsets[start] + size), len(self)
            )
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position in ``data``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.Array:
        """Convert the strings to a binary Arrow array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the offsets of consecutive runs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to a binary Arrow array."""
    num_rows, width = matrix.shape
    return Texts(
        np.ascontiguousarray(matrix).ravel(), np.arange(num_rows + 1) * width
    ).to_arrow()


def rows_as_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width byte strings for comparison and sorting."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()
