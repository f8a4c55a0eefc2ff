"""NumPy and Arrow helpers for vectorized batch processing within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_counts(cls, values: np.ndarray, counts: np.ndarray) -> "Ragged":
        """Build from flat values and row lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(counts, dtype=np.int64))))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build from an Arrow list column. Null lists become empty rows."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.from_counts(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from the bytes of an Arrow string or binary column. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The length of each row."""
        return self.offsets[1:] - self.offsets[:-1]

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.counts)

    def slice(self, start: int, stop: int) -> "Ragged":
        """Return the rows in `[start, stop)` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at the given indices."""
        starts = self.offsets[indices]
        counts = self.offsets[indices + 1] - starts
        return Ragged.from_counts(self.values[concat_ranges(starts, counts)], counts)

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Keep the values where `mask` is true, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with `operation` (default: sum). Empty rows reduce to 0."""
        non_empty = self.counts > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = is_run_start(values)
        is_first[self.offsets[:-1][self.counts > 0]] = True
        value_counts = np.diff(np.flatnonzero(is_first), append=len(values))
        return self.with_values(values).filter(is_first), value_counts

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column holding the bytes of each row."""
        offsets = self.offsets * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    stops = np.cumsum(counts, dtype=np.int64)
    indices = np.repeat(starts + counts - stops, counts)
    indices += np.arange(len(indices))
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose weight, excluding the last row, is at most `target_weight`."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    return pairwise(
        [
            *np.flatnonzero(is_run_start(prefix_sums // target_weight)).tolist(),
            len(weights),
        ]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` into tables of about `target_rows`, never splitting a key."""
    buffered: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        is_new_key = is_run_start(keys)
        is_new_key[0] = keys[0] != last_key
        boundaries = np.flatnonzero(is_new_key)
        offset = 0
        last_key = keys[-1]
        while (
            index := boundaries.searchsorted(
                offset + target_rows - sum(map(len, buffered))
            )
        ) < len(boundaries):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(offset, boundaries[index] - offset)]
            )
            buffered, offset = [], boundaries[index]
        buffered.append(batch.slice(offset))
    if buffered:
        yield pa.Table.from_batches(buffered)
