"""Build a string collection's Burrows-Wheeler transform, LCP and suffix array column by column.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Round j inserts each string's suffix of length j. The arrays are stored
in files, which each round reads and writes in one sequential pass; memory holds only the strings,
one page of the arrays and the updates for the next round.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from forecourt.llm.arrays import Ragged

# Start-of-string sentinel in the BWT. This byte never occurs in valid UTF-8.
START = 0xFF
PAGE_ROWS = 1 << 16


@dataclass(frozen=True)
class _RoundUpdates:
    """The inserts and updates that one round applies to the arrays, sorted by output row.

    Each entry of `rows` gets a new `lcp`. `strings` holds the index of the source string for an
    inserted row, or -1 for an existing row.
    """

    rows: np.ndarray
    lcp: np.ndarray
    strings: np.ndarray


class _NextRoundPlanner:
    """Scans a round's pages in order and computes the updates for the next round.

    The row of suffix cS is the number of smaller symbols in the BWT plus the occurrences of c
    before the row of S (LF mapping). Its LCP with its predecessor is one more than the minimum LCP
    since the previous occurrence of c.
    """

    def __init__(self, lcp_type: np.dtype) -> None:
        self._seen = np.zeros(START, np.int64)
        self._least_since = np.full(START, -1, lcp_type)
        self._found: list[tuple[np.ndarray, ...]] = []

    def read(
        self,
        bwt: np.ndarray,
        lcp: np.ndarray,
        new_rows: np.ndarray,
        string_ids: np.ndarray,
    ):
        """Process a page in which `new_rows` were just inserted for `string_ids`."""
        order = np.argsort(bwt, kind="stable")
        symbol_offsets = np.searchsorted(
            bwt, np.arange(START + 1, dtype=np.uint8), sorter=order
        )
        page_symbols = np.flatnonzero(np.diff(symbol_offsets))
        string_id_by_row = np.full(len(bwt), -1, np.int32)
        string_id_by_row[new_rows] = string_ids

        # An insert also updates its successor, which may be the symbol's first row on a later page.
        is_extended = (string_id_by_row >= 0).take(order[: symbol_offsets[START]])
        needs_update = is_extended.copy()
        needs_update[1:] |= is_extended[:-1]
        needs_update[symbol_offsets[page_symbols]] = True
        positions = np.flatnonzero(needs_update)
        rows = order[positions]
        symbols = bwt[rows]
        range_starts = order[positions - 1] + 1
        first_indices = np.searchsorted(positions, symbol_offsets[page_symbols])
        range_starts[first_indices] = 0

        range_min = _RangeMinTable(lcp)
        min_lcp = range_min.between(range_starts, rows)
        min_lcp[first_indices] = np.minimum(
            min_lcp[first_indices], self._least_since[page_symbols]
        )
        ranks = positions + (self._seen - symbol_offsets[:START]).take(symbols)
        self._found.append((symbols, ranks, min_lcp + 1, string_id_by_row[rows]))

        self._seen += np.diff(symbol_offsets)
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        self._least_since[page_symbols] = range_min.between(
            order[symbol_offsets[page_symbols + 1] - 1] + 1, len(lcp)
        )

    def changes(self, string_count: int) -> _RoundUpdates:
        """Return the next round's updates. Call this only after all pages have been read."""
        symbols, ranks, lcp, string_ids = map(np.concatenate, zip(*self._found))
        first_rows = string_count + np.cumsum(self._seen) - self._seen
        order = np.argsort(symbols, kind="stable")
        return _RoundUpdates(
            (first_rows.take(symbols) + ranks)[order], lcp[order], string_ids[order]
        )


class _RangeMinTable:
    """A sparse table for range minimum queries, with a max-value sentinel after the values."""

    def __init__(self, values: np.ndarray) -> None:
        self._width = len(values) + 1
        table = np.empty((self._width.bit_length(), self._width), values.dtype)
        table[0, :-1], table[0, -1] = values, np.iinfo(values.dtype).max
        for level in range(1, len(table)):
            half = 1 << (level - 1)
            np.minimum(
                table[level - 1, :-half],
                table[level - 1, half:],
                out=table[level, :-half],
            )
        self._table = table.ravel()

    def between(self, first: np.ndarray, last: np.ndarray | int) -> np.ndarray:
        """Return the minimum of each inclusive range `[first, last]`."""
        levels = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        base = levels * self._width
        return np.minimum(
            self._table[base + first], self._table[base + last + 1 - (1 << levels)]
        )


@contextmanager
def _temp_directory(parent_uri: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory unique to this task attempt, and delete it on exit."""
    filesystem, parent = fs.FileSystem.from_uri(
        parent_uri.replace("s3a://", "s3://", 1)
    )
    path = f"{parent}/collection-{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)


def sorted_suffixes(
    strings: Ragged, min_length: int, scratch_uri: str, page_rows: int = PAGE_ROWS
) -> Iterator[dict[str, np.ndarray]]:
    """Yield pages of all suffixes of `strings` in sorted order, breaking ties by string index.

    - `bwt`: the byte before the suffix, or `START`.
    - `lcp`: the length of the longest common prefix with the previous row.
    - `origin`: the suffix's offset in `strings.values`, or -1 if it is under `min_length` bytes.

    At least one string must have `min_length` bytes or more. Temporary files are written under
    `scratch_uri`.
    """
    lengths = strings.counts
    max_length = int(strings.counts.max())
    lcp_type = np.min_scalar_type(-max_length - 2)
    origin_type = np.min_scalar_type(-len(strings.values) - 1)
    all_string_ids = np.arange(len(strings))
    updates = _RoundUpdates(
        all_string_ids, np.zeros(len(strings), lcp_type), all_string_ids
    )
    row_count, stored_cols = 0, []
    with _temp_directory(scratch_uri) as temp_dir:
        for length in range(max_length + 1):
            is_insert = updates.strings >= 0
            rows, string_ids = updates.rows[is_insert], updates.strings[is_insert]
            origins = strings.offsets[1:].take(string_ids) - length
            preceding_bytes = strings.values.take(origins - 1)
            preceding_bytes[lengths.take(string_ids) == length] = START
            columns = {"bwt": preceding_bytes, "lcp": updates.lcp[is_insert]}
            if length >= min_length:
                columns["origin"] = origins.astype(origin_type)
            row_count += len(rows)

            planner = _NextRoundPlanner(lcp_type)
            with ExitStack() as stack:
                enter = stack.enter_context
                readers = {
                    n: enter(temp_dir.open_input_stream(f"{n}-{length - 1}"))
                    for n in stored_cols
                }
                writers = {
                    n: enter(temp_dir.open_output_stream(f"{n}-{length}"))
                    for n in columns
                }
                for page_start in range(0, row_count, page_rows):
                    bounds = (page_start, min(page_start + page_rows, row_count))
                    insert_slice = slice(*rows.searchsorted(bounds))
                    new_rows = rows[insert_slice] - page_start
                    new_values = {
                        name: values[insert_slice] for name, values in columns.items()
                    }
                    page = _merge(readers, new_values, new_rows, bounds[1] - page_start)
                    update_slice = slice(*updates.rows.searchsorted(bounds))
                    page["lcp"][updates.rows[update_slice] - page_start] = updates.lcp[
                        update_slice
                    ]
                    if length == max_length:
                        yield page
                        continue
                    for name, values in page.items():
                        writers[name].write(values)
                    planner.read(
                        page["bwt"], page["lcp"], new_rows, string_ids[insert_slice]
                    )
            for name in stored_cols:
                temp_dir.delete_file(f"{name}-{length - 1}")
            if length < max_length:
                updates, stored_cols = planner.changes(len(strings)), list(columns)


def _merge(
    readers: dict, new_values: dict[str, np.ndarray], new_rows: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    """Build a page with `new_values` at `new_rows`, filling the remaining rows from `readers`."""
    is_existing = np.ones(size, bool)
    is_existing[new_rows] = False
    page = {}
    for name, values in new_values.items():
        page[name] = column = np.empty(size, values.dtype)
        if name in readers:
            chunk = readers[name].read((size - len(new_rows)) * values.itemsize)
            column[is_existing] = np.frombuffer(chunk, values.dtype)
        elif name == "origin":
            column.fill(-1)
        column[new_rows] = values
    return page
