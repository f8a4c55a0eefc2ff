"""Vectorized word splitting and hashing on batches of UTF-8 encoded text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import GOLDEN, Ragged, mix64, chunk_by_weight, concat_ranges

# Word delimiters: space and the ASCII range from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ROW_OVERHEAD = 64


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield (rows, text bytes) in blocks of about `block_bytes`, without splitting any text."""
    for batch in filter(len, batches):
        texts = Ragged.from_binary(batch[column])
        for start, stop in chunk_by_weight(texts.counts + _ROW_OVERHEAD, block_bytes):
            yield batch.slice(start, stop - start), texts.slice(start, stop)


def in_range(values: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the unsigned values between characters `first` and `last`, inclusive."""
    return values - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(values: np.ndarray) -> np.ndarray:
    """Return a mask of the `WHITE_SPACE` bytes."""
    return (values == ord(" ")) | in_range(values, "\t", "\r")


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    is_upper = in_range(texts.values, "A", "Z").view(np.uint8)
    return texts.with_values(texts.values + is_upper * np.uint8(ord("a") - ord("A")))


def find_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Find runs of True in `mask`. Return their offsets in `texts.values`, by text, and lengths."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    ends = np.flatnonzero(mask & ~continues[1:])
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends + 1 - starts


def find_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets and lengths of words delimited by `WHITE_SPACE`."""
    return find_runs(texts, ~is_space(texts.values))


def hash_runs(texts: Ragged, starts: Ragged, lengths: np.ndarray) -> Ragged:
    """Compute a 64-bit hash over all bytes of each run, eight bytes at a time."""
    padded = np.concatenate((texts.values, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN)

    hashes = hash_chunks(starts.values, lengths)
    long_runs = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_runs] - 1) // 8
    run_idx = np.repeat(long_runs, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        run_idx,
        hash_chunks(starts.values[run_idx] + offsets, lengths[run_idx] - offsets),
    )
    return starts.with_values(hashes)


def word_hashes(texts: Ragged) -> Ragged:
    """Hash the words of each text after lowercasing A-Z."""
    return hash_runs(lower_ascii(texts), *find_words(texts))
