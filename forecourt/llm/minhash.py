"""Shingle sets and their compact representations: MinHash signatures, band keys, odd sketches."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import GOLDEN, Ragged, mix64, is_run_start, concat_ranges
from forecourt.llm.texts import lower_ascii

# Prune a pair only if its sketch distance is this many standard deviations beyond the threshold.
_SKETCH_MARGIN = 5.0


def characters(texts: Ragged) -> Ragged:
    """Return the code points of each text, with A-Z lowercased."""
    utf32 = lower_ascii(texts).values.tobytes().decode().encode("utf-32-le")
    continuations = np.flatnonzero(texts.values & 0xC0 == 0x80)
    offsets = texts.offsets - np.searchsorted(continuations, texts.offsets)
    return Ragged(np.frombuffer(utf32, "<u4").astype(np.uint64), offsets)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Each text is represented as a set of shingles of `width` consecutive `units`, such as words or
    characters. Two texts are near duplicates if their Jaccard similarity is at least `percent`.
    Each band has `band_rows` MinHash samples, and the number of bands is chosen so that the false
    negative rate at the threshold is at most `miss_rate`. It is far lower for more similar pairs.
    """

    units: Callable[[Ragged], Ragged]
    width: int
    percent: int
    band_rows: int
    miss_rate: float
    sketch_samples: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "need 0 < percent <= 100, width >= 1 and 0 < miss_rate < 1"
            )
        if self.sketch_samples < 32 or self.sketch_samples % 32:
            raise ValueError("sketch_samples must be a positive multiple of 32")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet `miss_rate`."""
        p_band_miss = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(p_band_miss))
            if p_band_miss
            else 1
        )

    @property
    def sketch_bits(self) -> int:
        """The size of an odd sketch in bits."""
        return 2 * self.sketch_samples

    @property
    def max_sketch_distance(self) -> int:
        """The largest plausible Hamming distance between the sketches of near duplicates.

        Each mismatched sample flips one bit in each sketch, and two flips of the same bit cancel.
        """
        similarity = self.percent / 100
        bits = self.sketch_bits
        flips = 2 * self.sketch_samples * (1 - similarity)
        parity_bias = math.exp(-2 * flips / bits)
        sampling_variance = 2 * flips * similarity * parity_bias**2
        collision_variance = bits / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(bits / 2 * (1 - parity_bias) + _SKETCH_MARGIN * stddev)

    def shingles(self, texts: Ragged) -> Ragged:
        """Return the 64-bit hashes of each text's shingles, in order and including duplicates.

        A text with fewer than `width` units has one shingle, and a text without units has none.
        """
        units = self.units(texts)
        padding = np.where(
            units.counts > 0, np.maximum(self.width - units.counts, 0), 0
        )
        if padding.any():
            padded = np.insert(
                units.values, np.repeat(units.offsets[1:], padding), GOLDEN
            )
            units = Ragged.from_counts(padded, units.counts + padding)
        hashes = units.values.copy()
        for step in range(1, self.width):
            hashes *= GOLDEN
            hashes[:-step] += units.values[step:]
        num_partial = np.minimum(units.counts, self.width - 1)
        is_complete = np.ones(len(hashes), bool)
        is_complete[concat_ranges(units.offsets[1:] - num_partial, num_partial)] = False
        hashes = hashes[is_complete]
        hashes *= GOLDEN
        hashes ^= hashes >> 32
        return Ragged.from_counts(hashes, units.counts - num_partial)

    def sets(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles."""
        return self.shingles(texts).tally()[0]

    def band_keys(self, texts: Ragged) -> Ragged:
        """Return one LSH key per band for each text that has shingles."""
        shingles = self.shingles(texts)
        signatures = _minhash_signatures(shingles, self.bands * self.band_rows)
        keys = mix64(np.arange(self.bands))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return Ragged.from_counts(keys.ravel(), self.bands * (shingles.counts > 0))

    def odd_sketches(self, shingles: Ragged) -> np.ndarray:
        """Return the odd sketch of each non-empty set as a row of bytes.

        MinHash samples are hashed to bit positions, and each bit stores the parity of its count.
        Matching samples cancel in the XOR of two sketches, so all bits measure the difference.
        See Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities" (2014).
        """
        samples = _minhash_signatures(shingles, self.sketch_samples)
        indexed_samples = samples + (
            np.arange(self.sketch_samples, dtype=np.uint64) << 32
        )
        bit_indices = (mix64(indexed_samples) % np.uint64(self.sketch_bits)).view(
            np.int64
        )
        bit_indices += self.sketch_bits * np.arange(len(samples))[:, None]
        counts = np.bincount(
            bit_indices.ravel("K"), minlength=self.sketch_bits * len(samples)
        )
        return np.packbits(counts.astype(np.uint8) & 1).reshape(
            len(samples), self.sketch_bits // 8
        )


def _minhash_signatures(shingles: Ragged, num_perm: int) -> np.ndarray:
    """Return one row per non-empty set, with its minimum under each of `num_perm` permutations."""
    hashes = shingles.values.astype(np.uint32)
    starts = shingles.offsets[:-1][shingles.counts > 0]
    signatures = np.empty((num_perm, len(starts)), np.uint32)
    permuted = np.empty_like(hashes)
    for multiplier, min_hashes in zip(
        mix64(np.arange(num_perm)).astype(np.uint32) | 1, signatures
    ):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=min_hashes
        )
    return signatures.T


def sketch_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between odd sketches."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for word in np.ascontiguousarray(sketches.view(np.uint64).T):
        distances += np.bitwise_count(word[:, None] ^ word)
    return distances


def intersection_sizes(sets: Ragged, cells_at_once: int = 1 << 22) -> np.ndarray:
    """Return the exact intersection size of every pair of sets."""
    order = np.argsort(sets.values)
    is_first = is_run_start(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.owners()[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int32)
    block_width = max(1, cells_at_once // len(sets))
    for start in range(0, int(columns.max(initial=-1)) + 1, block_width):
        block = slice(*columns.searchsorted((start, start + block_width)))
        incidence = np.zeros((len(sets), columns[block][-1] + 1 - start), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(sizes, sets.counts)
    return sizes
