"""Compute word shingles and MinHash signatures for batches of texts.

One-permutation hashing (Li, Owen and Zhang 2012) hashes each shingle once and keeps the minimum hash per bin.
Optimal densification (Shrivastava 2017) fills the empty bins of short texts.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from skytally.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``min_percent``. The false
    negative rate is about ``miss_rate`` for pairs at that threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 64
    band_rows: int = 5
    miss_rate: float = 1e-5

    def spare_bands(self) -> int:
        """Return how many bands beyond the first a near-duplicate pair shares with confidence ``1 - miss_rate``."""
        p_band = (self.min_percent / 100) ** self.band_rows
        cdf = 0.0
        for n_shared in range(self.n_bands):
            cdf += (
                math.comb(self.n_bands, n_shared)
                * p_band**n_shared
                * (1 - p_band) ** (self.n_bands - n_shared)
            )
            if cdf > self.miss_rate:
                return max(n_shared - 1, 0)
        return self.n_bands - 1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the offsets delimiting each text's set.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with at least one but fewer than
    ``width`` words produces a single shingle of all its words.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    n_words = np.diff(word_offsets)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    rolling_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for step in range(width):
        rolling_hashes = (
            rolling_hashes * _MULTIPLIER + padded[step : step + len(rolling_hashes)]
        )
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = mix64(
        rolling_hashes[
            concat_ranges(word_offsets[:-1] + width * np.arange(len(counts)), counts)
        ]
    )

    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], np.searchsorted(
        np.flatnonzero(is_first_occurrence), offsets
    )


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return an ``n_bins`` signature per set. The per-bin collision probability equals the Jaccard similarity."""
    sizes = np.diff(offsets)
    # Bins are hash ranges and each set is sorted, so the first hash in a bin is its minimum.
    slots = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64) + np.repeat(
        n_bins * np.arange(len(sizes)), sizes
    )
    bin_starts = np.flatnonzero(run_start_mask(slots))
    signatures = np.zeros(len(sizes) * n_bins, np.uint64)
    is_filled = np.repeat(sizes == 0, n_bins)
    signatures[slots[bin_starts]], is_filled[slots[bin_starts]] = (
        hashes[bin_starts],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled)
    bins = empty_slots % n_bins
    for probe_offsets in _probe_offsets(n_bins):
        if not len(empty_slots):
            break
        probed_slots = empty_slots + probe_offsets[bins]
        signatures[empty_slots] = signatures[probed_slots]
        misses = np.flatnonzero(~is_filled[probed_slots])
        empty_slots = empty_slots[misses]
        bins = bins[misses]
    return signatures.reshape(len(sizes), n_bins)


def band_buckets(
    hashes: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return one row of LSH buckets per set, hashing each band's index with its portion of the signature."""
    signatures = minhash_signatures(
        hashes, offsets, similarity.n_bands * similarity.band_rows
    )
    buckets = np.arange(similarity.n_bands, dtype=np.uint64)
    for band_row in np.hsplit(signatures, similarity.band_rows):
        buckets = buckets * _MULTIPLIER + band_row
    return buckets.view(np.int64)


@cache
def _probe_offsets(n_bins: int) -> np.ndarray:
    """Return relative probe offsets, indexed by attempt and bin. Each bin has its own pseudorandom probe sequence."""
    priorities = mix64(
        np.arange(1, n_bins**2 + 1, dtype=np.uint64) * _MULTIPLIER
    ).reshape(n_bins, n_bins)
    return np.argsort(priorities, axis=0) - np.arange(n_bins)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per word and the offsets delimiting each text's words. Words are read eight bytes at a time."""
    data, offsets = text_bytes(texts)
    data = np.insert(data, np.append(offsets, np.full(8, len(data))), ord(" "))
    data |= (data - np.uint8(ord("A")) < 26) * np.uint8(32)
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.view(np.uint64) * _MULTIPLIER
    pending = slice(None)
    for step in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(step + 8 - lengths[pending], 0)
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + step] << excess_bits.view(np.uint64)
        )
        pending = np.flatnonzero(lengths > step + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
