"""Vectorized NumPy helpers for text in Arrow batches that avoid creating a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their n + 1 boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a zero-copy Arrow binary array."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``n_bytes`` of ``text``, counting ``row_bytes`` of overhead per row."""
    for batch in batches:
        for row_slice in chunk_slices(
            np.diff(text_bytes(batch["text"])[1]) + row_bytes, n_bytes
        ):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SubstringHashes:
    """Karp-Rabin hashes modulo 2**64 for arbitrary substrings of a byte array, using one prefix-sum pass.

    Substrings of a thousand bytes or more are vulnerable to crafted collisions, so use a different hash for those.
    """

    def __init__(self, data: np.ndarray):
        powers, self._inverse_powers = _powers(max(18, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash of each ``data[start:stop]``."""
        polynomial = (self._sums[stops] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix64(mix64(polynomial) + (stops - starts).astype(np.uint64))

    def of_windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` bytes. Only the high bits are well mixed."""
        return (self._sums[width:] - self._sums[:-width]) * self._inverse_powers[
            : len(self._sums) - width
        ]


@lru_cache(maxsize=1)
def _powers(log_count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(1 << log_count, _BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(1 << log_count, pow(_BASE, -1, 2**64), np.uint64)
    )
    return powers * np.uint64(_BASE), inverse_powers
