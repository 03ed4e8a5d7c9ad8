"""A Huffman-shaped wavelet matrix (Claude, Navarro and Ordóñez 2015) that encodes one shard of token ids.

Plane ``d`` holds bit ``d`` of every token whose code is long enough. Between planes, the tokens are stably
partitioned by that bit, zeros first. Frequent tokens have short codes, so the total size is close to the entropy of
the tokens. Codes are assigned so that tokens whose code ends in a plane sort after all the others.
"""

import io
from collections import deque

import numpy as np

_BLOCK_WORDS = 8
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector supporting rank and select through a directory of cumulative popcounts per 512-bit block."""

    def __init__(self, words: np.ndarray, directory: np.ndarray, size: int):
        self.words = words
        self.directory = directory
        self.size = size
        self.n_zeros = size - int(directory[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        block_bytes = 8 * _BLOCK_WORDS
        words = (
            np.pad(packed, (0, block_bytes - len(packed) % block_bytes))
            .view("<u8")
            .reshape(-1, _BLOCK_WORDS)
        )
        return cls(
            words,
            np.append(0, np.bitwise_count(words).sum(axis=1).cumsum()).astype("<u4"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words.ravel()[positions // 64] >> (positions % 64).astype(np.uint64)
            & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, 64 * _BLOCK_WORDS)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masked = self.words[block] & (np.uint64(1) << mask_widths) - np.uint64(1)
        return self.directory[block] + np.bitwise_count(masked).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        ones = self.directory[:-1].astype(np.int64)
        block_ranks = ones if bit else 64 * _BLOCK_WORDS * np.arange(len(ones)) - ones
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.words[block] if bit else ~self.words[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        is_skipped = popcounts.cumsum(axis=1) <= (ranks - block_ranks[block])[:, None]
        remaining = ranks - block_ranks[block] - (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(ranks)), is_skipped.sum(axis=1)]
        positions = 64 * (_BLOCK_WORDS * block + is_skipped.sum(axis=1))
        for width in (32, 16, 8, 4, 2, 1):
            low_popcount = np.bitwise_count(word & np.uint64(2**width - 1))
            in_high_half = low_popcount <= remaining
            remaining = remaining - low_popcount * in_high_half
            positions = positions + width * in_high_half
            word = np.where(in_high_half, word >> width, word)
        return positions

    def follow(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions in this plane to positions in the next, given their bit values."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """A non-empty sequence of token ids that supports access, rank and select queries without decoding."""

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        depths: np.ndarray,
        planes: list[BitPlane],
    ):
        self._tokens = tokens
        self._counts = counts
        self._depths = depths
        self._planes = planes
        self._codes = np.zeros(len(tokens), np.int64)
        prefixes = np.zeros(1, np.int64)
        for depth in range(1, int(depths.max()) + 1):
            children = np.append(prefixes, prefixes | 1 << depth - 1)
            leaves = np.flatnonzero(depths == depth)
            prefixes, self._codes[leaves] = np.split(
                children, [len(children) - len(leaves)]
            )

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from an array of unsigned token ids."""
        n_ids = int(ids.max()) + 1
        counts = sum(
            np.bincount(chunk, minlength=n_ids)
            for chunk in _split_chunks(ids, 16 * _CHUNK_SIZE)
        )
        tokens = np.flatnonzero(counts).astype(np.min_scalar_type(n_ids - 1))
        matrix = cls(
            tokens,
            counts[tokens].astype("<u4"),
            _huffman_code_lengths(counts[tokens]),
            [],
        )
        ids, bit_by_token = ids.astype(tokens.dtype, copy=False), np.zeros(n_ids, bool)
        for depth in range(int(matrix._depths.max())):
            bit_by_token[tokens] = matrix._codes >> depth & 1
            chunks = _split_chunks(ids[: matrix._counts[matrix._depths > depth].sum()])
            bits = [bit_by_token.take(chunk) for chunk in chunks]
            matrix._planes.append(BitPlane.of(np.concatenate(bits)))
            zeros = [chunk.compress(~is_one) for chunk, is_one in zip(chunks, bits)]
            ids = np.concatenate(
                zeros + [chunk.compress(is_one) for chunk, is_one in zip(chunks, bits)]
            )
        return matrix

    @classmethod
    def from_bytes(cls, content: bytes) -> "WaveletMatrix":
        """Deserialize a matrix written by :meth:`to_bytes`."""
        buffer = io.BytesIO(content)
        tokens, counts, depths, sizes = (np.load(buffer) for _ in range(4))
        return cls(
            tokens,
            counts,
            depths,
            [BitPlane(np.load(buffer), np.load(buffer), int(size)) for size in sizes],
        )

    def to_bytes(self) -> bytes:
        """Serialize as NPY arrays: tokens, counts, code lengths, plane sizes, then each plane's bits and directory."""
        buffer = io.BytesIO()
        for array in (
            self._tokens,
            self._counts,
            self._depths,
            [plane.size for plane in self._planes],
        ):
            np.save(buffer, array)
        for plane in self._planes:
            np.save(buffer, plane.words)
            np.save(buffer, plane.directory)
        return buffer.getvalue()

    def __len__(self) -> int:
        return self._planes[0].size

    def decode(self) -> np.ndarray:
        """Decode all token ids by reversing the stable partitions from the last plane to the first."""
        ids = self._tokens[:0]
        for depth, plane in reversed(list(enumerate(self._planes, 1))):
            is_leaf = self._depths == depth
            partitioned = np.append(
                ids, np.repeat(self._tokens[is_leaf], self._counts[is_leaf])
            )
            sources = np.split(partitioned, [plane.n_zeros])
            ids = np.empty_like(partitioned)
            for chunk, is_one in zip(_split_chunks(ids), _split_chunks(plane.bits())):
                for bit, positions in enumerate(
                    (np.flatnonzero(~is_one), np.flatnonzero(is_one))
                ):
                    chunk[positions], sources[bit] = (
                        sources[bit][: len(positions)],
                        sources[bit][len(positions) :],
                    )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        ids = np.empty(len(positions), self._tokens.dtype)
        pending = np.arange(len(positions))
        for depth, plane in enumerate(self._planes, 1):
            positions = plane.follow(positions, plane.at(positions))
            next_plane_size = (
                self._planes[depth].size if depth < len(self._planes) else 0
            )
            is_leaf = self._depths == depth
            is_resolved = positions >= next_plane_size
            leaves = np.searchsorted(
                self._counts[is_leaf].cumsum(),
                positions[is_resolved] - next_plane_size,
                "right",
            )
            ids[pending[is_resolved]] = self._tokens[is_leaf][leaves]
            positions = positions[~is_resolved]
            pending = pending[~is_resolved]
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        path = self._path(token)
        positions = np.append(0, positions if path else np.zeros_like(positions))
        for plane, bit in path:
            positions = plane.follow(positions, bit)
        return positions[1:] - positions[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``token`` at each zero-based rank."""
        path = self._path(token)
        start = np.zeros(1, np.int64)
        for plane, bit in path:
            start = plane.follow(start, bit)
        positions = start + ranks
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the ``(plane, bit)`` pairs of the token's code, or an empty list if the token does not occur."""
        return [
            (plane, int(self._codes[index]) >> depth & 1)
            for index in np.flatnonzero(self._tokens == token)
            for depth, plane in enumerate(self._planes[: self._depths[index]])
        ]


def _split_chunks(values: np.ndarray, size: int = _CHUNK_SIZE) -> list[np.ndarray]:
    """Split an array into views small enough to fit in the CPU cache."""
    return [values[start : start + size] for start in range(0, len(values), size)]


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths (minimum 1) with the two-queue algorithm."""
    weights, parents = counts.tolist(), {}
    leaves = deque(np.argsort(counts, kind="stable").tolist())
    merged = deque()
    for node in range(len(counts), 2 * len(counts) - 1):
        weights.append(0)
        for _ in range(2):
            min_queue = (
                leaves
                if not merged or leaves and weights[leaves[0]] <= weights[merged[0]]
                else merged
            )
            parents[min_queue[0]] = node
            weights[node] += weights[min_queue.popleft()]
        merged.append(node)
    depths = [0] * len(weights)
    for node in range(len(weights) - 2, -1, -1):
        depths[node] = depths[parents[node]] + 1
    return np.maximum(depths[: len(counts)], 1).astype(np.uint8)
