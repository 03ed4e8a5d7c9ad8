"""External-memory construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox,
Garofalo, Rosone and Sciortino (2016). Each iteration processes one column, inserting one more suffix per string. It
reads the previous iteration's BWT and LCP files in a single sequential pass and writes the next pair, holding only
one block and a few integers per string in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from skytally.llm.arrays import lengths_to_offsets


class CollectionIndex(NamedTuple):
    """Index over the sorted suffixes of a string collection. A row is a suffix's rank; empty suffixes sort first.

    ``bwt`` holds the symbol preceding each suffix, ``lcp`` the length of its common prefix with the previous row,
    and ``whole_rows`` the row of each full string, which has no preceding symbol.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    whole_rows: np.ndarray

    def suffix_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return the inverse suffix array for the ``counts[i]`` longest suffixes of each string i, concatenated."""
        symbol_rows = np.delete(
            np.arange(len(self.bwt), dtype=np.int32), self.whole_rows
        )
        next_suffix_rows = symbol_rows[np.argsort(self.bwt[symbol_rows], kind="stable")]
        offsets = lengths_to_offsets(counts)
        rows = np.empty(offsets[-1], np.int32)
        rows[offsets[:-1][counts > 0]] = self.whole_rows[counts > 0]
        for step in range(1, counts.max(initial=0)):
            positions = offsets[:-1][counts > step] + step
            rows[positions] = next_suffix_rows[rows[positions - 1] - len(counts)]
        return rows


class _Insertions(NamedTuple):
    """Suffixes to insert in one iteration, sorted by row, with their LCP values against the previous and next rows."""

    strings: np.ndarray
    rows: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


@contextmanager
def work_files(folder: str) -> Iterator[fs.FileSystem]:
    """Yield a file system rooted at a temporary directory under the given path or URI, and delete it on exit."""
    file_system, parent = fs.FileSystem.from_uri(folder)
    temp_dir = f"{parent}/bwt-{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, file_system)
    finally:
        file_system.delete_dir(temp_dir)


def index_collection(
    data: np.ndarray,
    offsets: np.ndarray,
    work_fs: fs.FileSystem,
    block_rows: int = 1 << 17,
) -> CollectionIndex:
    """Index the byte strings delimited by ``offsets``, processing columns from right to left."""
    lengths = np.diff(offsets)
    max_length = int(lengths.max())
    dtypes = {"bwt": np.dtype(np.uint8), "lcp": np.min_scalar_type(max_length)}
    inserts = _Insertions(*np.zeros((4, 0), np.int64))
    n_rows = 0
    for name in dtypes:
        work_fs.open_output_stream(f"{name}-{max_length + 1}").close()

    for column in range(max_length, -1, -1):
        inserts = _add_empty_suffixes(inserts, np.flatnonzero(lengths == column))
        n_rows += len(inserts.rows)
        symbols = (
            data[offsets[inserts.strings] + column - 1]
            if column
            else np.zeros(len(inserts.rows), np.uint8)
        )
        builder = _InsertionBuilder(inserts, symbols)
        with ExitStack() as stack:
            sources = [
                stack.enter_context(work_fs.open_input_stream(f"{name}-{column + 1}"))
                for name in dtypes
            ]
            sinks = [
                stack.enter_context(work_fs.open_output_stream(f"{name}-{column}"))
                for name in dtypes
            ]
            for start in range(0, n_rows, block_rows):
                stop = min(start + block_rows, n_rows)
                in_block = slice(*np.searchsorted(inserts.rows, [start, stop]))
                successor_in_block = slice(
                    *np.searchsorted(inserts.rows, [start - 1, stop - 1])
                )
                positions = inserts.rows[in_block] - start
                is_old = np.ones(stop - start, bool)
                is_old[positions] = False
                bwt, lcp = blocks = [
                    np.empty(stop - start, dtype) for dtype in dtypes.values()
                ]
                for block, source in zip(blocks, sources):
                    block[is_old] = np.frombuffer(
                        source.read((len(block) - len(positions)) * block.itemsize),
                        block.dtype,
                    )
                lcp[inserts.rows[successor_in_block] + 1 - start] = inserts.lcp_below[
                    successor_in_block
                ]
                bwt[positions], lcp[positions] = (
                    symbols[in_block],
                    inserts.lcp_above[in_block],
                )
                for block, sink in zip(blocks, sinks):
                    sink.write(block)
                builder.scan(bwt, lcp, ~is_old, in_block)
        for name in dtypes:
            work_fs.delete_file(f"{name}-{column + 1}")
        inserts = builder.result() if column else inserts

    arrays = []
    for name, dtype in dtypes.items():
        with work_fs.open_input_stream(f"{name}-0") as source:
            arrays.append(np.frombuffer(source.read(), dtype))
        work_fs.delete_file(f"{name}-0")
    return CollectionIndex(*arrays, inserts.rows[np.argsort(inserts.strings)])


def _add_empty_suffixes(inserts: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add the empty suffixes of the strings that end at this column, after the existing empty suffixes."""
    zero_lcp = np.zeros(len(string_ids), np.int64)
    empty_suffixes = _Insertions(
        string_ids, len(inserts.rows) + np.arange(len(string_ids)), zero_lcp, zero_lcp
    )
    return _Insertions(
        *map(
            np.append,
            empty_suffixes,
            inserts._replace(rows=inserts.rows + len(string_ids)),
        )
    )


class _InsertionBuilder:
    """Computes the next iteration's insertions while streaming the current iteration's blocks.

    Prepending symbol c to a suffix places it after all empty suffixes, all suffixes starting with a smaller symbol,
    and one suffix per earlier c in the BWT (LF mapping). Its LCP with a neighbour that also starts with c is one
    plus the minimum LCP between the two occurrences of c.
    """

    def __init__(self, inserts: _Insertions, symbols: np.ndarray):
        self._strings = inserts.strings
        self._symbols = symbols
        self._ranks, self._least_above, self._least_below = np.full(
            (3, len(symbols)), -1
        )
        self._counts = np.zeros(256, np.int64)
        # Per symbol: the minimum LCP since its last occurrence, and the pending insertion at that occurrence, if any.
        self._least_since, self._waiting = np.full((2, 256), -1)

    def scan(
        self, bwt: np.ndarray, lcp: np.ndarray, is_new: np.ndarray, in_block: slice
    ) -> None:
        """Update ranks and LCP minima from the next block. ``in_block`` selects the insertions it contains."""
        order = np.argsort(bwt, kind="stable")
        bounds = np.append(
            np.searchsorted(bwt, np.arange(256, dtype=np.uint8), sorter=order), len(bwt)
        )
        block_symbols = np.flatnonzero(np.diff(bounds))
        lcp = np.append(lcp, lcp.dtype.type(np.iinfo(lcp.dtype).max))

        resolved_symbols = block_symbols[self._waiting[block_symbols] >= 0]
        prefix_min = _range_minima(
            lcp, np.zeros_like(resolved_symbols), order[bounds[resolved_symbols]]
        )
        self._least_below[self._waiting[resolved_symbols]] = np.minimum(
            self._least_since[resolved_symbols], prefix_min
        )
        self._waiting[resolved_symbols] = -1

        insert_ids = in_block.start + np.argsort(self._symbols[in_block], kind="stable")
        symbols = self._symbols[insert_ids].astype(np.intp)
        sorted_positions = np.flatnonzero(is_new.take(order))
        is_first = sorted_positions == bounds[symbols]
        is_last = sorted_positions == bounds[symbols + 1] - 1
        prev_pos, positions, next_pos = (
            order.take(sorted_positions + step, mode="clip") for step in (-1, 0, 1)
        )
        lcp_above = _range_minima(lcp, np.where(is_first, 0, prev_pos + 1), positions)
        lcp_below = _range_minima(
            lcp, positions + 1, np.where(is_last, positions + 1, next_pos)
        )
        self._ranks[insert_ids] = (
            self._counts[symbols] + sorted_positions - bounds[symbols]
        )
        self._least_above[insert_ids] = np.where(
            is_first, np.minimum(lcp_above, self._least_since[symbols]), lcp_above
        )
        self._least_below[insert_ids] = np.where(is_last, -1, lcp_below)
        self._waiting[symbols[is_last]] = insert_ids[is_last]

        self._counts += np.diff(bounds)
        self._least_since = np.minimum(self._least_since, lcp.min())
        tail_starts = order[bounds[block_symbols + 1] - 1] + 1
        self._least_since[block_symbols] = _range_minima(
            lcp, tail_starts, np.maximum(tail_starts, len(bwt) - 1)
        )

    def result(self) -> _Insertions:
        """Return the insertions for the suffixes extended by one symbol. Call after scanning all blocks."""
        rows = (
            len(self._symbols)
            + lengths_to_offsets(self._counts)[self._symbols]
            + self._ranks
        )
        order = np.argsort(self._symbols, kind="stable")
        columns = self._strings, rows, self._least_above + 1, self._least_below + 1
        return _Insertions(*(column[order] for column in columns))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range. The last value is a sentinel, used only by ranges starting at it."""
    # reduceat also reduces the gaps between ranges; sorting by descending start keeps those gaps empty.
    order = np.argsort(-starts)
    bounds = np.column_stack(
        [starts[order], np.minimum(ends[order] + 1, len(values) - 1)]
    )
    minima = np.empty(len(order), np.int64)
    minima[order] = np.minimum.reduceat(values, bounds.ravel())[::2]
    return minima
