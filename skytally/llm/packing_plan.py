"""Bin packing by linear grouping (Fernandez de la Vega and Lueker 1981), computed from a histogram of lengths.

Pieces of the same length are interchangeable and sequences with the same layout are planned together, so plan size
depends on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skytally.llm.arrays import lengths_to_offsets

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


class Placement(NamedTuple):
    """Maps pieces ``first_rank`` to ``stop_rank - 1`` of one length to consecutive sequences, starting at ``offset``."""

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(
    counts: np.ndarray, capacity: int, n_groups: int = 256
) -> list[Placement]:
    """Pack ``counts[length]`` pieces of each length from 1 to ``capacity``, aiming for the fewest sequences.

    Large pieces (over a quarter of the capacity) are sorted into ``n_groups`` groups of equal count and rounded up
    to their group's maximum length. A linear program chooses how often to use each combination of the rounded sizes,
    and the actual pieces are then assigned to those slots. Small pieces, and the few large ones left over from
    rounding down the LP solution, are placed by best-fit decreasing.
    """
    plan = _PackingPlan(capacity)
    lengths = np.arange(capacity + 1)
    large_offsets = lengths_to_offsets(
        np.where((4 * lengths > capacity) & (lengths < capacity), counts, 0)
    )
    if large_offsets[-1]:
        group_stops = np.unique(
            [
                -(-int(large_offsets[-1]) * group // n_groups)
                for group in range(1, n_groups + 1)
            ]
        )
        rounded_lengths = np.searchsorted(large_offsets, group_stops - 1, "right") - 1
        is_last_of_size = np.append(np.diff(rounded_lengths) > 0, True)
        sizes = rounded_lengths[is_last_of_size]
        size_stops = group_stops[is_last_of_size]
        min_sequences = counts[:capacity] @ lengths[:capacity] / capacity
        configurations = choose_configurations(
            sizes, np.diff(size_stops, prepend=0), capacity, min_sequences
        )
        for actual_lengths, n_sequences in _assign_actual_lengths(
            configurations, size_stops, large_offsets
        ):
            plan.open(actual_lengths, n_sequences)
    for length in range(capacity, 0, -1):
        plan.best_fit(length, int(counts[length]))
    return plan.placements


def choose_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, min_sequences: float
) -> list[tuple[list[int], int]]:
    """Return configurations of up to three indices into the ascending ``sizes``, each with its sequence count.

    Solves the linear program of Gilmore and Gomory (1961) by the revised simplex method with column generation, then
    rounds down, leaving fewer than one sequence per size uncovered. The pivot limit guards against cycling. Every
    basis is feasible, so hitting the limit may use extra sequences but never drops a piece.

    Optimisation stops at ``min_sequences``, the lower bound given by the total token count. Going further would
    save no sequences and would fragment the free space into gaps too short for the small pieces.
    """
    basis = [[index] for index in range(len(sizes))]
    basis_inverse, solution = np.eye(len(sizes)), demands.astype(float)
    # Index 0 of the padded sizes represents an empty slot, and -1 marks a pair that already exceeds the capacity.
    padded_sizes = np.append(0, sizes)
    max_third_index = (
        np.searchsorted(
            padded_sizes, capacity - np.add.outer(padded_sizes, padded_sizes), "right"
        )
        - 1
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        duals = np.append(0, basis_inverse.sum(axis=0))
        dual_sums = (
            np.add.outer(duals, duals)
            + np.append(np.maximum.accumulate(duals), -np.inf)[max_third_index]
        )
        first, second = np.unravel_index(dual_sums.argmax(), dual_sums.shape)
        if (
            dual_sums[first, second] <= 1 + _TOLERANCE
            or solution.sum() <= min_sequences
        ):
            break
        third = duals[: max_third_index[first, second] + 1].argmax()
        entering = [int(index) - 1 for index in (first, second, third) if index]
        direction = basis_inverse[:, entering].sum(axis=1)
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            (solution[candidate_rows] / direction[candidate_rows]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - step * direction, 0)
        basis_inverse[leaving], solution[leaving], basis[leaving] = (
            pivot_row,
            step,
            entering,
        )
    return [
        (size_indices, int(count + _TOLERANCE))
        for size_indices, count in zip(basis, solution)
    ]


def _assign_actual_lengths(
    configurations: list[tuple[list[int], int]],
    size_stops: np.ndarray,
    large_offsets: np.ndarray,
) -> Iterator[tuple[list[int], int]]:
    """Yield the actual piece lengths and the sequence count for each run of sequences with the same layout.

    Large pieces are indexed in length order. ``large_offsets`` holds the start index of each length, and
    ``size_stops`` the exclusive end index of each rounded size.
    """
    next_piece = np.append(0, size_stops[:-1])
    for size_indices, n_sequences in configurations:
        slot_ranges = []
        for size_index in size_indices:
            start = next_piece[size_index]
            next_piece[size_index] = min(start + n_sequences, size_stops[size_index])
            slot_ranges.append((start, next_piece[size_index]))
        boundaries = np.unique(
            [np.clip(large_offsets, start, stop) - start for start, stop in slot_ranges]
        )
        for run_start, run_stop in zip(boundaries, boundaries[1:]):
            piece_indices = [
                start + run_start
                for start, stop in slot_ranges
                if start + run_start < stop
            ]
            yield (
                np.searchsorted(large_offsets, piece_indices, "right") - 1
            ).tolist(), int(run_stop - run_start)


class _PackingPlan:
    """Tracks placements and runs of consecutive sequences with the same free space."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._placed = [0] * (capacity + 1)
        self._n_sequences = 0
        self._runs: list[tuple[int, int, int]] = []

    def open(self, lengths: list[int], n_sequences: int) -> None:
        """Open new sequences that each hold one piece of every given length."""
        free_space = self._capacity
        for length in lengths:
            self._place(length, self._n_sequences, n_sequences, 1, free_space)
            free_space -= length
        insort(self._runs, (free_space, self._n_sequences, n_sequences))
        self._n_sequences += n_sequences

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Assign each unplaced piece of the given length to the sequence with the least free space that fits it."""
        while n_remaining := n_pieces - self._placed[length]:
            run_index = bisect_left(self._runs, (length,))
            if run_index == len(self._runs):
                self.open([], -(-n_remaining // (self._capacity // length)))
            free_space, first_sequence, n_sequences = self._runs.pop(run_index)
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            self._place(length, first_sequence, n_filled, per_sequence, free_space)
            insort(
                self._runs,
                (free_space - per_sequence * length, first_sequence, n_filled),
            )
            if n_filled < n_sequences:
                insort(
                    self._runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )

    def _place(
        self,
        length: int,
        first_sequence: int,
        n_sequences: int,
        per_sequence: int,
        free_space: int,
    ) -> None:
        first_rank = self._placed[length]
        self._placed[length] += n_sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                first_rank,
                self._placed[length],
                first_sequence,
                per_sequence,
                self._capacity - free_space,
            )
        )
