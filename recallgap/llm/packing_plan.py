"""Plan sequence packing from a length histogram, whose size is independent of the corpus.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021): enumerate
the patterns of up to three lengths that fill a sequence, and fit their repeat counts by
non-negative least squares (NNLS). Pieces left after rounding are packed by best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Stop once no pattern's residual exceeds this many pieces, as rounding would undo further gains.
_TOLERANCE = 0.1
_MAX_ITERATIONS_PER_LENGTH = 10
# Offsets added to the repeat counts before rounding down, each giving one candidate plan. Lowering
# the counts leaves short pieces available to fill the last gaps.
_ROUNDING_SHIFTS = (0.5, 0.0, -1.0, -4.0, -16.0)


class Placement(NamedTuple):
    """An assignment of `each` pieces of one size to each of `sequences` consecutive sequences."""

    size: int
    first_sequence: int
    sequences: int
    each: int


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all ascending triples of observed sizes that fill a sequence. 0 marks an empty slot."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    sizes = np.flatnonzero(is_present)
    smallest, middle = (sizes[indices] for indices in np.triu_indices(len(sizes)))
    triples = np.column_stack([smallest, middle, capacity - smallest - middle])
    triples = triples[triples[:, 2] >= middle]
    return triples[is_present[triples[:, 2]]]


def compute_usage_histogram(
    patterns: np.ndarray, repeats: np.ndarray, capacity: int
) -> np.ndarray:
    """Count the pieces of each size that the patterns use at the given repeat counts."""
    usage = np.bincount(patterns.ravel(), np.repeat(repeats, 3), capacity + 1)
    usage[0] = 0
    return usage


class _ActiveSet:
    """Least-squares solution over the active patterns, updated as patterns are added or removed.

    With A the active patterns' piece counts, `_factor.T @ _factor` is the inverse of `A.T @ A`.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._factor = np.zeros((capacity + 1, capacity + 1))
        self.patterns = np.empty((0, 3), np.int64)
        self.fit = np.empty(0)

    def add(self, pattern: np.ndarray, gradient: float) -> None:
        n_active = len(self.fit)
        column = compute_usage_histogram(pattern, np.ones(1), self._capacity)
        dot_products = column[self.patterns].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        projection = self._factor[:n_active, nonzero] @ dot_products[nonzero]
        schur_complement = column @ column - projection @ projection
        direction = np.append(-(projection @ self._factor[:n_active, :n_active]), 1)
        self._factor[:n_active, n_active] = 0
        self._factor[n_active, : n_active + 1] = direction / np.sqrt(schur_complement)
        self.patterns = np.vstack([self.patterns, pattern])
        self.fit = np.append(self.fit, 0) + direction * gradient / schur_complement

    def remove(self, index: int) -> np.ndarray:
        """Remove the pattern at `index` and return the previous indices of the remaining ones."""
        n_active = len(self.fit)
        factor = self._factor[:n_active, :n_active]
        reflector = factor[:, index].copy()
        inverse_row = reflector @ factor
        fit = self.fit - inverse_row * self.fit[index] / inverse_row[index]
        # A Householder reflection zeroes the pattern's column everywhere except in the last row.
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] += signed_norm
        factor -= np.outer(
            2 * reflector / (reflector @ reflector),
            inverse_row + signed_norm * factor[-1],
        )
        factor[:, index] = factor[:, -1]
        remaining = np.where(
            np.arange(n_active - 1) == index, n_active - 1, np.arange(n_active - 1)
        )
        self.patterns, self.fit = self.patterns[remaining], fit[remaining]
        return remaining


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select patterns and fit their repeat counts with the Lawson-Hanson active-set method.

    The solution uses no more patterns than there are sizes, so rounding affects only that many
    counts.
    """
    capacity = len(histogram) - 1
    active = _ActiveSet(capacity)
    repeats = np.empty(0)
    sizes_by_slot = patterns.T.copy()
    for _ in range(_MAX_ITERATIONS_PER_LENGTH * capacity):
        residual = histogram - compute_usage_histogram(
            active.patterns, repeats, capacity
        )
        gradients = sum(residual.take(sizes) for sizes in sizes_by_slot)
        if gradients.max(initial=0) <= _TOLERANCE:
            break
        active.add(patterns[gradients.argmax()], gradients.max())
        repeats = np.append(repeats, 0)
        while len(negative := np.flatnonzero(active.fit < 0)):
            step_sizes = repeats[negative] / (repeats[negative] - active.fit[negative])
            repeats = np.maximum(repeats + step_sizes.min() * (active.fit - repeats), 0)
            repeats = repeats[active.remove(negative[step_sizes.argmin()])]
        repeats = active.fit
    return active.patterns, repeats


def best_fit_decreasing(
    histogram: np.ndarray, next_sequence: int = 0
) -> Iterator[Placement]:
    """Pack pieces by best-fit decreasing, batching consecutive sequences with equal free space."""
    capacity = len(histogram) - 1
    runs: list[tuple[int, int, int]] = []
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            best_index = bisect_left(runs, (size,))
            is_new = best_index == len(runs)
            new_run = capacity, next_sequence, remaining
            free_space, first_sequence, n_available = (
                new_run if is_new else runs.pop(best_index)
            )
            per_sequence = min(free_space // size, remaining)
            n_sequences = min(n_available, remaining // per_sequence)
            yield Placement(size, first_sequence, n_sequences, per_sequence)
            remaining -= n_sequences * per_sequence
            insort(
                runs, (free_space - per_sequence * size, first_sequence, n_sequences)
            )
            if is_new:
                next_sequence += n_sequences
            elif n_available > n_sequences:
                insort(
                    runs,
                    (
                        free_space,
                        first_sequence + n_sequences,
                        n_available - n_sequences,
                    ),
                )


def _build_rounded_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[Placement]:
    remaining = histogram.copy()
    plan = []
    next_sequence = 0
    # Rounding may require more pieces than exist. Allocate patterns with the longest pieces first,
    # since those depend most on their complementary sizes.
    for index in np.argsort(-patterns[:, 2], kind="stable"):
        sizes, counts = np.unique(
            patterns[index][patterns[index] > 0], return_counts=True
        )
        n_sequences = int(min(repeats[index], *(remaining[sizes] // counts)))
        if n_sequences > 0:
            for size, count in zip(sizes.tolist(), counts.tolist()):
                plan.append(Placement(size, next_sequence, n_sequences, count))
            remaining[sizes] -= n_sequences * counts
            next_sequence += n_sequences
    return [*plan, *best_fit_decreasing(remaining, next_sequence)]


def sequence_count(plan: Iterable[Placement]) -> int:
    return max(
        (placement.first_sequence + placement.sequences for placement in plan),
        default=0,
    )


def plan_sequences(histogram: np.ndarray) -> list[Placement]:
    """Return a plan that places every piece.

    `histogram[s]` is the number of pieces of size s, for s from 1 to the sequence capacity.
    """
    patterns, repeats = fit_repeat_counts(enumerate_full_patterns(histogram), histogram)
    plans = (
        _build_rounded_plan(patterns, repeats + shift, histogram)
        for shift in _ROUNDING_SHIFTS
    )
    return min(plans, key=sequence_count)
