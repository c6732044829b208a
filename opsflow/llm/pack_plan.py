"""Plan how to pack pieces into context windows, using only the histogram of their lengths.

Implements non-negative least-squares (NNLS) histogram packing (Krell et al., "Efficient sequence
packing without cross-contamination"). The problem size depends on the window size, not on the
number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from opsflow.llm.arrays import concat_ranges

# The number of pieces of each size in a sequence, and the number of sequences packed that way.
PackingStrategy = tuple[Counter, int]

_SOLVER_STEPS_PER_CLASS = 6
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackPlan:
    """Mapping from piece rank (zero-based, longest first) to sequence id.

    Starting at `first_ranks[i]`, pieces are assigned in groups of `shares[i]` to consecutive
    sequences beginning with `first_sequences[i]`. The first `n_solved` sequences come from the NNLS
    solver and the rest from greedy packing.
    """

    first_ranks: np.ndarray
    first_sequences: np.ndarray
    shares: np.ndarray
    n_solved: int
    n_sequences: int

    def sequences_of(self, ranks: np.ndarray) -> np.ndarray:
        entry = np.searchsorted(self.first_ranks, ranks, "right") - 1
        return (
            self.first_sequences[entry]
            + (ranks - self.first_ranks[entry]) // self.shares[entry]
        )


def plan_packing(
    histogram: np.ndarray, max_classes: int = 256, depth: int = 4
) -> PackPlan:
    """Plan the packing of `histogram[n]` pieces of each length `n`; the last index is the window size.

    Lengths are rounded up into at most `max_classes` equal-width size classes. The solver selects
    combinations of up to `depth` classes that fill a window, using the longest pieces in each class.
    Remaining pieces are packed greedily by exact length, with no depth limit.
    """
    window = len(histogram) - 1
    class_width = -(-window // max_classes)
    n_slots = window // class_width
    n_longer = histogram.sum() - np.cumsum(histogram)
    class_by_length = -(-np.arange(window + 1) // class_width)
    class_counts = np.zeros(class_by_length[-1] + 1, np.int64)
    np.add.at(class_counts, class_by_length, histogram)

    entries, n_sequences = [], 0

    def assign_sequences(
        strategies: Iterator[PackingStrategy], next_rank: np.ndarray
    ) -> None:
        nonlocal n_sequences
        for size_counts, repeats in strategies:
            for size, count in size_counts.items():
                entries.append((next_rank[size], n_sequences, count))
                next_rank[size] += count * repeats
            n_sequences += repeats

    next_rank_by_class = n_longer[
        np.minimum(np.arange(len(class_counts)) * class_width, window)
    ]
    assign_sequences(
        _nnls_strategies(class_counts[: n_slots + 1], depth), next_rank_by_class
    )
    n_solved = n_sequences
    next_rank_by_length = np.clip(
        next_rank_by_class[class_by_length], n_longer, n_longer + histogram
    )
    assign_sequences(
        _greedy_strategies(n_longer + histogram - next_rank_by_length),
        next_rank_by_length,
    )
    return PackPlan(
        *np.array(sorted(entries), np.int64).reshape(-1, 3).T, n_solved, n_sequences
    )


def enumerate_exact_fills(total: int, depth: int) -> np.ndarray:
    """Enumerate the integer partitions of `total` into `depth` descending parts, allowing zeros."""
    fills = np.empty((1, 0), np.int64)
    max_part = np.array([total])
    remaining = np.array([total])
    for n_parts in range(depth, 0, -1):
        min_part = -(-remaining // n_parts)
        n_choices = np.minimum(max_part, remaining) - min_part + 1
        max_part = concat_ranges(min_part, n_choices)
        fills = np.column_stack([np.repeat(fills, n_choices, axis=0), max_part])
        remaining = np.repeat(remaining, n_choices) - max_part
    return fills


def solve_repeat_counts(
    fills: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fills and positive repeat counts that best approximate `class_counts`.

    Uses the Lawson-Hanson active-set method without building the full matrix. Each class's residual
    is weighted by its length, because leftover short pieces are easy to pack.
    """
    weights = np.arange(len(class_counts), dtype=float)
    target = weights * class_counts
    parts = np.ascontiguousarray(fills.T)
    norms = np.sqrt(sum((a == b) * a * b for a in parts for b in parts))
    selected = np.empty(0, np.int64)
    repeats = np.empty(0)
    basis = np.empty((0, len(class_counts)))
    for _ in range(_SOLVER_STEPS_PER_CLASS * len(class_counts)):
        gains = (weights * (target - repeats @ basis))[parts].sum(axis=0) / norms
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE * np.linalg.norm(target):
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0.0)
        basis = np.vstack(
            [basis, weights * np.bincount(fills[best], minlength=len(class_counts))]
        )
        while True:
            ridge = _TOLERANCE * np.eye(len(basis))
            unconstrained = np.linalg.solve(basis @ basis.T + ridge, basis @ target)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                break
            # Move towards the unconstrained solution until a count reaches 0, and drop that fill.
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(selected)) != negative[step_sizes.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask].clip(min=0)
            basis = basis[keep_mask]
        repeats = unconstrained
    return fills[selected], repeats


def _nnls_strategies(class_counts: np.ndarray, depth: int) -> Iterator[PackingStrategy]:
    """Yield the NNLS strategies, with repeat counts rounded and capped by the available pieces."""
    fills, repeats = solve_repeat_counts(
        enumerate_exact_fills(len(class_counts) - 1, depth), class_counts
    )
    remaining = class_counts.tolist()
    for index in np.argsort(-repeats, kind="stable"):
        size_counts = Counter(size for size in fills[index].tolist() if size)
        if n_allocated := _allocate_pieces(
            remaining, size_counts, round(repeats[index])
        ):
            yield size_counts, n_allocated


def _greedy_strategies(histogram: np.ndarray) -> Iterator[PackingStrategy]:
    """Fill windows with the longest pieces that fit, repeating each strategy while pieces remain."""
    remaining = histogram.tolist()
    lengths = np.flatnonzero(histogram).tolist()
    while lengths:
        size_counts = Counter()
        capacity = len(histogram) - 1
        index = len(lengths)
        while (index := bisect_right(lengths, capacity, hi=index) - 1) >= 0:
            length = lengths[index]
            size_counts[length] = min(remaining[length], capacity // length)
            capacity -= size_counts[length] * length
        yield size_counts, _allocate_pieces(
            remaining, size_counts, remaining[lengths[-1]]
        )
        for length in size_counts:
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]


def _allocate_pieces(
    remaining: list[int], size_counts: Counter, max_sequences: int
) -> int:
    """Deduct pieces for up to `max_sequences` from `remaining` and return the sequence count."""
    n_allocated = min(
        max_sequences,
        *(remaining[size] // count for size, count in size_counts.items()),
    )
    for size, count in size_counts.items():
        remaining[size] -= n_allocated * count
    return n_allocated
