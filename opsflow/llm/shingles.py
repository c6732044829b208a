"""Build and multiply row blocks of the document-by-shingle incidence matrix."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from opsflow.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_start_mask,
    splitmix64,
)
from opsflow.llm.words import split_words

_LENGTH_BITS = 5
# Use dense multiplication for columns that contribute to more than 1 in this many output cells.
_DENSE_THRESHOLD = 256
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingles in CSR layout: row `i` is `shingles[offsets[i]:offsets[i + 1]]`."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return np.split(self.shingles, self.offsets[1:-1])


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Build each text's set of ASCII-lowercased shingles of `width` words.

    A text with at least one word but fewer than `width` yields a single shingle.

    Each shingle is a 64-bit key whose low bits are a hash and whose high bits decrease with its
    byte length. Ascending order therefore puts long shingles first, and these are the least likely
    to match by chance.
    """
    words = split_words(texts)
    positions = words.spaced_places(width)
    size = len(words.codes) + width * len(texts)
    hashes = np.zeros(size + width, np.uint64)
    lengths = np.zeros(size + width, np.int64)
    hashes[positions], lengths[positions] = (
        words.hashes()[words.codes],
        words.ends - words.starts,
    )
    shingle_hashes = hashes[:size]
    for step in range(1, width):
        shingle_hashes = splitmix64(shingle_hashes) + hashes[step : size + step]
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), counts)
    cum_bytes = lengths_to_offsets(lengths)
    length_bin = np.minimum(
        (cum_bytes[starts + width] - cum_bytes[starts]) // 2, 2**_LENGTH_BITS - 1
    )
    length_prefix = (2 ** (_LENGTH_BITS - 1) - 1 - length_bin) << (64 - _LENGTH_BITS)
    keys = length_prefix | (shingle_hashes[starts] >> _LENGTH_BITS).astype(np.int64)

    offsets = lengths_to_offsets(counts)
    for row in ShingleSets(keys, offsets).rows():
        row.sort()
    is_first = run_start_mask(keys)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        keys[is_first], lengths_to_offsets(reduce_segments(is_first, offsets))
    )


def count_overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of rows, as the matrix product `left @ right.T`.

    Sparse columns are accumulated entry by entry, and the rest are multiplied in dense batches.
    """
    shape = len(left.sizes), len(right.sizes)
    lhs = _InvertedIndex(left)
    rhs = lhs if right is left else _InvertedIndex(right)
    _, lhs_cols, rhs_cols = np.intersect1d(
        lhs.keys, rhs.keys, True, return_indices=True
    )
    pair_counts = lhs.counts[lhs_cols] * rhs.counts[rhs_cols]
    overlaps = np.zeros(shape, np.int64)

    dense_cols = np.flatnonzero(pair_counts * _DENSE_THRESHOLD > overlaps.size)
    for batch in bounded_slices(
        np.full(len(dense_cols), max(shape)), _MAX_CELLS_PER_BATCH
    ):
        columns = dense_cols[batch]
        overlaps += (
            lhs.panel(lhs_cols[columns]).T @ rhs.panel(rhs_cols[columns])
        ).astype(np.int64)

    sparse_cols = np.flatnonzero(pair_counts * _DENSE_THRESHOLD <= overlaps.size)
    for batch in bounded_slices(pair_counts[sparse_cols], _MAX_CELLS_PER_BATCH):
        col_indices, lhs_rows = lhs.entries(lhs_cols[sparse_cols[batch]])
        entry_indices, rhs_rows = rhs.entries(rhs_cols[sparse_cols[batch]][col_indices])
        flat_indices = lhs_rows[entry_indices] * shape[1] + rhs_rows
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(shape)
    return overlaps


def spanning_links(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a bipartite graph's BFS spanning forest as row and column indices."""
    adjacency_by_side = adjacency, np.ascontiguousarray(adjacency.T)
    unvisited = [matrix.any(axis=1) for matrix in adjacency_by_side]
    endpoints = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while unvisited[0].any():
        side = 0
        frontier = unvisited[0].argmax(keepdims=True)
        unvisited[0][frontier] = False
        while len(frontier):
            frontier_edges = adjacency_by_side[side][frontier] & unvisited[1 - side]
            next_frontier = np.flatnonzero(frontier_edges.any(axis=0))
            endpoints[side].append(
                frontier[frontier_edges[:, next_frontier].argmax(axis=0)]
            )
            side, frontier = 1 - side, next_frontier
            endpoints[side].append(next_frontier)
            unvisited[side][next_frontier] = False
    return np.concatenate(endpoints[0]), np.concatenate(endpoints[1])


class _InvertedIndex:
    """A block in CSC layout, mapping each distinct shingle to the rows that contain it."""

    def __init__(self, sets: ShingleSets):
        order = np.argsort(sets.shingles)
        self._rows = offsets_to_segment_ids(sets.offsets)[order]
        self._height = len(sets.sizes)
        self._starts = np.flatnonzero(run_start_mask(sets.shingles[order]))
        self.keys = sets.shingles[order[self._starts]]
        self.counts = np.diff(self._starts, append=len(order))

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero entries of the given columns as (indices into `columns`, rows)."""
        counts = self.counts[columns]
        return (
            offsets_to_segment_ids(lengths_to_offsets(counts)),
            self._rows[concat_ranges(self._starts[columns], counts)],
        )

    def panel(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self._height), np.float32)
        matrix[self.entries(columns)] = 1
        return matrix
