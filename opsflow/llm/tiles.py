"""Compute one tile of the Jaccard similarity join's matrix product and extract its links."""

import numpy as np
import pyarrow as pa

from opsflow.llm.shingles import count_overlaps, build_shingle_sets, spanning_links

LINKS_SCHEMA = "source long, target long, jaccard double"
LINK_COUNTS_SCHEMA = "doc_id long, n_links long"


class Tile:
    """Similarity links between two document blocks, which must be identical or disjoint."""

    def __init__(
        self, left: pa.Table, right: pa.Table, shingle_words: int, percent: int
    ):
        self._left, self._right = left, right
        self._sources = left["doc_id"].to_numpy()
        self._targets = right["doc_id"].to_numpy()
        self._on_diagonal = np.array_equal(self._sources, self._targets)
        self._shared = self._union = np.zeros((len(left), len(right)), np.int64)
        if self._shared.size:
            left_shingles = build_shingle_sets(left["text"], shingle_words)
            right_shingles = (
                left_shingles
                if self._on_diagonal
                else build_shingle_sets(right["text"], shingle_words)
            )
            self._shared = count_overlaps(left_shingles, right_shingles)
            self._union = (
                left_shingles.sizes[:, None] + right_shingles.sizes - self._shared
            )
        meets_threshold = 100 * self._shared >= percent * self._union
        self._linked = meets_threshold & (self._sources[:, None] != self._targets)

    def spanning_links(self) -> pa.Table:
        """Return a connectivity-preserving subset of the left-to-right links as `LINKS_SCHEMA`."""
        rows, columns = indices = spanning_links(self._linked)
        return self._links(self._sources[rows], self._targets[columns], indices)

    def all_links(self) -> pa.Table:
        """Return every link once as `LINKS_SCHEMA`, with the smaller id as the source."""
        adjacency = np.triu(self._linked) if self._on_diagonal else self._linked
        rows, columns = indices = adjacency.nonzero()
        endpoints = self._sources[rows], self._targets[columns]
        return self._links(np.minimum(*endpoints), np.maximum(*endpoints), indices)

    def link_counts(self) -> pa.Table:
        """Return nonzero link counts as `LINK_COUNTS_SCHEMA`, weighting neighbours by `n_members`."""
        doc_ids = self._sources
        counts = self._linked @ self._right["n_members"].to_numpy()
        if not self._on_diagonal:
            doc_ids = np.append(doc_ids, self._targets)
            counts = np.append(
                counts, self._left["n_members"].to_numpy() @ self._linked
            )
        return pa.table({"doc_id": doc_ids[counts > 0], "n_links": counts[counts > 0]})

    def _links(
        self, sources: np.ndarray, targets: np.ndarray, indices: tuple
    ) -> pa.Table:
        jaccard = self._shared[indices] / self._union[indices]
        return pa.table({"source": sources, "target": targets, "jaccard": jaccard})
