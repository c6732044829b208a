"""An FM-index over one shard of integer symbols, with batched phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications".
"""

import numpy as np

from opsflow.llm.arrays import lengths_to_offsets
from opsflow.llm.suffixes import build_suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """A pointerless wavelet tree with one bit vector per level, least significant bit first.

    Each level stably partitions zeros before ones, so the leaves are in stable sorted order and
    a traversal returns a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of all smaller symbols plus the equal symbols before each position.

        If `symbols` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array.

    Every `sample_rate`-th text position is sampled. The last symbol must be a unique sentinel.
    A *row* is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, by backward search.

        Phrases are given as ranges of `symbols`. Negative symbols never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            symbol = symbols[starts[active] + lengths[active] - step]
            high[active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            low[active] = self._preceding.sorted_rank(low[active], symbol)
            high[active] = self._preceding.sorted_rank(high[active], symbol)
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~sampled])
            pending = pending[~sampled]
            steps += 1
        return positions
