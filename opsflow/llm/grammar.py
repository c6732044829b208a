"""Re-Pair compression of one shard of token ids, with random access.

See Larsson and Moffat, "Off-line dictionary-based compression". Rather than replacing one pair at
a time, each pass replaces all pairs near the highest frequency. Where two pairs overlap, the more
frequent one takes priority.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from opsflow.llm.arrays import lengths_to_offsets, run_start_mask

# Storing a rule costs about three symbols, so replacing a rarer pair would not save space.
_MIN_PAIR_COUNT = 4
# Each pass lowers the frequency threshold by this factor.
_FREQUENCY_STEP = 5
# At the minimum threshold, stop once a pass shortens the sequence by this fraction or less.
_MIN_GAIN = 0.02
_SLOT_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` of symbols and the rules needed to expand it.

    The lowest symbols are terminals that index the token ids in `alphabet`. Every other symbol is
    a rule that expands to its `left` and `right` symbols. `lengths` holds the fully expanded length
    of each rule.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes[self.sequence])

    def expand(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, expanding only rules that overlap the range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, end)
        symbols = self.sequence[first:last]
        offsets = self._offsets[first:last] - start
        terminals = np.empty(end - start, self.sequence.dtype)
        while len(symbols):
            in_range = (offsets < len(terminals)) & (offsets + self._sizes[symbols] > 0)
            if not in_range.all():
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= len(self.alphabet)
            leaves = np.flatnonzero(~is_rule)
            inner = np.flatnonzero(is_rule)
            terminals[offsets[leaves]] = symbols[leaves]
            rules = symbols[inner].astype(np.int64) - len(self.alphabet)
            offsets = offsets[inner]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + self._sizes[left]])
        return self.alphabet[terminals]


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress `token_ids` into a Re-Pair grammar."""
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present).astype(token_ids.dtype)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32)[token_ids]
    left = right = np.empty(0, np.uint32)
    sizes = np.ones(len(alphabet), np.uint32)
    threshold = len(token_ids)
    while len(sequence) > _MIN_PAIR_COUNT:
        key_type = np.uint32 if len(sizes) < 1 << 16 else np.uint64
        pairs = sequence[:-1] * key_type(len(sizes)) + sequence[1:]
        keys, counts = _find_frequent_pairs(pairs)
        threshold = max(
            _MIN_PAIR_COUNT, min(threshold, counts.max(initial=0)) // _FREQUENCY_STEP
        )
        frequent = np.flatnonzero(counts >= threshold)
        keys = keys[frequent[np.argsort(-counts[frequent], kind="stable")]]
        positions, ranks = _find_disjoint_occurrences(pairs, keys)

        saves_space = np.bincount(ranks, minlength=len(keys)) >= _MIN_PAIR_COUNT
        positions = positions[saves_space[ranks]]
        ranks = ranks[saves_space[ranks]]
        sequence[positions] = (len(sizes) + np.cumsum(saves_space) - 1)[ranks]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_left, new_right = np.divmod(keys[saves_space], len(sizes))
        left, right = np.append(left, new_left), np.append(right, new_right)
        sizes = np.append(sizes, sizes[new_left] + sizes[new_right])
        if threshold == _MIN_PAIR_COUNT and len(positions) <= _MIN_GAIN * len(sequence):
            break
    dtype = symbol_dtype(len(sizes))
    left, right, sequence = (
        symbols.astype(dtype) for symbols in (left, right, sequence)
    )
    return Grammar(alphabet, left, right, sizes[len(alphabet) :], sequence)


def symbol_dtype(n_symbols: int) -> np.dtype:
    """Return the little-endian dtype used to store a grammar with `n_symbols` symbols."""
    return np.dtype("<u2" if n_symbols < 1 << 16 else "<u4")


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least `_MIN_PAIR_COUNT` times, and their counts."""
    sorted_pairs = np.sort(pairs)
    lag = _MIN_PAIR_COUNT - 1
    within_run = sorted_pairs[lag:] == sorted_pairs[:-lag]
    boundaries = np.flatnonzero(np.diff(within_run, prepend=False, append=False))
    return sorted_pairs[boundaries[0::2]], boundaries[1::2] - boundaries[0::2] + lag


def _lookup_pair_ranks(pairs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each pair's index in `keys`, or `len(keys)` if it is missing.

    On a hash collision, the less frequent key is treated as missing and left for a later pass.
    """
    bits = 8 * pairs.itemsize
    golden_ratio = pairs.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits)
    hash_table = np.full(1 << _SLOT_BITS, len(keys), np.int32)
    key_ranks = np.arange(len(keys), dtype=np.int32)
    np.minimum.at(hash_table, (keys * golden_ratio) >> bits - _SLOT_BITS, key_ranks)
    ranks = hash_table.take((pairs * golden_ratio) >> bits - _SLOT_BITS)
    is_mismatch = np.pad(keys, (0, 1)).take(ranks) != pairs
    return np.maximum(ranks, is_mismatch * np.int32(len(keys)))


def _find_disjoint_occurrences(
    pairs: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of occurrences of `keys` that outrank both adjacent pairs."""
    padded_ranks = np.pad(_lookup_pair_ranks(pairs, keys), 1, constant_values=len(keys))
    ranks = padded_ranks[1:-1]
    # In a run of identical symbols, skip every second pair so replacements do not overlap.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    indices = np.arange(len(repeats))
    run_offsets = indices - np.maximum.accumulate(
        indices * run_start_mask(repeats - indices)
    )
    ranks[repeats[run_offsets % 2 == 0]] = len(keys)
    positions = np.flatnonzero((ranks < padded_ranks[:-2]) & (ranks < padded_ranks[2:]))
    return positions, ranks[positions]
