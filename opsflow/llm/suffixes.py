"""Suffix arrays and longest common prefix (LCP) arrays for one shard of integer symbols.

Symbols must be non-negative, and the last one must be a unique sentinel.
"""

import numpy as np

from opsflow.llm.arrays import run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 22


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that
    are still tied (Larsson and Sadakane, "Faster suffix sorting").
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    suffixes starting at that symbol. Only the remaining (irreducible) pairs are compared, which
    takes O(n log n) steps in the worst case
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array").
    """
    irreducible = np.flatnonzero(run_start_mask(symbols[suffix_array - 1]))[1:]
    suffixes = suffix_array[irreducible]
    predecessors = suffix_array[irreducible - 1]
    match_end = np.arange(len(symbols))
    shift, width = predecessors - suffixes, 1
    while len(suffixes):
        positions = match_end[suffixes, None] + np.arange(width)
        next_symbols = symbols.take(positions, mode="clip")
        mismatches = next_symbols != symbols.take(
            positions + shift[:, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_end[suffixes] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        suffixes = suffixes[~has_mismatch]
        shift = shift[~has_mismatch]
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // max(1, len(suffixes))))
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array
