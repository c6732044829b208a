"""Test suffix arrays and the FM-index against naive sorting and linear search."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from opsflow.llm.arrays import lengths_to_offsets
from opsflow.llm.fm_index import FmIndex
from opsflow.llm.suffixes import build_lcp_array, build_suffix_array

SYMBOLS = st.lists(st.integers(0, 2), max_size=40)
REPEATS = st.integers(0, 6)
SEQUENCES = st.builds(
    lambda prefix, unit, n: [*prefix, *unit * n, 3], SYMBOLS, SYMBOLS, REPEATS
)


@settings(deadline=None, database=None)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(sequence):
    expected = sorted(range(len(sequence)), key=lambda start: sequence[start:])
    suffix_array = build_suffix_array(np.array(sequence))
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip(expected, expected[1:])
    lcp_lengths = [
        len(os.path.commonprefix([sequence[a:], sequence[b:]]))
        for a, b in adjacent_pairs
    ]
    assert build_lcp_array(np.array(sequence), suffix_array).tolist() == [
        0,
        *lcp_lengths,
    ]


@settings(deadline=None, database=None)
@given(
    SEQUENCES,
    st.lists(st.lists(st.integers(-1, 2), min_size=1, max_size=5), min_size=1),
)
def test_fm_index_locates_all_occurrences(sequence, phrases):
    index = FmIndex(np.array(sequence), sample_rate=5)
    lengths = np.array([*map(len, phrases)])
    match_ranges = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, first_row, count in zip(phrases, *match_ranges):
        expected = [
            i for i in range(len(sequence)) if sequence[i : i + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected
