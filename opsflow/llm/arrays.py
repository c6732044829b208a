"""Ragged arrays inside tasks: flat values, cut into segments by an array of offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive segments of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the segment that each value lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    places = np.repeat(starts - offsets[:-1], lengths)
    places += np.arange(len(places))
    return places


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, combine=np.add
) -> np.ndarray:
    """Each segment's values combined, by default summed; 0 for an empty segment."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype.kind in "bi" else values.dtype
    )
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = combine.reduceat(values, offsets[filled], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def lookup_indices(values, known) -> np.ndarray:
    """The place of each value in `known`, or the length of `known` where it is absent."""
    return (
        pc.index_in(values, value_set=pa.array(known)).fill_null(len(known)).to_numpy()
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes total at most `limit`. A larger item stands alone."""
    offsets, begin = lengths_to_offsets(sizes), 0
    while begin < len(sizes):
        end = max(
            begin + 1,
            int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1,
        )
        yield slice(begin, end)
        begin = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of unsigned 64-bit integers that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """The segments as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """The bytes of each segment as an Arrow column."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
