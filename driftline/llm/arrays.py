"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values using a sort, which is several times faster than ``np.unique`` for integers."""
    values = np.sort(values)
    return values[find_runs(values)[0]]


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment along the first axis. Empty segments yield zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    result = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return result


def chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each totalling at most ``target_size`` plus the size of its last item."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_to_buckets(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash unsigned 64-bit integers into ``2**num_bits`` buckets."""
    return (hashes * _GOLDEN_RATIO_64 >> np.uint64(64 - num_bits)).view(np.int64)
