"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_heads(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_values_per_segment(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values as `(offsets, values, counts)`. Values must be below 2**32."""
    keys, counts = np.unique(
        offsets_to_segment_ids(offsets) << 32 | values, return_counts=True
    )
    return (
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
        keys & 0xFFFFFFFF,
        counts,
    )


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `budget`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns) -> np.ndarray:
    """Compute a 64-bit hash per row of equal-length integer columns. Column order affects the hash."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, in about log2(window_size) passes."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = hash_rows([hashes[:-step], hashes[step:]])
        span = span + step
    return hashes


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), list_array.flatten().to_numpy(
        zero_copy_only=False
    )


def to_struct(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
