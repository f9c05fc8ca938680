"""In-memory grouping by composite integer keys within a task."""

from functools import reduce
from itertools import accumulate, pairwise

import numpy as np

from dropwise.llm.arrays import run_heads

Columns = list[np.ndarray]


class Groups:
    """Rows grouped by non-negative integer key columns, in ascending key order.

    Key bits are packed into as few radix digits as possible, leaving room for a row index in each. Sorting these digits
    is stable and several times faster than an argsort, and most keys need only a two-pass radix sort.
    """

    def __init__(self, keys: Columns):
        row_idx = np.arange(len(keys[0]))
        index_bits = len(row_idx).bit_length()
        self._widths = [
            int(column.max(initial=1)).bit_length() for column in reversed(keys)
        ]
        self._digit_widths = [63 - index_bits] * -(
            -sum(self._widths) // (63 - index_bits)
        )
        sorted_digits, index_mask = [], (1 << index_bits) - 1
        for digit in _repack_bits(keys[::-1], self._widths, self._digit_widths):
            digit = (
                digit.take(sorted_digits[0] & index_mask) if sorted_digits else digit
            )
            digit <<= index_bits
            digit |= row_idx
            digit.sort()
            sorted_digits = [
                *(prev_digit.take(digit & index_mask) for prev_digit in sorted_digits),
                digit,
            ]
        self._order = sorted_digits[0] & index_mask
        self._digits = [
            np.right_shift(digit, index_bits, out=digit) for digit in sorted_digits
        ]
        self._heads = reduce(np.logical_or, map(run_heads, self._digits))

    def keys(self) -> Columns:
        starts = np.flatnonzero(self._heads)
        return _repack_bits(
            [digit.take(starts) for digit in self._digits],
            self._digit_widths,
            self._widths,
        )[::-1]

    def places(self) -> np.ndarray:
        """Return the group index of each input row."""
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = self._numbers()
        return group_ids

    def sizes(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self._heads), append=len(self._heads))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._numbers(), values.take(self._order)).astype(
            values.dtype, copy=False
        )

    def _numbers(self) -> np.ndarray:
        group_ids = np.cumsum(self._heads)
        return np.subtract(group_ids, 1, out=group_ids)


def find_key_indices(table_keys: Columns, lookup_keys: Columns) -> np.ndarray:
    """Return the index of each lookup key in `table_keys` (distinct and sorted ascending), or -1 if it is missing.

    A binary search on the keys' 63-bit prefix finds the first candidate, and the few that follow are scanned linearly.
    """
    widths = [
        int(max(a.max(initial=1), b.max(initial=1))).bit_length()
        for a, b in zip(table_keys, lookup_keys)
    ][::-1]
    new_widths = [(sum(widths) - 1) % 63 + 1] + [63] * ((sum(widths) - 1) // 63)
    (*table_suffixes, table_prefixes), (*suffixes, prefixes) = (
        _repack_bits(keys[::-1], widths, new_widths)
        for keys in (table_keys, lookup_keys)
    )
    table_prefixes = np.append(table_prefixes, -1)
    row_idx = np.full(len(prefixes), -1)
    pending = _approximate_argsort(prefixes)
    candidates = np.searchsorted(table_prefixes[:-1], prefixes.take(pending))
    while len(pending):
        prefix_matches = table_prefixes.take(candidates) == prefixes.take(pending)
        pending = pending[prefix_matches]
        candidates = candidates[prefix_matches]
        is_match = np.ones(len(pending), bool)
        for table_suffix, suffix in zip(table_suffixes, suffixes):
            is_match &= table_suffix.take(candidates) == suffix.take(pending)
        row_idx[pending[is_match]] = candidates[is_match]
        pending = pending[~is_match]
        candidates = candidates[~is_match] + 1
    return row_idx


def _approximate_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort values by their leading bits, which improves cache locality for consecutive binary searches."""
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=1)).bit_length() + index_bits - 63)
    return np.sort(values >> dropped_bits << index_bits | np.arange(len(values))) & (
        (1 << index_bits) - 1
    )


def _repack_bits(columns: Columns, widths: list[int], new_widths: list[int]) -> Columns:
    """Treat columns as bit fields of one integer, least significant first, and split it into fields of `new_widths`."""
    fields = []
    shifted = np.empty(len(columns[0]), np.int64)
    for low, high in pairwise(accumulate(new_widths, initial=0)):
        field = np.zeros_like(shifted)
        for column, (start, end) in zip(
            columns, pairwise(accumulate(widths, initial=0))
        ):
            if start < high and low < end:
                field |= (np.left_shift if start >= low else np.right_shift)(
                    column, abs(start - low), out=shifted
                )
        field &= (1 << high - low) - 1
        fields.append(field)
    return fields
