"""Splitting batches of texts into words inside tasks, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dropwise.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    ranges,
    slice_by_budget,
    to_list_array,
)

# Bytes that end a word. All are ASCII, so no character of several bytes is ever cut.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# How much text a task works on at once. A longer document is taken whole, by itself.
BATCH_BYTES = 4 * 2**20

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """The words of several texts: `ids[offsets[i]:offsets[i + 1]]` are those of text i, as places in `distinct`."""

    distinct: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # Where each word begins among the bytes of all texts.

    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, which is the same in every task."""
        data, offsets = flat_bytes(self.distinct)
        lengths = np.diff(offsets)
        pieces = lengths // 8 + 1
        skipped = 8 * ranges(np.zeros_like(pieces), pieces)
        eight_bytes_at = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        values = eight_bytes_at[np.repeat(offsets[:-1], pieces) + skipped]
        values &= _LOW_BYTE_MASKS.take(
            np.repeat(lengths, pieces) - skipped, mode="clip"
        )
        return hash_rows(
            [
                lengths,
                np.add.reduceat(
                    hash_rows([skipped, values]), lengths_to_offsets(pieces)[:-1]
                ),
            ]
        )

    def where(self, keep: np.ndarray) -> "Words":
        return Words(
            self.distinct,
            self.ids[keep],
            lengths_to_offsets(keep)[self.offsets],
            self.starts[keep],
        )

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given a list for each distinct word, the lists of each text's words joined together."""
        taken = per_word.take(self.ids)
        return to_list_array(taken.offsets.to_numpy()[self.offsets], taken.values)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each. Null is the empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """The longest runs of bytes that are no separators, by default with A to Z in lower case."""
    data, offsets = flat_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    inside = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    distinct, ids = _dictionary_encode(
        raw.translate(None, separators), lengths_to_offsets(lasts - starts + 1)
    )
    return Words(distinct, ids, np.searchsorted(starts, offsets), starts)


def split_at_positions(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
) -> Words:
    """Texts cut before each of some byte positions, with every byte kept."""
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[cuts] = is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    return Words(
        *_dictionary_encode(data, bounds), np.searchsorted(bounds, offsets), bounds[:-1]
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, which must be valid UTF-8, and the offsets of each."""
    data, offsets = flat_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    return points, lengths_to_offsets(data & 0xC0 != 0x80)[offsets]


def _dictionary_encode(
    data, bounds: np.ndarray
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _sizes(values: pa.Array) -> np.ndarray:
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `budget` bytes of `text`."""
    for batch in batches:
        for part in slice_by_budget(_sizes(batch["text"]), budget):
            yield batch[part]


def batched_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, budget: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """A column function that hands `compute` texts of at most `budget` bytes, or lists of so many elements, at once."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (
                compute(values[part])
                for part in slice_by_budget(_sizes(values), budget)
            )

    return arrow_udf(apply, returns)
