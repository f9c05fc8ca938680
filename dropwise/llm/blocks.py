"""Columnar encoding that packs many rows of integers into a single Spark row.

Each packed row has its owning or destination partition (`part`), its `sender`, and a `block` of columns. Each column
is a list of compressed byte planes, prefixed with an empty plane if the column is delta-encoded.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from dropwise.llm.arrays import lengths_to_offsets
from dropwise.llm.grouping import Columns

BLOCK_SCHEMA = "part long, sender long, block array<array<binary>>"

_ARROW_SCHEMA = pa.schema(
    {"part": pa.int64(), "sender": pa.int64(), "block": pa.list_(pa.list_(pa.binary()))}
)


def pack_blocks(
    columns: Columns,
    partition_ids: Sequence[int],
    starts: Sequence[int] = (0,),
    sender: int = 0,
) -> pa.Table:
    """Split the columns at `starts` and encode one block per partition. Floats are stored as their bit patterns."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_column(column: np.ndarray) -> list[list[bytes]]:
        values = np.ascontiguousarray(
            column.view(np.int64) if column.dtype == float else column, "<i8"
        )
        deltas = values.copy()
        block_starts = [start for start in starts if start < len(values)]
        deltas[1:] -= values[:-1]
        deltas[block_starts] = values[block_starts]
        use_delta = bool(deltas.min(initial=0) >= 0)
        values = (deltas if use_delta else values).view("<u8")
        byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
        planes = [
            memoryview(values.view(np.uint8)[i::8].copy()) for i in range(byte_width)
        ]
        return [
            [b""] * use_delta + [compress(plane[a:b]) for plane in planes]
            for a, b in pairwise([*starts, None])
        ]

    return pa.table(
        [
            partition_ids,
            [sender] * len(partition_ids),
            list(map(list, zip(*map(encode_column, columns)))),
        ],
        schema=_ARROW_SCHEMA,
    )


def unpack_blocks(blocks: pa.Table | pa.RecordBatch) -> Columns:
    """Decode blocks and concatenate each column across them. Return an empty list if there are no blocks."""
    return [column for column, _ in unpack_with_offsets(blocks)]


def unpack_with_offsets(
    blocks: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not len(blocks):
        return
    decompress = zstandard.ZstdDecompressor().decompress
    columns = pa.table(blocks)["block"].combine_chunks().flatten()
    compressed = columns.values.to_numpy(zero_copy_only=False).tolist()
    chunk_offsets = columns.offsets.to_numpy().tolist()
    chunks = [compressed[a:b] for a, b in pairwise(chunk_offsets)]
    n_columns = len(columns) // len(blocks)
    for column_chunks in (
        chunks[column_index::n_columns] for column_index in range(n_columns)
    ):
        decompressed = [
            [decompress(plane) for plane in planes if plane] for planes in column_chunks
        ]
        offsets = lengths_to_offsets([len(planes[0]) for planes in decompressed])
        values = np.zeros(offsets[-1], "<i8")
        for i in range(max(map(len, decompressed))):
            plane = b"".join(
                [
                    planes[i] if i < len(planes) else bytes(len(planes[0]))
                    for planes in decompressed
                ]
            )
            values.view(np.uint8)[i::8] = np.frombuffer(plane, np.uint8)
        for planes, (start, end) in zip(column_chunks, pairwise(offsets.tolist())):
            if not planes[0]:
                values[start:end].cumsum(out=values[start:end])
        yield values, offsets
