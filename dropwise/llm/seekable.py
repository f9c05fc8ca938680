"""Read and write token id files in the Zstandard seekable format.

    data frames      independent Zstandard frames, each with the little-endian token ids of whole documents
    document index   a skippable frame: bytes per id, then (doc_id, n_tokens, frame) for each document
    seek table       a skippable frame: (compressed size, decompressed size, checksum) per earlier frame, then a footer

Any Zstandard tool can decompress the whole file to raw token ids. A reader that starts from the footer only has to
fetch and verify the frames it needs.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from dropwise.llm.arrays import lengths_to_offsets, slice_by_budget

FRAME_BYTES = 64 * 2**10

# Magic numbers and checksum flag of the seekable format, plus the skippable frame magic chosen for the document index.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_INDEX_MAGIC = 0x184D2A50

_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("frame", "<u4")])


def _checksum(uncompressed: bytes) -> int:
    return xxhash.xxh64_intdigest(uncompressed) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER_FORMAT, magic, len(payload)) + payload


class TokenFileWriter:
    """Writes documents to a stream in frames of up to `frame_bytes` of ids. A larger document gets its own frame."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_bytes: int = FRAME_BYTES):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._frames: list[tuple[int, int, int]] = []
        self._index = bytearray([id_bytes])

    def append(
        self, doc_ids: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
    ) -> None:
        documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["n_tokens"] = doc_ids, np.diff(offsets)
        for doc_slice in slice_by_budget(
            np.diff(offsets) * self._id_bytes, self._frame_bytes
        ):
            documents["frame"][doc_slice] = len(self._frames)
            uncompressed = (
                token_ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                .astype(f"<u{self._id_bytes}")
                .tobytes()
            )
            self._put(self._compressor.compress(uncompressed), uncompressed)
        self._index += documents.tobytes()

    def finish(self) -> None:
        self._put(
            _build_skippable_frame(
                _INDEX_MAGIC, self._compressor.compress(self._index)
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _FRAME_DTYPE).tobytes() + footer,
            )
        )

    def _put(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Provides random access to the documents in an open file. Raises ValueError if the file is corrupt."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(0, 2)
        footer_offset = file.tell() - struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._fetch(footer_offset, struct.calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise ValueError("The file does not end with a seek table")
        self._frames = np.frombuffer(
            self._fetch(
                footer_offset - n_frames * _FRAME_DTYPE.itemsize,
                n_frames * _FRAME_DTYPE.itemsize,
            ),
            _FRAME_DTYPE,
        )
        self._stored_at, self._plain_at = lengths_to_offsets(
            self._frames["stored"]
        ), lengths_to_offsets(self._frames["plain"])
        index = self._decompress(n_frames - 1, skip=struct.calcsize(_HEADER_FORMAT))
        self._id_bytes = index[0]
        self.documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=1)
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def places_of(self, doc_ids: Iterable[int]) -> np.ndarray:
        """Return the indices in `documents` that match `doc_ids`, ignoring ids that are not in the file."""
        return np.flatnonzero(
            np.isin(self.documents["doc_id"], np.fromiter(doc_ids, np.int64))
        )

    def read(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids of the documents at `indices`. Consecutive reads from a frame decompress it only once."""
        current_frame, uncompressed = None, b""
        for (_, n_tokens, frame), start in zip(
            self.documents[indices].tolist(), self.starts[indices].tolist()
        ):
            if frame != current_frame:
                current_frame = frame
                uncompressed = self._decompress(frame)
                if _checksum(uncompressed) != self._frames["checksum"][frame]:
                    raise ValueError(f"Frame {frame} does not match its checksum")
            yield np.frombuffer(
                uncompressed,
                f"<u{self._id_bytes}",
                n_tokens,
                start * self._id_bytes - self._plain_at[frame],
            )

    def _decompress(self, frame: int, skip: int = 0) -> bytes:
        compressed = self._fetch(
            int(self._stored_at[frame]), int(self._frames["stored"][frame])
        )
        try:
            return self._decompressor.decompress(compressed[skip:])
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame} is damaged") from error

    def _fetch(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("The file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(size)
