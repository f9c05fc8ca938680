"""Executor-side writers for individually named files, which Spark's built-in writers do not support."""

import json
import re
import sys
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Row


def open_folder(folder_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark directory URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder_uri))


class NamedFileWriter:
    """A row writer that saves each row's `text` to the file `name` in a directory on shared storage.

    Each file is written to a hidden staging path and then moved into place, so a failed or retried task
    never exposes a partial file.
    """

    def __init__(self, folder_uri: str):
        self._uri = folder_uri

    def open(self, partition_id: int = 0, epoch_id: int = 0) -> bool:
        self._files, self._folder = open_folder(self._uri)
        return True

    def process(self, row: Row) -> None:
        if "/" in row.name or row.name in ("", ".", ".."):
            raise ValueError(f"Not a plain file name: {row.name!r}")
        staging_path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        with self._files.open_output_stream(staging_path, compression=None) as stream:
            stream.write(row.text.encode())
        self._files.move(staging_path, f"{self._folder}/{row.name}")

    def write_partition(self, rows: Iterable[Row]) -> None:
        self.open()
        for row in rows:
            self.process(row)


class RowRecorder:
    """A row writer that saves rows as JSON Lines. A replayed batch overwrites its own files."""

    def __init__(self, folder_uri: str):
        self._uri = folder_uri

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._files, folder = open_folder(self._uri)
        self._draft, self._target = (
            f"{folder}/.draft-{uuid.uuid4().hex}",
            f"{folder}/{epoch_id}-{partition_id}.json",
        )
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=2**16
        )
        return True

    def process(self, row: Row) -> None:
        self._stream.write(f"{json.dumps(row.asDict(), default=str)}\n".encode())

    def close(self, error: Exception | None) -> None:
        self._stream.close()
        if error is None:
            self._files.move(self._draft, self._target)


# Pickle this module by value so that executors can run it without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
