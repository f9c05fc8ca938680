"""Test harness for running a single job. Input files are written without Spark to mimic an upstream producer."""

import csv
import io
import itertools
import math
import os
import time
from collections.abc import Callable, Iterable
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dropwise import DropFolder, Run, read_output
from dropwise.sources.feeds import Feed
from dropwise.streaming.run import AVAILABLE_NOW, await_termination
from tests.comparison import collect_rows


class JobTestHarness:
    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.output = str(root / "output")
        self.run = Run(str(root / "checkpoint"), AVAILABLE_NOW, partitions=2)
        self._stamped: set[str] = set()
        self._file_numbers = itertools.count()
        self._start = time.time()

    def folder(self, feed: Feed) -> DropFolder:
        path = self.root / "input" / feed.name
        path.mkdir(parents=True, exist_ok=True)
        return DropFolder(str(path), stamped=feed.name in self._stamped)

    def drop_text(self, feed: Feed, file_name: str, text: str) -> Path:
        """Write an input file atomically. Modification times increase so that files are read in write order."""
        path = Path(self.folder(feed).path, file_name)
        path.parent.mkdir(exist_ok=True)
        staging_path = self.root / "draft"
        staging_path.write_bytes(text.encode())
        mtime = self._start + next(self._file_numbers)
        os.utime(staging_path, (mtime, mtime))
        return staging_path.rename(path)

    def drop(
        self, feed: Feed, rows: Iterable[tuple | dict], stamped: bool = False
    ) -> Path:
        """Write rows to one CSV input file. Each row is a tuple of all columns or a dict of the non-null columns."""
        if stamped:
            self._stamped.add(feed.name)
        input_feed = feed.with_delivery() if stamped else feed
        values = (
            (
                [row.get(name) for name in input_feed.columns]
                if isinstance(row, dict)
                else row
            )
            for row in rows
        )
        csv_rows = (
            ["NaN" if value is math.nan else value for value in row] for row in values
        )
        buffer = io.StringIO()
        csv.writer(buffer).writerows([input_feed.headings, *csv_rows])
        return self.drop_text(
            feed, f"{next(self._file_numbers)}.csv", buffer.getvalue()
        )

    def finish(
        self, job: Callable[..., StreamingQuery], *feeds: Feed, **options
    ) -> StreamingQuery:
        """Start a job from the harness's checkpoint and wait for it to process all available input."""
        return await_termination(
            job(self.spark, *map(self.folder, feeds), self.output, self.run, **options)
        )

    def with_trigger(self, trigger: str | None) -> Run:
        return replace(self.run, trigger=trigger)

    def lose_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
        commits_dir = Path(self.run.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def rows(self, output_name: str = "") -> list[tuple]:
        return collect_rows(read_output(self.spark, f"{self.output}/{output_name}"))

    def rows_per_folder(self, output_name: str = "") -> list[int]:
        """Return the row count for each subdirectory of an output."""
        subdirs = self.files(f"{output_name}/*".lstrip("/"))
        return [
            sum(pq.read_metadata(file).num_rows for file in subdir.glob("*.parquet"))
            for subdir in subdirs
        ]

    def files(self, pattern: str) -> list[Path]:
        return sorted(
            path
            for path in Path(self.output).glob(pattern)
            if not path.name.startswith((".", "_"))
        )
