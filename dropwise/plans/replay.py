"""Replay recorded deliveries into new drop folders so that a job can reprocess them."""

import math
from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.streaming import StreamingQuery

from dropwise import storage
from dropwise.functions.names import slugify
from dropwise.session import (
    TASK_BYTES,
    settings,
    get_small_file_config,
    filter_unset_config,
)
from dropwise.sources import csv_format
from dropwise.sources.drop_folder import DropFolder
from dropwise.sources.feeds import TEXT, Feed
from dropwise.sources.recorded import read_recorded_files, read_recorded_rows
from dropwise.streaming.run import (
    AVAILABLE_NOW,
    IMMEDIATE,
    Run,
    await_termination,
    running,
)
from dropwise.streaming.tables import read_output
from dropwise.task_files import NamedFileWriter

Job = Callable[[SparkSession, DropFolder, str, Run], StreamingQuery]

# Each state partition commits files every batch, so use few for small inputs and enough to fit large ones.
_MIN_PARTITION_BYTES = 2 * 2**20
_MAX_PARTITION_BYTES = 256 * 2**20

# A multiline CSV file is read by a single task, so cap the file size.
ROWS_PER_FILE = 500_000

# Spark splits a large drop only at map task boundaries, so each task also divides its rows into slices.
_ROWS_PER_SLICE = 1_000_000
_IDS_PER_TASK = 2**33

# Use small, uncompressed row groups so that a task reads as much text as it would from individual files.
_BUNDLE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": TASK_BYTES,
    "parquet.enable.dictionary": False,
}


class StagedDrops:
    """A feed's CSV drops, staged in `waiting` outside its drop `folder`. `numbers` holds the sorted drop numbers."""

    def __init__(self, spark: SparkSession, staging_path: str, folder: DropFolder):
        self._spark = spark
        self.waiting = staging_path
        self.folder = folder
        self.numbers = sorted(
            int(name.removeprefix("drop="))
            for name in storage.list_children(spark, staging_path)
        )
        self._held = deque(self.numbers)

    def land(self, max_drop_no: float = math.inf) -> DropFolder:
        """Move staged drops up to and including `max_drop_no` (all by default) into the drop folder.

        Each drop is moved atomically, so no batch sees a partial drop.
        """
        while self._held and self._held[0] <= max_drop_no:
            name = f"drop={self._held.popleft()}"
            storage.move(
                self._spark, f"{self.waiting}/{name}", f"{self.folder.path}/{name}"
            )
        return self.folder

    def feed_in_turn(self, query: StreamingQuery) -> None:
        """Land the drops in order, waiting for the query to process each one, then stop the query."""
        with running(query):
            for drop_no in self.numbers:
                self.land(drop_no)
                query.processAllAvailable()


class Replay:
    """Context manager for the working folders of one replay, on the cluster's shared storage.

    Input files are deleted when the `with` block exits. Outputs are kept until the application ends.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = storage.create_work_folder(spark, "replay")
        self._input_bytes: dict[str, int] = {}
        self._cleanup = ExitStack()
        self.output = self.path("output")

    def __enter__(self) -> "Replay":
        self._cleanup.enter_context(
            settings(
                self._spark,
                filter_unset_config(self._spark, get_small_file_config(self._spark)),
            )
        )
        self._cleanup.callback(self._folder.remove, "input")
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._cleanup.close()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def read(self, result: str = "") -> DataFrame:
        """Read the job's `output`, or its `result` subfolder if the job has several outputs."""
        return read_output(self._spark, f"{self.output}/{result}")

    def run(self, trigger: str = AVAILABLE_NOW) -> Run:
        """Return a `Run` using this replay's checkpoint, with a partition count sized to the input written so far."""
        input_bytes = sum(self._input_bytes.values())
        cores = self._spark.sparkContext.defaultParallelism
        max_partitions = max(
            4 * cores, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        num_partitions = max(
            2,
            min(cores, input_bytes // _MIN_PARTITION_BYTES),
            min(max_partitions, input_bytes // _MAX_PARTITION_BYTES),
        )
        return Run(self.path("checkpoint"), trigger, partitions=num_partitions)

    def hold(
        self,
        feed: Feed,
        *,
        stamped: bool = False,
        where: Column | None = None,
        by: Column | str = "drop_no",
    ) -> StagedDrops:
        """Stage a feed's recorded rows as CSV files with headers, partitioned into one drop per value of `by`."""
        output_feed = feed.with_delivery() if stamped else feed
        df = read_recorded_rows(self._spark, self._data_dir, feed)
        if where is not None:
            df = df.where(where)
        slice_no = floor(
            monotonically_increasing_id() % _IDS_PER_TASK / _ROWS_PER_SLICE
        )
        df = df.withColumns({"drop": coalesce(by, lit(0)), "slice": slice_no})
        df = df.hint("rebalance", "drop", "slice")
        row_text = concat_ws(
            "", *(field.name for field in feed.fields if field.type == TEXT)
        )
        observation = Observation()
        df = df.observe(
            observation,
            bool_or(row_text.contains("\n") | row_text.contains("\r")).alias(
                "line_breaks"
            ),
        )
        columns = [col(field.name).alias(field.heading) for field in output_feed.fields]
        staging_path = self.path(f"input/waiting/{feed.name}")
        writer = df.select(*columns, "drop").write.partitionBy("drop")
        writer.options(
            header=True, maxRecordsPerFile=ROWS_PER_FILE, **csv_format.WRITE
        ).csv(staging_path)
        self._input_bytes[feed.name] = storage.size(self._spark, staging_path)
        landing_path = self._drop_folder(feed.name)
        multiline = bool(observation.get["line_breaks"])
        return StagedDrops(
            self._spark,
            staging_path,
            DropFolder(landing_path, stamped, exported=True, multiline=multiline),
        )

    def backlog(
        self, feed: Feed, *, stamped: bool = False, where: Column | None = None
    ) -> DropFolder:
        """Stage and land all of a feed's drops, and return the drop folder."""
        return self.hold(feed, stamped=stamped, where=where).land()

    def backlogs(self, *feeds: Feed, stamped: bool = False) -> list[DropFolder]:
        """Write the backlogs of several feeds concurrently."""
        write_backlog = inheritable_thread_target(self._spark)(
            partial(self.backlog, stamped=stamped)
        )
        with ThreadPoolExecutor(len(feeds)) as pool:
            return list(pool.map(write_backlog, feeds))

    def raw_files(self, feed: Feed | None) -> DropFolder:
        """Write the raw files of one feed (or all feeds if `None`) to a drop folder, byte for byte.

        Recorded names are not trusted as paths. Each file is named by its ID and keeps the parts that determine
        whether it is read: a leading `.` or `_`, and the `.csv` extension.
        """
        files_df = read_recorded_files(self._spark, self._data_dir)
        files_df, folder_name = (
            (files_df.where(col("folder") == feed.name), feed.name)
            if feed
            else (files_df, "inbox")
        )
        path = self._drop_folder(folder_name)
        writer = NamedFileWriter(storage.to_uri(self._spark, path))
        files_df.select(_build_drop_file_name(), "file_text").toDF(
            "name", "text"
        ).foreachPartition(writer.write_partition)
        self._input_bytes[folder_name] = storage.size(self._spark, path)
        return DropFolder(path)

    def bundled_files(self) -> DropFolder:
        """Write all raw files, including hidden ones, to a drop folder as Parquet bundles with one row per file."""
        files_df = read_recorded_files(self._spark, self._data_dir).select(
            _build_drop_file_name().alias("file_name"), "file_text"
        )
        path = self._drop_folder("bundles")
        files_df.write.options(**_BUNDLE_WRITE_OPTIONS).parquet(path, mode="append")
        self._input_bytes["bundles"] = storage.size(self._spark, path)
        return DropFolder(path)

    def _drop_folder(self, name: str) -> str:
        path = self.path(f"input/landed/{name}")
        storage.make_folder(self._spark, path)
        return path


def _build_drop_file_name() -> Column:
    return concat(
        regexp_extract("file_name", r"\A([._]?)", 1),
        col("file_id"),
        lit("-"),
        slugify(col("file_name")),
        regexp_extract("file_name", r"(\.csv)\z", 1),
    )


def extract_file_id(file_name: Column) -> Column:
    """Extract the file ID from a file name generated by `Replay.raw_files`."""
    return regexp_extract(file_name, r"\A(-?[0-9]+)-", 1).cast("bigint")


def over_backlog(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    job: Job,
    *,
    stamped: bool = False,
    result: str = "",
) -> DataFrame:
    """Run a job after all drops have landed. The job's files-per-trigger limit determines the number of batches."""
    with Replay(spark, data_dir) as replay:
        await_termination(
            job(
                spark,
                replay.backlog(feed, stamped=stamped),
                replay.output,
                replay.run(),
            )
        )
        return replay.read(result)


def replay_drops(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    job: Job,
    *,
    stamped: bool = False,
    result: str = "",
) -> DataFrame:
    """Start a job on an empty folder and land one drop per batch."""
    with Replay(spark, data_dir) as replay:
        drops = replay.hold(feed, stamped=stamped)
        drops.feed_in_turn(
            job(spark, drops.folder, replay.output, replay.run(IMMEDIATE))
        )
        return replay.read(result)


def run_on_raw_files(
    spark: SparkSession, data_dir: str, feed: Feed, job: Job, *, result: str = ""
) -> DataFrame:
    """Run a job on a folder containing the feed's raw files."""
    with Replay(spark, data_dir) as replay:
        await_termination(
            job(spark, replay.raw_files(feed), replay.output, replay.run())
        )
        return replay.read(result)
