"""File and folder utilities for any Hadoop-compatible file system."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_HIDDEN_PREFIXES = (".", "_")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme, so every node resolves it the same way."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path like `to_uri`, but without percent-encoding, as Spark readers and writers expect."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the name of every entry in a folder, or nothing if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            yield listing.next().getPath().getName()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries."""
    return sorted(
        name for name in entries(spark, path) if not name.startswith(_HIDDEN_PREFIXES)
    )


def has_children(spark: SparkSession, path: str) -> bool:
    return any(not name.startswith(_HIDDEN_PREFIXES) for name in entries(spark, path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], hadoop_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def touch_files(spark: SparkSession, folder: str) -> None:
    """Set the modification time of a folder's non-hidden files to the current time."""
    for name in list_children(spark, folder):
        fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, time.time_ns() // 10**6, -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnFolder:
    """A uniquely named folder owned by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def publish(self, target: str) -> None:
        """Move the completed folder to its final path with a single rename."""
        move(self._spark, self.path, target)
        self.path = target

    def remove(self, child: str = "") -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder for intermediate data. Only local mode falls back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_folder().name}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="dropwise-", ignore_cleanup_errors=True)


def create_work_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = OwnFolder(spark, get_shared_folder(spark), f"dropwise-{label}")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to shared storage and read them back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate size statistics,
    so the result is broadcast when it is under the session's threshold and shuffled otherwise.
    """
    return _write_and_read_back(rows, create_work_folder(rows.sparkSession, label))


@contextmanager
def spilled(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a `with` block, then delete the files. Suited to per-batch steps."""
    folder = OwnFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "dropwise-batch"
    )
    try:
        yield _write_and_read_back(rows, folder, *partition_by)
    finally:
        folder.remove()


def _write_and_read_back(
    rows: DataFrame, folder: OwnFolder, *partition_by: str
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{folder.path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
