"""File-based output tables with exactly-once batch writes.

`foreachBatch` may replay a batch after a failure. Each write therefore goes to a hidden staging directory
and is committed by renaming it to a path that identifies the batch. Readers never see partial writes, and
batches that are already committed are skipped. Like Spark checkpoints, this requires a file system with
atomic renames and a single writer at a time.

Each output has a small metadata file, so `read_output` only needs the path.
"""

import json
import math
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from dropwise import storage
from dropwise.functions.times import SECONDS_PER_DAY
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import Order
from dropwise.session import TASK_BYTES, cached, settings
from dropwise.sources import csv_format

_METADATA_FILE = "_output.json"
_STAGING_NAME = "_draft"
_VERSION_PATTERN = re.compile(r"[0-9]{10}(-[0-9]+)?")
_UNPARTITIONED = ""

_EPOCH_RANGE_PATTERN = re.compile(r"epochs-([0-9]+)-([0-9]+)")
_LOG_BUCKETS = 1024
_FOLDERS_PER_MERGE = 8

WRITE_OPTIONS = {"csv": csv_format.WRITE}
_READ_OPTIONS = {"csv": csv_format.OUTPUT_READ_OPTIONS}

# Writing small partitions is dominated by file system latency, so avoid coalescing them into one task.
_PARALLEL_WRITE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def force_evaluation(df: DataFrame) -> None:
    """Evaluate `df` with a no-op write. A stateful batch commits its state only when fully evaluated."""
    df.write.format("noop").mode("append").save()


class Output:
    """A directory of data files with a declared schema. Used directly for the output of Spark's file sink."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def declare(
        cls,
        root: str,
        template_df: DataFrame,
        format: str = "parquet",
        *,
        order: Order = Order(),
        part: str | None = None,
        **layout: list[str],
    ) -> Self:
        """Create or open the output at `root` with the schema of `template_df`. Existing metadata must match."""
        output = cls(template_df.sparkSession, root)
        schema = StructType(
            [StructField(field.name, field.dataType) for field in template_df.schema]
        )
        metadata = {
            "kind": cls.__name__,
            "format": format,
            "schema": schema.toNullable().jsonValue(),
            "order": list(order.columns),
            "descending": order.descending,
            "part": part,
            **layout,
        }
        path = f"{output.root}/{_METADATA_FILE}"
        if not storage.exists(output.spark, path):
            storage.write_text(output.spark, path, json.dumps(metadata))
        elif output._description != metadata:
            raise ValueError(f"{root} already holds a different kind of output")
        return output

    @cached_property
    def _description(self) -> dict:
        return json.loads(
            storage.read_text(self.spark, f"{self.root}/{_METADATA_FILE}")
        )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromJson(self._description["schema"])

    @property
    def order(self) -> Order:
        return Order(
            *self._description["order"], descending=self._description["descending"]
        )

    def is_empty(self) -> bool:
        """Return True if nothing has been committed yet."""
        return not storage.has_children(self.spark, self.root)

    def read(self) -> DataFrame:
        """Read the committed rows in the declared sort order, if any."""
        return self.order.sort(self._load(self._current_folders()))

    def leftovers(self) -> list[str]:
        """List stale directories. Call only when no write is running, or its staging directory is included."""
        names = storage.entries(self.spark, self.root)
        return sorted(
            f"{self.root}/{name}" for name in names if name.startswith(_STAGING_NAME)
        )

    def _current_folders(self) -> list[str]:
        return [] if self.is_empty() else [self.root]

    def _reader(self, schema: StructType) -> DataFrameReader:
        format = self._description["format"]
        return (
            self.spark.read.format(format)
            .schema(schema)
            .options(**_READ_OPTIONS.get(format, {}))
        )

    def _load(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return (
            self._reader(schema)
            .load(list(paths))
            .select(*(f"`{name}`" for name in schema.names))
        )

    def _draft(self, df: DataFrame, *partition_by: str) -> storage.OwnFolder:
        staging_dir = storage.OwnFolder(self.spark, self.root, _STAGING_NAME)
        format = self._description["format"]
        df.write.partitionBy(*partition_by).save(
            staging_dir.path, format, **WRITE_OPTIONS.get(format, {})
        )
        return staging_dir


class EpochTable(Output):
    """An append-only table with one `epoch=<number>` partition per batch."""

    def append(self, df: DataFrame, epoch: int) -> None:
        if storage.exists(self.spark, self._folder(epoch)):
            force_evaluation(df)
        else:
            self._draft(df).publish(self._folder(epoch))

    def read_epoch(self, epoch: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        path = self._folder(epoch)
        return self._load([path] if storage.exists(self.spark, path) else [])

    def read_history(self) -> DataFrame:
        """Read all rows, with an `epoch` column identifying the batch that wrote each one."""
        schema = StructType().add("epoch", "long")
        return self._load(
            self._current_folders(), StructType(schema.fields + self.schema.fields)
        )

    def _folder(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch}"


class RoutedTable(Output):
    """An append-only table partitioned by a low-cardinality `route` column."""

    def append(self, df: DataFrame, epoch: int) -> None:
        """Write all routes in a single pass. On replay, commit only the routes that are missing this batch."""
        staging_dir = self._draft(df, "route")
        for route in storage.list_children(self.spark, staging_dir.path):
            target_path = f"{self.root}/{route}/epoch={epoch}"
            if not storage.exists(self.spark, target_path):
                storage.move(self.spark, f"{staging_dir.path}/{route}", target_path)
        staging_dir.remove()


class ChangeLog(Output):
    """A log-structured table where each batch appends its changes and later batches look up rows by key.

    Declare it with the lookup `keys`. If `unique` columns are also given, a row supersedes earlier rows with the same
    values in those columns. Files are sorted by key hash, so lookups for a small batch skip most pages. Every eight
    directories are compacted into one, so each row is rewritten only about log8(batches) times.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._own: dict[str, storage.OwnFolder] = {}

    def append(
        self, df: DataFrame, epoch: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Append a batch, with tombstones for the `withdrawn` rows. New rows take precedence over these tombstones."""
        if any(last_epoch >= epoch for _, last_epoch in self._spans()):
            force_evaluation(df)
            return
        self._merge_before(epoch)
        changes_df = df.withColumn("_step", lit(2 * epoch + 1).cast("long"))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn("_step", lit(2 * epoch).cast("long"))
            )
        self._write(changes_df.withColumn("_bucket", self._bucket), epoch, epoch)

    def read(self) -> DataFrame:
        return self._visible(self._changes_in_shares(self._current_folders()))

    def read_epoch(self, epoch: int) -> DataFrame:
        """Read the rows added in `epoch`, which must be the latest batch."""
        return (
            self._changes([self._folder(epoch, epoch)])
            .where("_step % 2 = 1")
            .select(self.schema.names)
        )

    def near(self, df: DataFrame, before: int) -> DataFrame:
        """Read the hash buckets for the keys in `df` as they were prior to epoch `before`.

        The result may include other keys that hash to the same buckets.
        """
        return self._visible(self._changes_near(df, before))

    def matching(self, df: DataFrame, before: int, *conditions: Column) -> DataFrame:
        """Like `near`, but return only stored rows that match a row of `df` on the keys and `conditions`.

        Conditions use the aliases `stored` and `new`. If they hold for a superseded row, they must also hold for its
        replacement.
        """
        key_conditions = [
            col(f"stored.{key}") == col(f"new.{key}")
            for key in self._description["keys"]
        ]
        stored_df = self._changes_near(df, before).alias("stored")
        return self._visible(
            stored_df.join(df.alias("new"), [*key_conditions, *conditions], "left_semi")
        )

    def leftovers(self) -> list[str]:
        names = filter(
            _EPOCH_RANGE_PATTERN.fullmatch, storage.list_children(self.spark, self.root)
        )
        return (
            sorted(
                {f"{self.root}/{name}" for name in names} - set(self._current_folders())
            )
            + super().leftovers()
        )

    @property
    def _bucket(self) -> Column:
        return expr(partition_by_hash(self._description["keys"], _LOG_BUCKETS))

    def _folder(self, first_epoch: int, last_epoch: int) -> str:
        return f"{self.root}/epochs-{first_epoch}-{last_epoch}"

    def _spans(self) -> list[tuple[int, int]]:
        """Return the inclusive epoch range of each directory that has not been compacted into another."""
        matches = filter(
            None,
            map(
                _EPOCH_RANGE_PATTERN.fullmatch,
                storage.list_children(self.spark, self.root),
            ),
        )
        epoch_ranges = []
        for first, last in sorted(
            ((int(match[1]), int(match[2])) for match in matches),
            key=lambda r: (r[0], -r[1]),
        ):
            if not epoch_ranges or last > epoch_ranges[-1][1]:
                epoch_ranges.append((first, last))
        return epoch_ranges

    def _current_folders(self) -> list[str]:
        return [self._folder(*epoch_range) for epoch_range in self._spans()]

    def _changes(self, paths: Sequence[str]) -> DataFrame:
        """Read change records with `_bucket` and `_step`. `_step` increases by epoch and is even for tombstones."""
        return self._load(
            paths,
            StructType(list(self.schema)).add("_step", "long").add("_bucket", "long"),
        )

    def _changes_in_shares(self, paths: Sequence[str]) -> DataFrame:
        """Like `_changes`, but repartition by data size to bound the per-task sort in `_newest` as the table grows."""
        changes_df = self._changes(paths)
        unique_keys = self._description.get("unique")
        num_partitions = math.ceil(
            sum(storage.size(self.spark, path) for path in paths) / TASK_BYTES
        )
        if not unique_keys or num_partitions < 2:
            return changes_df
        return changes_df.repartition(
            max(num_partitions, self.spark.sparkContext.defaultParallelism),
            *unique_keys,
        )

    def _changes_near(self, df: DataFrame, before: int) -> DataFrame:
        paths = [
            self._folder(*epoch_range)
            for epoch_range in self._spans()
            if epoch_range[1] < before
        ]
        buckets = paths and [
            str(bucket) for (bucket,) in df.select(self._bucket).distinct().collect()
        ]
        return (
            self._changes(paths).where(f"_bucket IN ({', '.join(buckets)})")
            if buckets
            else self._changes([])
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if unique_keys := self._description.get("unique"):
            return aggregate(
                df, unique_keys, _row=max_by(struct(*df.columns), "_step")
            ).select("_row.*")
        return df

    def _visible(self, changes_df: DataFrame) -> DataFrame:
        return self._newest(changes_df).where("_step % 2 = 1").select(self.schema.names)

    def _merge_before(self, epoch: int) -> None:
        num_epochs = 1
        while epoch and epoch % (num_epochs * _FOLDERS_PER_MERGE) == 0:
            num_epochs *= _FOLDERS_PER_MERGE
        paths = [
            self._folder(*epoch_range)
            for epoch_range in self._spans()
            if epoch_range[0] >= epoch - num_epochs
        ]
        if len(paths) > 1:
            self._write(
                self._newest(self._changes_in_shares(paths)),
                epoch - num_epochs,
                epoch - 1,
            )
            for path in self._own.keys() & paths:
                self._own.pop(path).remove()

    def _write(self, changes_df: DataFrame, first_epoch: int, last_epoch: int) -> None:
        staging_dir = self._draft(changes_df.sortWithinPartitions("_bucket"))
        staging_dir.publish(self._folder(first_epoch, last_epoch))
        self._own[staging_dir.path] = staging_dir


class _VersionedTable(Output):
    """A table that commits each write as a version directory named `<sequence number>-<epoch>`.

    Non-streaming writes have no epoch and are never treated as replays.

    Superseded data is retained for one more write so that in-flight reads can finish. It is then deleted
    if the current run created it. Superseded versions from earlier runs are ignored but never deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._own: list[storage.OwnFolder] = []

    def leftovers(self) -> list[str]:
        active_paths = set(self._current_folders())
        version_paths = [f"{self.root}/{name}" for name in self._versions()]
        stale_paths = [
            f"{path}/{partition}"
            for path in version_paths
            for partition in self._unused(path, active_paths)
        ]
        return [*(path.rstrip("/") for path in stale_paths), *super().leftovers()]

    def _versions(self) -> list[str]:
        return [
            name
            for name in storage.list_children(self.spark, self.root)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _has(self, epoch: int | None) -> bool:
        return epoch is not None and any(
            version.endswith(f"-{epoch}") for version in self._versions()
        )

    def _commit(self, staging_dir: storage.OwnFolder, epoch: int | None) -> None:
        versions = self._versions()
        active_paths = set(self._current_folders())
        sequence = int(versions[-1].partition("-")[0]) + 1 if versions else 0
        staging_dir.publish(
            f"{self.root}/{sequence:010d}" + ("" if epoch is None else f"-{epoch}")
        )
        for version in list(self._own):
            for partition in self._unused(version.path, active_paths):
                version.remove(partition)
                if partition == _UNPARTITIONED:
                    self._own.remove(version)
        self._own.append(staging_dir)

    def _unused(self, version_path: str, active_paths: set[str]) -> list[str]:
        """Return a version's unused partition names, or `[_UNPARTITIONED]` if the whole version is unused."""
        return [] if version_path in active_paths else [_UNPARTITIONED]


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten by each write."""

    @classmethod
    def store(cls, root: str, df: DataFrame) -> DataFrame:
        """Overwrite the table at `root` with `df` and read it back."""
        table = cls.declare(root, df)
        table.replace(df)
        return table.read()

    def replace(
        self,
        df: DataFrame,
        epoch: int | None = None,
        *,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df`. `check` validates the staged data and can raise to abort the commit."""
        if self._has(epoch):
            force_evaluation(df)
            return
        if self.order.columns:
            # Cache because a global sort reads its input twice, first to sample the range partition bounds.
            with cached(df):
                staging_dir = self._draft(self.order.sort(df), *partition_by)
        else:
            staging_dir = self._draft(df, *partition_by)
        if check:
            check(self._load([staging_dir.path]))
        self._commit(staging_dir, epoch)

    def _current_folders(self) -> list[str]:
        return [f"{self.root}/{version}" for version in self._versions()[-1:]]


class KeyedTable(_VersionedTable):
    """A partitioned table where each write overwrites only the affected partitions.

    Declare it with `part`, an integer partition expression derived from the row key: `partition_by_date_weeks`,
    `partition_by_timestamp_weeks` or `partition_by_hash`. Each partition is read from the latest version that
    contains it and can have any number of files.
    """

    def append(self, df: DataFrame, epoch: int | None = None) -> None:
        """Append rows with new keys. If their partitions are also new, no existing data is read or rewritten."""
        self._merge(df, df.unionByName, epoch)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], epoch: int | None = None
    ) -> None:
        """Upsert the rows of `df`, which must be unique by `keys`. Key comparison is null-safe."""

        def merge_rows(stored_df: DataFrame) -> DataFrame:
            union_df = df.withColumn("_is_new", lit(True)).unionByName(
                stored_df.withColumn("_is_new", lit(False))
            )
            values = struct(*(name for name in df.columns if name not in keys))
            return aggregate(union_df, keys, _values=max_by(values, "_is_new")).select(
                *keys, "_values.*"
            )

        self._merge(df, merge_rows, epoch)

    def fold(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        epoch: int | None = None,
    ) -> None:
        """Union `df` with the stored rows and aggregate to one row per key using `reduce_fn`."""
        self._merge(df, lambda stored_df: reduce_fn(df.unionByName(stored_df)), epoch)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` belong to."""
        return self._read_parts(self._parts_of(df))

    @property
    def _part(self) -> Column:
        return expr(self._description["part"])

    def _merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        epoch: int | None,
    ) -> None:
        if self._has(epoch):
            force_evaluation(df)
        elif self.is_empty():
            self._write(merge_fn(self._load([])), epoch)
        else:
            with cached(df):
                if affected_partitions := self._parts_of(df):
                    self._write(merge_fn(self._read_parts(affected_partitions)), epoch)

    def _write(self, df: DataFrame, epoch: int | None) -> None:
        # Rebalance to avoid one small file per task per partition. Large partitions are still split across tasks.
        rebalanced_df = df.withColumn("part", self._part).hint("rebalance", "part")
        with settings(df.sparkSession, _PARALLEL_WRITE_CONFIG):
            staging_dir = self._draft(rebalanced_df, "part")
        self._commit(staging_dir, epoch)

    def _parts_of(self, df: DataFrame) -> set[str]:
        """Collect the partition directory names for `df`: at most one per bucket or calendar period."""
        return {
            f"part={value}" for (value,) in df.select(self._part).distinct().collect()
        }

    def _read_parts(self, partitions: set[str]) -> DataFrame:
        return self._load(
            [
                path
                for path in self._current_folders()
                if path.rpartition("/")[2] in partitions
            ]
        )

    def _current_folders(self) -> list[str]:
        latest_paths = {}
        for version in self._versions():
            path = f"{self.root}/{version}"
            latest_paths.update(
                {
                    name: f"{path}/{name}"
                    for name in storage.list_children(self.spark, path)
                }
            )
        return list(latest_paths.values())

    def _unused(self, version_path: str, active_paths: set[str]) -> list[str]:
        partitions = storage.list_children(self.spark, version_path)
        unused = [
            partition
            for partition in partitions
            if f"{version_path}/{partition}" not in active_paths
        ]
        return [_UNPARTITIONED] if unused == partitions else unused


def partition_by_date_weeks(column: str, weeks: int = 4) -> str:
    """Return a SQL expression that partitions a date column into periods of `weeks` weeks.

    A batch of recent rows then leaves historical partitions untouched.
    """
    return f"floor(unix_date({column}) / {7 * weeks})"


def partition_by_timestamp_weeks(column: str, weeks: int = 4) -> str:
    """Return the equivalent of `partition_by_date_weeks` for a timestamp column."""
    return f"floor(unix_seconds({column}) / {7 * weeks * SECONDS_PER_DAY})"


def partition_by_hash(keys: Sequence[str], num_buckets: int = 8) -> str:
    """Return a SQL expression that hashes rows evenly into partitions, for keys with no time component."""
    return f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"


def read_output(spark: SparkSession, root: str) -> DataFrame:
    """Read the committed rows from a job's output directory."""
    return _open_output(spark, root).read()


def list_leftovers(spark: SparkSession, root: str) -> list[str]:
    """List superseded versions and orphaned staging directories in a stopped job's output for retention cleanup."""
    return _open_output(spark, root).leftovers()


def _open_output(spark: SparkSession, root: str) -> Output:
    if not storage.exists(spark, f"{root}/{_METADATA_FILE}"):
        raise FileNotFoundError(
            f"{root} is not an output. A job with several results keeps each in a sub-folder."
        )
    classes = {
        cls.__name__: cls
        for cls in (
            Output,
            EpochTable,
            RoutedTable,
            ChangeLog,
            SnapshotTable,
            KeyedTable,
        )
    }
    return classes[Output(spark, root)._description["kind"]](spark, root)
