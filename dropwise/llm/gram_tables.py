"""Hash-partitioned tables with composite integer keys, for n-gram sets too large to shuffle as one row per n-gram.

Each table partition is one block of up to about a million entries. Keys are hashed on all columns and deduplicated
before the shuffle, so frequent words or phrases cause no partition skew. Tables and the blocks that query them are
bucketed by partition, so a lookup shuffles only requests and responses.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from dropwise import storage
from dropwise.llm.arrays import mix64, run_heads, slice_by_budget
from dropwise.llm.blocks import (
    BLOCK_SCHEMA,
    pack_blocks,
    unpack_blocks,
    unpack_with_offsets,
)
from dropwise.llm.grouping import Columns, Groups, find_key_indices
from dropwise.llm.tables import shuffle_cleanup
from dropwise.session import settings

_PARTS_PER_BUCKET = 6
_REQUEST_BLOCKS_PER_PART = 8
_REQUEST_BYTES = 3 * 2**20
_SOURCE_BYTES_PER_BUCKET = 16 * 2**20

# Without concurrent writers, Spark sorts all of a task's blocks by bucket before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 128}


def _group_by_partition(
    keys: Columns, num_parts: int, extra_keys: Sequence[np.ndarray] = ()
) -> Groups:
    """Group rows by partition id, `keys` and any `extra_keys`. The partition id is a multiply-shift hash of `keys`."""
    hashes = np.zeros(len(keys[0]), np.uint64)
    for column, multiplier in zip(keys, mix64(np.arange(len(keys))) | np.uint64(1)):
        hashes += column.view(np.uint64)
        hashes *= multiplier
    hashes >>= np.uint64(32)
    hashes *= np.uint64(num_parts)
    hashes >>= np.uint64(32)
    return Groups([hashes.view(np.int64), *keys, *extra_keys])


def _pack_by_partition(groups: Groups, values: Columns, sender: int) -> pa.Table:
    part_ids, *keys = groups.keys()
    starts = np.flatnonzero(run_heads(part_ids))
    return pack_blocks(
        keys + values, part_ids[starts].tolist(), starts.tolist(), sender
    )


def partial_sums(
    keys: Columns,
    values: Columns,
    num_parts: int,
    sender: int,
    extra_keys: Sequence[np.ndarray] = (),
) -> pa.Table:
    """Sum `values` per key, or count rows if `values` is empty, and pack the results by target partition.

    `extra_keys` are additional grouping columns that do not affect partitioning. They follow the keys in the output.
    """
    groups = _group_by_partition(keys, num_parts, extra_keys)
    return _pack_by_partition(
        groups, list(map(groups.sums, values)) or [groups.sizes()], sender
    )


def coalesce_blocks(blocks: DataFrame, num_tasks: int) -> DataFrame:
    """Coalesce stored blocks to `num_tasks`, or one per core if more, so small or empty buckets share a task."""
    return blocks.coalesce(
        max(num_tasks, blocks.sparkSession.sparkContext.defaultParallelism)
    )


def flat_map_blocks(
    blocks: DataFrame,
    map_fn: Callable[[int, Columns], pa.Table],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply `map_fn` to each block's partition id and columns, and return all resulting rows."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, part_id in enumerate(batch["part"].to_pylist()):
                yield from map_fn(
                    part_id, unpack_blocks(batch.take([row_idx]))
                ).to_batches()

    return blocks.mapInArrow(map_batches, schema)


def merge_by_partition(
    blocks: DataFrame, num_parts: int, merge_fn: Callable[[int, Columns], Columns]
) -> DataFrame:
    """Group blocks by target partition and merge each group into one block with `merge_fn`."""

    def merge(rows: pa.Table) -> pa.Table:
        part_id = rows["part"][0].as_py()
        return pack_blocks(merge_fn(part_id, unpack_blocks(rows)), [part_id])

    return (
        blocks.repartition(_choose_bucket_count(blocks, num_parts), "part")
        .groupBy("part")
        .applyInArrow(merge, BLOCK_SCHEMA)
    )


def _choose_bucket_count(blocks: DataFrame, num_parts: int) -> int:
    spark = blocks.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism, num_parts // _PARTS_PER_BUCKET
    )
    return min(
        target_buckets,
        num_parts,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def estimate_bucket_count(source: DataFrame) -> int:
    """Estimate the bucket count for `source`, assuming full input splits and at least one per shuffle partition."""
    conf = source.sparkSession._jsparkSession.sessionState().conf()
    target_buckets = math.ceil(
        source.rdd.getNumPartitions()
        * conf.filesMaxPartitionBytes()
        / _SOURCE_BYTES_PER_BUCKET
    )
    return min(
        max(target_buckets, conf.numShufflePartitions()), conf.bucketingMaxBuckets()
    )


def store_request_blocks(blocks: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write blocks to a new directory and read them back, bucketed so that `look_up` does not shuffle them."""
    # The catalog would resolve a relative path against its warehouse directory.
    spark = blocks.sparkSession
    path = storage.qualify_path(blocks.sparkSession, path)
    with settings(spark, _UNSORTED_WRITE_CONF):
        _write_buckets(blocks, path, buckets, "zstd")
    return _read_buckets(spark, path, buckets, blocks.schema.toDDL())


def _write_buckets(
    blocks: DataFrame, path: str, buckets: int, compression: str
) -> None:
    spark = blocks.sparkSession
    table_name = _temp_table_name()
    with shuffle_cleanup(spark):
        blocks.write.bucketBy(buckets, "part").saveAsTable(
            table_name, "parquet", path=path, compression=compression
        )
    spark.sql(f"DROP TABLE {table_name}")


def _read_buckets(
    spark: SparkSession, path: str, buckets: int, schema: str
) -> DataFrame:
    # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
    table_name = _temp_table_name()
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    layout = f"CLUSTERED BY (part) INTO {buckets} BUCKETS LOCATION '{location}'"
    spark.sql(f"CREATE TABLE {table_name} ({schema}) USING parquet {layout}")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class GramTable:
    """Location and layout of a stored table. Each block has `width` key columns and `values` value columns."""

    path: str
    width: int
    values: int
    parts: int
    buckets: int

    @classmethod
    def write(
        cls, blocks: DataFrame, path: str, width: int, values: int, num_parts: int
    ) -> "GramTable":
        buckets = _choose_bucket_count(blocks, num_parts)
        _write_buckets(blocks, path, buckets, "none")
        return cls(path, width, values, num_parts, buckets)

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_buckets(spark, self.path, self.buckets, BLOCK_SCHEMA)

    def distinct(self, lookup_keys: Columns) -> Groups:
        """Deduplicate a block's lookup keys, in the order used by both requests and responses."""
        return _group_by_partition(
            lookup_keys[: self.width], self.parts, lookup_keys[self.width :]
        )

    def answer(self, partition: pa.Table, requests: pa.Table) -> pa.Table:
        """Look up each request's keys and return their values, routed to its sender. Missing keys yield zero."""
        columns = unpack_blocks(partition) or [np.empty(0, np.int64)] * (
            self.width + self.values
        )

        def build_responses(batch: pa.Table) -> pa.Table:
            lookup_keys, offsets = zip(*unpack_with_offsets(batch))
            row_idx = find_key_indices(
                columns[: self.width], list(lookup_keys[: self.width])
            )
            results = [
                np.append(values, 0).take(row_idx) for values in columns[self.width :]
            ]
            if len(lookup_keys) > self.width:
                results[-1] *= lookup_keys[-1]
            part_id = batch["part"][0].as_py() % self.parts
            return pack_blocks(
                results, batch["sender"].to_pylist(), offsets[0][:-1].tolist(), part_id
            )

        mean_bytes = requests.nbytes // max(1, len(requests))
        slices = slice_by_budget(np.full(len(requests), mean_bytes), _REQUEST_BYTES)
        return pa.concat_tables(
            [
                pack_blocks([], []),
                *(build_responses(requests[row_slice]) for row_slice in slices),
            ]
        )


def _temp_table_name() -> str:
    return f"dropwise_grams_{uuid.uuid4().hex}"


class LookupResult(NamedTuple):
    """A block, the values returned by each of its lookups (`found`), and its partition's side input (`mail`)."""

    part: int
    block: Columns
    found: list[Columns]
    mail: Columns


def look_up(
    askers: DataFrame,
    lookups: Sequence[tuple[GramTable, Callable[[Columns], Columns]]],
    result_fn: Callable[[LookupResult], pa.Table],
    schema: str = BLOCK_SCHEMA,
    mail: DataFrame | None = None,
) -> DataFrame:
    """Run `lookups` for each stored block in `askers` and return the rows that `result_fn` builds from the results.

    A lookup pairs a table with a function that extracts keys from a block. The function may append a 0/1 mask marking
    the keys that need the table's last value column. Other keys get zero for it, which reduces shuffle size.
    `mail` is an optional side input of blocks, routed by partition id.
    """
    num_blocks = askers.count()
    inputs = [
        _ask(askers, num_blocks, table, keys_of) for table, keys_of in lookups
    ] + [mail] * (mail is not None)
    messages = reduce(
        DataFrame.union, (df.withColumn("topic", lit(i)) for i, df in enumerate(inputs))
    )

    def process_block(block: pa.Table, received: pa.Table) -> pa.Table:
        def unpack_topic(topic: int) -> Columns:
            return unpack_blocks(
                received.filter(received["topic"].to_numpy() == topic).sort_by("sender")
            )

        columns, results = unpack_blocks(block), []
        for topic, (table, keys_of) in enumerate(lookups):
            group_ids = table.distinct(keys_of(columns)).places()
            results.append(
                [
                    values.take(group_ids)
                    for values in unpack_topic(topic) or [group_ids] * table.values
                ]
            )
        return result_fn(
            LookupResult(
                block["part"][0].as_py(), columns, results, unpack_topic(len(lookups))
            )
        )

    return (
        askers.groupBy("part")
        .cogroup(messages.groupBy("part"))
        .applyInArrow(process_block, schema)
    )


def _ask(
    askers: DataFrame,
    count: int,
    table: GramTable,
    keys_of: Callable[[Columns], Columns],
) -> DataFrame:
    table_blocks = table.read(askers.sparkSession)
    askers = coalesce_blocks(askers, count // _PARTS_PER_BUCKET)
    requests = flat_map_blocks(
        askers,
        lambda part_id, columns: _pack_by_partition(
            table.distinct(keys_of(columns)), [], part_id
        ),
    )
    # Replicate a table that is small relative to its input, so each partition's requests fit in a task's memory.
    if (replicas := math.ceil(count / (_REQUEST_BLOCKS_PER_PART * table.parts))) > 1:
        replica_part_ids = sequence(
            "part", lit(replicas * table.parts - 1), lit(table.parts)
        )
        table_blocks = table_blocks.withColumn("part", explode(replica_part_ids))
        requests = requests.withColumn(
            "part", col("part") + pmod(xxhash64("sender"), replicas) * table.parts
        )
    cogrouped = table_blocks.groupBy("part").cogroup(requests.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda partition, part_requests: table.answer(partition, part_requests),
        BLOCK_SCHEMA,
    )
