"""Balance shard sizes using the Karmarkar-Karp largest differencing method.

Every indivisible group starts as a partial partition with one non-empty subset. The two partial partitions with the
largest spread are merged, pairing the heaviest subset of one with the lightest of the other, until only one remains.
Each task does this for a bounded block of groups, and the results are merged recursively in the same way.
Independently balanced blocks cannot compensate for a very large group, so the partial partitions with the largest
spread are merged first, and every other block offsets a proportional share of the resulting imbalance. The lightest
groups are assigned last to reduce any remaining skew.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from dropwise.llm.tables import Workspace, with_running_total

BLOCK_SUBSETS = 50_000

_WIDEST, _OTHERS = b"widest", b"others"


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column,
    group_key: Column,
    *passthrough_cols: Column,
    block_subsets: int = BLOCK_SUBSETS,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, balancing total shard sizes without splitting groups.

    Rows with the same `group_key`, including null, go to the same shard. Slots are numbered from 0 in `doc_id` order,
    nulls first; duplicate rows get distinct slots. A null size counts as 0. With fewer groups than shards, the last
    shards stay empty. Ties are broken by a digest of the group key, so the result is independent of input partitioning.

    Returns `doc_id`, `size`, the `passthrough_cols`, `shard` and `slot`. Each task holds at most about `block_subsets`
    weights, and a group counts as one weight regardless of its size.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    workspace = Workspace(docs.sparkSession, "shards")
    group_digest = coalesce(unhex(sha2(group_key.cast("string"), 256)), lit(b""))
    weight = coalesce(size.cast("long"), lit(0))
    df = workspace.store(
        docs.select(
            "doc_id",
            weight.alias("size"),
            *passthrough_cols,
            group_digest.alias("_group"),
        )
    )
    groups = df.groupBy(col("_group").alias("part")).agg(
        lit(0).alias("subset"), F.sum("size").alias("weight")
    )
    assignments = _assign_groups(
        workspace.store(groups), shards, max(block_subsets, 4 * shards), workspace
    )
    sharded = df.join(
        assignments.select(col("part").alias("_group"), "shard"), "_group"
    ).drop("_group")
    return with_running_total(sharded, "slot", lit(1), ["doc_id", "size"], ["shard"])


def _assign_groups(
    groups: DataFrame, shards: int, block_subsets: int, workspace: Workspace
) -> DataFrame:
    """Assign a `shard` to each group (`part`), partitioning the heavier groups before merging in the lightest."""
    lightest = workspace.store(groups.orderBy("weight", "part").limit(block_subsets))
    heavier = workspace.store(groups.join(broadcast(lightest), "part", "left_anti"))
    heavier = _assign_subsets(heavier, shards, block_subsets, workspace).select(
        "part", "weight", col("shard").alias("subset")
    )
    shard_loads = heavier.groupBy(lit(_OTHERS).alias("part"), "subset").agg(
        F.sum("weight").alias("weight")
    )
    assignments = _assign_subsets(
        lightest.unionByName(shard_loads), shards, block_subsets + shards, workspace
    )
    is_shard_load = col("part") == _OTHERS
    heavier = heavier.join(
        broadcast(assignments.where(is_shard_load).select("subset", "shard")), "subset"
    )
    return heavier.select("part", "shard").union(
        assignments.where(~is_shard_load).select("part", "shard")
    )


def _assign_subsets(
    subsets: DataFrame, shards: int, block_subsets: int, workspace: Workspace
) -> DataFrame:
    """Assign a final `shard` to each (`part`, `subset`), given the subset weights of the partial partitions."""
    n_subsets, total_weight = subsets.agg(count("*"), F.sum("weight")).first()
    if n_subsets <= block_subsets:
        combined = workspace.store(
            _combine_blocks(subsets.withColumn("block", lit(_WIDEST)), shards)
        )
        return combined.select("part", "subset", "weight", col("target").alias("shard"))

    spread = F.max("weight") - when(count("*") == shards, F.min("weight")).otherwise(0)
    spreads = subsets.groupBy("part").agg(spread.alias("spread"))
    widest_parts = spreads.orderBy(desc("spread"), "part").limit(
        block_subsets // shards
    )
    widest_parts = broadcast(
        workspace.store(widest_parts.select("part", lit(_WIDEST).alias("block")))
    )
    initial_assignments = _assign_block_targets(
        subsets.join(widest_parts, "part").toArrow(), shards
    )
    shard_loads = np.bincount(
        initial_assignments["target"], initial_assignments["weight"], shards
    )

    block_id = (
        pmod(xxhash64("part"), lit(math.ceil(n_subsets / block_subsets)))
        .cast("string")
        .cast("binary")
    )
    blocks_df = subsets.join(widest_parts, "part", "left").withColumn(
        "block", coalesce("block", block_id)
    )
    combined = workspace.store(
        _combine_blocks(
            blocks_df, shards, shard_loads / max(1, total_weight - shard_loads.sum())
        )
    )
    next_level = (
        combined.groupBy("block", "target")
        .agg(F.sum("weight"))
        .toDF("part", "subset", "weight")
    )
    assignments = (
        _assign_subsets(next_level, shards, block_subsets, workspace)
        .drop("weight")
        .toDF("block", "target", "shard")
    )
    return combined.join(assignments, ["block", "target"]).select(
        "part", "subset", "weight", "shard"
    )


def _combine_blocks(
    blocks_df: DataFrame, shards: int, imbalance: Sequence[float] = ()
) -> DataFrame:
    def combine_block(block: pa.Table) -> pa.Table:
        return _assign_block_targets(
            block, shards, () if block["block"][0].as_py() == _WIDEST else imbalance
        )

    schema = "part binary, subset int, weight long, block binary, target int"
    return blocks_df.groupBy("block").applyInArrow(combine_block, schema)


def _assign_block_targets(
    block: pa.Table, shards: int, imbalance: Sequence[float] = ()
) -> pa.Table:
    """Merge a block into one partial partition, with initial shard loads of `imbalance` times the block's weight."""
    block = block.sort_by([("part", "ascending"), ("subset", "ascending")])
    part_ids = block["part"].combine_chunks().dictionary_encode().indices.to_pylist()
    weights = block["weight"].to_pylist()
    initial_loads = (
        np.rint(np.multiply(imbalance, sum(weights))).astype(np.int64).tolist()
    )
    return block.append_column(
        "target",
        [
            difference(
                [-1] * len(initial_loads) + part_ids, initial_loads + weights, shards
            )[len(initial_loads) :]
        ],
    )


def difference(part_ids: list[int], weights: list[int], shards: int) -> np.ndarray:
    """Return each weight's shard (0 is heaviest). Weights sharing a part id are subsets of one partial partition."""
    empty_subset = (0, -1)
    partitions: dict[int, list[tuple[int, int]]] = {}
    for item, (part_id, weight) in enumerate(zip(part_ids, weights)):
        partitions.setdefault(part_id, []).append((weight, item))

    def make_heap_entry(partition_id: int, subsets: list[tuple[int, int]]) -> tuple:
        subsets = sorted(
            subsets + [empty_subset] * (shards - len(subsets)), reverse=True
        )
        return subsets[-1][0] - subsets[0][0], partition_id, subsets

    # Union-find: a subset is (total weight, root). The root is its highest item index, reached through `parent`.
    parent = list(range(len(weights)))
    heap = [
        make_heap_entry(partition_id, subsets)
        for partition_id, subsets in partitions.items()
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = []
        for (left_weight, left_root), (right_weight, right_root) in zip(
            left, reversed(right)
        ):
            child, root = (
                (left_root, right_root)
                if left_root < right_root
                else (right_root, left_root)
            )
            if child >= 0:
                parent[child] = root
            subsets.append((left_weight + right_weight, root))
        heapq.heappush(heap, make_heap_entry(partition_id, subsets))

    shard_by_item = {
        item: shard for _, _, subsets in heap for shard, (_, item) in enumerate(subsets)
    }
    for item in reversed(range(len(weights))):
        shard_by_item[item] = shard_by_item[parent[item]]
    return np.array([shard_by_item[item] for item in range(len(weights))], np.int32)
