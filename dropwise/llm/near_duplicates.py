"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) and exact similarity verification.

Only the connected components are needed, which avoids materializing all pairs within a bucket:

1. Deduplicate identical texts, keeping the smallest id as the representative.
2. Verify each document against one candidate: the bucket leader (smallest id) with which it shares the most bands.
   This connects most of a duplicate cluster, regardless of its size, with one comparison per member.
3. Skip buckets that now contain a single component. From the rest, prune documents that share too few shingles
   with other components. This eliminates buckets whose members only share boilerplate.
4. Filter the remaining cross-component pairs in bounded tiles. Verify the best candidate for each component pair
   first, then every candidate that could still merge two components. Bucket sizes are never capped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from dropwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_heads,
    slice_by_budget,
    to_list_array,
)
from dropwise.llm.components import connected_components
from dropwise.llm.id_filter import may_be_among
from dropwise.llm.similarity_sketch import (
    PARITY_SKETCH_TYPE,
    SKETCH_TYPE,
    SimilarityConfig,
)
from dropwise.llm.tables import (
    Workspace,
    select_id_and_text,
    scratch,
    stored,
    text_digest,
    with_unique_ids,
)
from dropwise.llm.text import batched_udf, limit_batch_bytes, flat_bytes

TILE_SIDE = 1024

_PAIR_BATCH_SIZE = 2**15
_MEMBER_BATCH_SIZE = 2**12


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each document.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. Null texts and texts without words have no
    shingles and never match. Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the
    text with the smallest digest. Each task filters about `tile_side` squared candidate pairs at a time.
    """
    docs = with_unique_ids(select_id_and_text(docs))
    with scratch(docs.sparkSession, "near-duplicates") as workspace:
        sketch = batched_udf(similarity.describe, SKETCH_TYPE)(col("text")).alias(
            "sketch"
        )
        sketched_docs = docs.select("doc_id", text_digest().alias("digest"), sketch)
        sketches = workspace.store(sketched_docs.select("doc_id", "digest", "sketch.*"))
        representatives = (
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        representatives = workspace.store(representatives)
        components = _find_duplicate_components(
            docs,
            sketches.join(representatives, "doc_id", "left_semi"),
            similarity,
            tile_side,
            workspace,
        )

        doc_nodes = sketches.join(
            representatives.toDF("digest", "node"), "digest", "left"
        )
        doc_components = doc_nodes.withColumn("node", coalesce("node", "doc_id")).join(
            components, "node", "left"
        )
        result = doc_components.select(
            "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
        )
        return stored(
            result.withColumn("kept", col("doc_id") == col("component_id")),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    docs = with_unique_ids(docs)
    may_be_duplicate = may_be_among(duplicate_ids)
    return docs.where(~may_be_duplicate).unionByName(
        docs.where(may_be_duplicate).join(duplicate_ids, "doc_id", "left_anti")
    )


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_side: int,
    workspace: Workspace,
) -> DataFrame:
    """Return (`node`, `component`) for each sketched document connected to a document with a smaller id."""
    doc_buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    id_bounds = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")
    )
    collisions = workspace.store(
        doc_buckets.join(
            workspace.store(id_bounds.where("other_id < last").drop("last")), "bucket"
        )
    )
    candidate_ids = workspace.store(collisions.select("doc_id").distinct())
    texts = workspace.store(
        docs.where(may_be_among(candidate_ids)).join(candidate_ids, "doc_id")
    )

    band_counts = (
        collisions.where("doc_id > other_id").groupBy("doc_id", "other_id").count()
    )
    best_pairs = band_counts.groupBy("doc_id").agg(
        min_by("other_id", struct(-col("count"), "other_id")).alias("other_id")
    )
    components = connected_components(
        workspace.store(_verified(best_pairs, texts, similarity)), workspace
    )

    unresolved_members = workspace.store(
        _find_multi_component_buckets(
            _with_component(collisions, components), workspace
        )
    )
    unresolved_texts = workspace.store(
        texts.join(
            unresolved_members.select("doc_id", "component").distinct(), "doc_id"
        )
    )
    parity_sketch = batched_udf(similarity.outline, PARITY_SKETCH_TYPE)(
        col("text")
    ).alias("it")
    parity_sketches = unresolved_texts.select("doc_id", parity_sketch).select(
        "doc_id", "it.*"
    )
    parity_sketches = workspace.store(
        parity_sketches.join(
            _filter_by_shingle_overlap(unresolved_texts, similarity, workspace),
            "doc_id",
        )
    )
    for exhaustive in (False, True):
        members = _with_component(
            unresolved_members.join(parity_sketches, "doc_id", "left_semi"), components
        )
        pairs = workspace.store(
            _screened(
                _find_multi_component_buckets(members, workspace),
                parity_sketches,
                similarity,
                tile_side,
                exhaustive,
            )
        )
        if pairs.isEmpty():
            break
        edges = workspace.store(
            _verified(pairs, unresolved_texts.drop("component"), similarity)
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges), workspace)
    return components


def _with_component(memberships: DataFrame, components: DataFrame) -> DataFrame:
    joined = memberships.select("bucket", "doc_id").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`doc_id`, `other_id`) whose full shingle sets meet the similarity threshold."""

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            text_columns = (
                batch[name].cast(pa.large_binary()) for name in ("text", "other_text")
            )
            is_similar = [
                similarity.holds(left.as_py(), right.as_py())
                for left, right in zip(*text_columns)
            ]
            yield batch.select(["doc_id", "other_id"]).filter(is_similar)

    text_pairs = pairs.join(texts.toDF("other_id", "other_text"), "other_id").join(
        texts, "doc_id"
    )
    return text_pairs.mapInArrow(filter_similar_pairs, "doc_id long, other_id long")


def _find_multi_component_buckets(
    members: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return members of multi-component buckets with the bucket's `size`, `largest` component and `minority` count."""
    members = workspace.store(members)
    counts_by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = counts_by_bucket.agg(
        F.sum("count").alias("size"),
        max_by("component", struct("count", "component")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("minority"),
    )
    return members.join(workspace.store(bucket_stats.where("minority > 0")), "bucket")


def _filter_by_shingle_overlap(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the ids of texts that share enough shingles with other components for a match to be possible."""
    hashes = batched_udf(
        lambda batch: _hash_shingles(batch, similarity), "array<long>"
    )(col("text"))
    shingles = texts.select("doc_id", "component", explode(hashes).alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("common")
    )
    shingles_by_doc = shingles.join(
        workspace.store(shingle_flags.where("common")), "shingle", "left"
    ).groupBy("doc_id")
    meets_threshold = 100 * count("common") >= similarity.percent * count("*")
    return (
        shingles_by_doc.agg(meets_threshold.alias("enough"))
        .where("enough")
        .select("doc_id")
    )


def _hash_shingles(texts: pa.Array, similarity: SimilarityConfig) -> pa.ListArray:
    offsets, hashes = similarity.shingles(texts)
    return to_list_array(offsets, hashes.view(np.int64))


def _screened(
    members: DataFrame,
    parity_sketches: DataFrame,
    similarity: SimilarityConfig,
    tile_side: int,
    exhaustive: bool,
) -> DataFrame:
    """Return cross-component candidate pairs that share a bucket and pass the parity sketch filter.

    Unless `exhaustive` is set, only the best candidate for each component pair is returned. Each bucket is a tiled
    comparison matrix whose rows are the members outside its largest component and whose columns are all members.
    """

    def assign_blocks(count_col: str) -> tuple[Column, Column]:
        n_blocks = ceil(col(count_col) / tile_side)
        return pmod(xxhash64("doc_id"), n_blocks), sequence(
            lit(0).cast("long"), n_blocks - 1
        )

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    (row_block, all_row_blocks), (column_block, all_column_blocks) = assign_blocks(
        "minority"
    ), assign_blocks("size")
    in_minority = col("component") != col("largest")
    column_tiles = transform(
        all_row_blocks, lambda row: make_tile_key(row, column_block)
    )
    row_tiles = transform(
        all_column_blocks, lambda column: make_tile_key(row_block, column)
    )
    tiled_members = members.join(parity_sketches, "doc_id").withColumn(
        "tile",
        explode(
            when(in_minority, array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    member = struct(
        "doc_id",
        "component",
        "n_shingles",
        "outline",
        in_minority.alias("in_minority"),
        (in_minority & (col("tile.row") == row_block)).alias("is_row"),
        (col("tile.column") == column_block).alias("is_column"),
    )

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_budget(
                batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
            ):
                yield from _filter_candidate_pairs(
                    batch["members"][chunk], similarity, exhaustive
                )

    tiles = (
        tiled_members.groupBy("bucket", "tile")
        .agg(collect_list(member).alias("members"))
        .select("members")
    )
    candidates = tiles.mapInArrow(
        generate_candidates,
        "doc_id long, other_id long, group long, other_group long, mismatch long",
    )
    if exhaustive:
        return candidates.select("doc_id", "other_id").distinct()
    best_pairs = candidates.groupBy("group", "other_group").agg(
        F.min(struct("mismatch", "doc_id", "other_id")).alias("it")
    )
    return best_pairs.select("it.doc_id", "it.other_id")


def _filter_candidate_pairs(
    tiles: pa.ListArray, similarity: SimilarityConfig, exhaustive: bool
) -> Iterator[pa.RecordBatch]:
    members = tiles.flatten()
    ids, components, shingle_counts, in_minority, is_row, is_column = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in (
            "doc_id",
            "component",
            "n_shingles",
            "in_minority",
            "is_row",
            "is_column",
        )
    )
    parity_sketches = flat_bytes(members.field("outline"))[0].reshape(len(members), -1)
    offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
    rows = np.flatnonzero(is_row)
    row_tile_ids = offsets_to_segment_ids(offsets)[rows]
    widths = np.diff(offsets)[row_tile_ids]
    for chunk in slice_by_budget(widths, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], widths[chunk])
        right = ranges(offsets[row_tile_ids[chunk]], widths[chunk])
        # Pairs of minority members are generated in both orders, so keep only one.
        should_compare = is_column[right] & (
            ~in_minority[right] | (components[left] > components[right])
        )
        left = left[should_compare]
        right = right[should_compare]
        left, right = np.where(
            components[left] > components[right], [left, right], [right, left]
        )
        mismatch = similarity.mismatch(shingle_counts, parity_sketches, left, right)
        selected = np.flatnonzero(mismatch >= 0)
        if not exhaustive:
            selected = selected[
                np.lexsort(
                    [
                        mismatch[selected],
                        components[right[selected]],
                        components[left[selected]],
                    ]
                )
            ]
            selected = selected[
                run_heads(components[left[selected]])
                | run_heads(components[right[selected]])
            ]
        left, right = left[selected], right[selected]
        columns = [
            ids[left],
            ids[right],
            components[left],
            components[right],
            mismatch[selected],
        ]
        yield pa.record_batch(
            columns, ["doc_id", "other_id", "group", "other_group", "mismatch"]
        )
