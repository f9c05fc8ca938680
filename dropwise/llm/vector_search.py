"""Exact top-k inner product search using vector-approximation files (VA-files; Weber, Schek and Blott, 1998).

Each dimension is quantized into cells, and each vector is approximated by its cell indices. Scanning the
approximations gives a lower and an upper bound on each score. Exact vectors are then read in descending order of
score upper bound (the distance lower bound) until no remaining vector can change the k-th result. The index is a
table of independently quantized blocks, so building it requires no sampling or separate statistics pass.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from dropwise.llm.arrays import from_list_array, slice_by_budget
from dropwise.llm.tables import Workspace, stored

CELL_BITS = 6
BLOCK_COMPONENTS = 2**18
QUERY_COMPONENTS = 2**22

_BLOCK_SCHEMA = "ids binary, cells binary, lows binary, highs binary, vectors binary"
_QUERY_BATCH_SIZE = 128
_MAX_SQUARED_LENGTH = 2.0**62


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Null, infinite and out-of-range components become null."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def build_index(
    vectors: DataFrame, bits: int = CELL_BITS, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Build and store an index of integer vectors (`vec_id`, `vector`) with 2**`bits` quantile cells per dimension.

    Rows with a null ID, vector or component are dropped, as are vectors whose norm could overflow a 64-bit score.
    Duplicate IDs keep the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell's number must take 1 to 8 bits")

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_budget(
                batch["vector"].value_lengths().to_numpy(), block_components
            ):
                matrix = _to_matrix(batch["vector"][chunk])
                sorted_values = np.sort(matrix, axis=0)
                lows = sorted_values[np.arange(2**bits) * len(matrix) >> bits]
                cells = np.column_stack(
                    [
                        np.searchsorted(*edges_and_values, "right") - 1
                        for edges_and_values in zip(lows.T, matrix.T)
                    ]
                )
                highs = lows.copy()
                np.maximum.at(highs, (cells, np.arange(matrix.shape[1])), matrix)
                ids = batch["vec_id"][chunk].to_numpy()
                block = {
                    "ids": ids,
                    "cells": cells.astype(np.uint8),
                    "lows": lows,
                    "highs": highs,
                    "vectors": matrix,
                }
                yield pa.record_batch(
                    {name: [values.tobytes()] for name, values in block.items()}
                )

    return stored(
        _clean_vectors(vectors).mapInArrow(build_blocks, _BLOCK_SCHEMA), "vector-index"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    query_components: int = QUERY_COMPONENTS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` top-scoring matches per query.

    Queries (`vec_id`, `vector`) are cleaned as in `build_index` and never match a vector with the same ID. Ties
    are broken by ascending ID. Queries are broadcast in blocks of about `query_components` values, with one index
    scan per block, and each task emits only its local top `k` per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    workspace = Workspace(index.sparkSession, "vector-search")
    queries = workspace.store(_clean_vectors(queries))
    n_components = queries.agg(count("*") * (F.max(size("vector")) + k)).first()[0] or 1
    n_blocks = math.ceil(n_components / query_components)
    scan_results = []
    for block_id in range(n_blocks):
        block = queries.where(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
        ).toArrow()
        broadcast_queries = spark.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), _to_matrix(block["vector"].combine_chunks()))
        )
        scan_results.append(workspace.store(_scan_index(index, broadcast_queries, k)))
        broadcast_queries.destroy()
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = reduce(DataFrame.union, scan_results).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.where(col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_LENGTH))
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    offsets, values = from_list_array(lists)
    matrix = np.zeros((len(lists), np.diff(offsets).max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < np.diff(offsets)[:, None]] = values
    return matrix


def _scan_index(index: DataFrame, broadcast_queries: Broadcast, k: int) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = broadcast_queries.value
        chunks = [
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE)
        ]
        searchers = [TopKSearch(ids[chunk], vectors[chunk], k) for chunk in chunks]
        for batch in batches:
            for row in range(len(batch)):
                block = IndexBlock(**batch[row : row + 1].to_pylist()[0])
                for searcher in searchers:
                    searcher.visit(block)
        for searcher in searchers:
            query_indices, vec_ids, scores = searcher.best
            yield pa.record_batch(
                {
                    "query_id": searcher.ids[query_indices],
                    "vec_id": vec_ids,
                    "score": scores,
                }
            )

    return index.mapInArrow(scan_partition, "query_id long, vec_id long, score long")


class IndexBlock:
    """A deserialized index row holding the exact vectors and the midpoints and half-widths of their cells."""

    def __init__(
        self, ids: bytes, cells: bytes, lows: bytes, highs: bytes, vectors: bytes
    ):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.int64).reshape(len(self.ids), -1)
        cells = np.frombuffer(cells, np.uint8).reshape(self.vectors.shape)
        cell_bounds = (
            np.frombuffer(buffer, np.int64).reshape(-1, cells.shape[1])
            for buffer in (lows, highs)
        )
        low, high = (
            np.take_along_axis(bounds, cells, axis=0) for bounds in cell_bounds
        )
        self.middles = (low + high) / 2
        self.reaches = (high - low) / 2
        self.largest = max(-low.min(), high.max())


class TopKSearch:
    """Running top-k results for a batch of queries. `reads` counts the exact vectors that were read."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best = np.empty((3, 0), np.int64)  # Rows: query index, vector ID, score.
        self.to_beat = np.full(len(ids), -np.inf)
        self.reads = 0

    def visit(self, block: IndexBlock) -> None:
        n_dims = min(self.vectors.shape[1], block.vectors.shape[1])
        vectors = self.vectors[:, :n_dims]
        abs_vectors = np.abs(self.vectors[:, :n_dims]).astype(float)
        approx_scores = vectors.astype(float) @ block.middles[:, :n_dims].T
        rounding_error = (
            abs_vectors.sum(axis=1, keepdims=True)
            * block.largest
            * (n_dims + 2)
            * 2.0**-50
        )
        max_error = abs_vectors @ block.reaches[:, :n_dims].T + rounding_error
        not_self_match = self.ids[:, None] != block.ids
        upper_bounds = approx_scores + max_error
        lower_bounds = np.where(not_self_match, approx_scores - max_error, -np.inf)

        kth_lower_bound = (
            np.partition(lower_bounds, -self.k, axis=1)[:, -self.k]
            if len(block.ids) >= self.k
            else -np.inf
        )
        queries, rows = np.nonzero(
            not_self_match
            & (upper_bounds >= np.maximum(self.to_beat, kth_lower_bound)[:, None])
        )
        order = np.lexsort([-upper_bounds[queries, rows], queries])
        queries = queries[order]
        rows = rows[order]
        batch_size = self.k
        while len(queries):
            in_batch = _rank_within_key(queries) < batch_size
            scores = np.einsum(
                "ij,ij->i",
                vectors[queries[in_batch]],
                block.vectors[rows[in_batch], :n_dims],
            )
            self._admit(
                np.array([queries[in_batch], block.ids[rows[in_batch]], scores])
            )
            is_pending = ~in_batch & (
                upper_bounds[queries, rows] >= self.to_beat[queries]
            )
            queries = queries[is_pending]
            rows = rows[is_pending]
            batch_size = min(2 * batch_size, 256)

    def _admit(self, candidates: np.ndarray) -> None:
        self.reads += candidates.shape[1]
        merged = np.hstack([self.best, candidates])
        merged = merged[:, np.lexsort([merged[1], -merged[2], merged[0]])]
        ranks = _rank_within_key(merged[0])
        self.best = merged[:, ranks < self.k]
        queries, _, scores = merged[:, ranks == self.k - 1]
        self.to_beat[queries] = scores


def _rank_within_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank among elements with the same key."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
