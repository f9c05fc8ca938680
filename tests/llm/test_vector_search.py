import math

import numpy as np
from pyspark.sql.functions import col, lit

from dropwise.llm.vector_search import (
    IndexBlock,
    TopKSearch,
    build_index,
    search,
    quantize_vector,
)


def table(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    conflicting_cols = {name: lit("extra") for name in ("score", "rank", "query_id")}
    return embeddings_df.withColumns(
        {"vector": quantize_vector(col("embedding"), 256), **conflicting_cols}
    )


def brute_force_top_k(rows, query_ids, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


def test_search_matches_brute_force_with_ties_duplicates_and_invalid_rows(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 12))
    vectors[::3] = vectors[0]
    valid_rows = [
        *enumerate(vectors.tolist()),
        (600, [0.0] * 12),
        (610, []),
        (620, [3.0, -2.0]),
        (630, [1e6 + 0.3] * 13),
    ]
    invalid_rows = [
        (640, None),
        (650, [1.0, None]),
        (660, [math.nan]),
        (670, [math.inf]),
        (680, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows + valid_rows[10:11])

    neighbors_df = search(
        build_index(vectors_df, 3, block_components=1000),
        vectors_df.where("vec_id % 10 = 0"),
        5,
        query_components=700,
    )

    assert sorted(neighbors_df.collect()) == list(
        brute_force_top_k(valid_rows, range(0, 640, 10), 5)
    )


def test_search_reads_few_exact_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 32))
    [block] = build_index(table(spark, list(enumerate(vectors.tolist())))).collect()
    top_k_search = TopKSearch(
        np.arange(20), np.floor(256 * vectors[:20]).astype(np.int64), 5
    )

    top_k_search.visit(IndexBlock(*block))

    assert top_k_search.best.shape == (3, 100) and top_k_search.reads < 0.02 * 20 * 2000


def test_fewer_rows_than_k_and_empty_table(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = table(spark, [])

    assert sorted(search(build_index(vectors_df), vectors_df, 5).collect()) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert search(build_index(vectors_df), empty_df, 5).collect() == []
    assert search(build_index(empty_df), vectors_df, 5).collect() == []
