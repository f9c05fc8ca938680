import random
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, octet_length

from dropwise.llm.sharding import assign_shards, difference
from dropwise.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def shard_by_text(docs, n_shards, *passthrough_cols, **options):
    return assign_shards(
        docs, n_shards, octet_length("text"), col("text"), *passthrough_cols, **options
    )


def spread(weights, shard_ids):
    return np.ptp(np.bincount(shard_ids, weights))


def test_differencing_on_textbook_example():
    weights = [8, 7, 6, 5, 4]

    assert difference(list(range(5)), weights, 2).tolist() == [1, 0, 1, 0, 0]


def test_differencing_balances_better_than_greedy_assignment():
    weights = sorted(random.Random(1).sample(range(10**6), 500), reverse=True)
    greedy_loads = np.zeros(8)
    for weight in weights:
        greedy_loads[greedy_loads.argmin()] += weight

    assert (
        spread(weights, difference(list(range(500)), weights, 8))
        < np.ptp(greedy_loads) / 10
    )


def test_multilevel_sharding_colocates_groups_and_assigns_contiguous_slots(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["hot"] * 200,
        "long" * 5000,
        *("x" * rng.randrange(900) + str(i) for i in range(400)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assignments = shard_by_text(
            documents(spark, rows), 4, col("text"), block_subsets=30
        ).collect()
    rerun_assignments = shard_by_text(
        documents(spark, reversed(rows), 1), 4, col("text"), block_subsets=30
    ).collect()

    slots_by_shard = defaultdict(list)
    for row in sorted(
        assignments, key=lambda row: (row.doc_id is not None, row.doc_id, row.slot)
    ):
        slots_by_shard[row.shard].append(row.slot)
    assert len(assignments) == len(rows) and set(assignments) == set(rerun_assignments)
    assert sorted(slots_by_shard) == [0, 1, 2, 3] and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {row.text for row in assignments}
    )
    assert (
        spread([row.size for row in assignments], [row.shard for row in assignments])
        <= 20
    )


def test_fewer_groups_than_shards_and_empty_table(spark):
    assignments_df = shard_by_text(
        documents(spark, [(1, "a"), (2, "bb"), (3, "bb")]), 16
    )

    assert sorted(assignments_df.collect()) == [
        (1, 1, 1, 0),
        (2, 2, 0, 0),
        (3, 2, 0, 1),
    ]
    assert shard_by_text(documents(spark, []), 16).collect() == []
