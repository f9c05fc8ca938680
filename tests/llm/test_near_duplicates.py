import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dropwise.llm import near_duplicates
from dropwise.llm.components import connected_components
from dropwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from dropwise.llm.similarity_sketch import SimilarityConfig
from dropwise.llm.tables import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    record_calls,
    generate_sentence,
)


def shingles_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts):
    shingles, group_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            group_ids[a] != group_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


def apply_random_edits(words, n_edits, seed, choices=10**9):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    unique_words = [f"n{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        # Limiting the replacement words puts many pairs just above or below the similarity threshold.
        *(
            apply_random_edits(generate_words(1, 100), seed % 5, seed, choices=1)
            for seed in range(150)
        ),
        *(" ".join(unique_words[start : start + 60]) for start in range(0, 200, 7)),
        *(" ".join(unique_words[300 : 304 + count]) for count in (40, 30, 22)),
        *(
            apply_random_edits(generate_words(2, 30_000), n_edits, n_edits)
            for n_edits in (0, 300, 3000)
        ),
        *(generate_sentence(seed, 40) for seed in range(10, 30)),
        *["ONE", "one  ", "tie tie tie"],
    ]
    random.Random(0).shuffle(texts)

    groups_df = find_near_duplicates(documents(spark, enumerate(texts)), tile_side=8)

    assert sorted(groups_df.collect()) == brute_force_groups(texts)


def test_hot_buckets_cost_one_comparison_per_document(spark, monkeypatch):
    duplicate_texts = [
        apply_random_edits(generate_words(1, 200), 1, seed) for seed in range(600)
    ] + [generate_sentence(1, 200)] * 300
    shared_prefix_texts = [
        f"{generate_sentence(2, 75)} {generate_sentence(seed, 30)}"
        for seed in range(10, 610)
    ]
    verified_counts = record_calls(
        monkeypatch, near_duplicates, "_verified", lambda df, *rest: df.count()
    )
    screened_counts = record_calls(
        monkeypatch, near_duplicates, "_screened", lambda df, *rest: df.count()
    )

    deduplicated_df = find_near_duplicates(
        documents(spark, enumerate(duplicate_texts + shared_prefix_texts))
    ).where("kept")

    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(900, 1500),
    ]
    assert sum(verified_counts) <= 1200 and sum(screened_counts) == 0


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_sentence(1, 50)
    docs = documents(
        spark,
        [
            (7, text),
            (7, text),
            (9, text + " more"),
            (None, text),
            (3, None),
            (4, None),
            (-1, ""),
        ],
    )

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (-1, ""),
        (3, None),
        (4, None),
        (7, text),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sketches_fill_every_bin_and_estimate_jaccard_similarity():
    config = SimilarityConfig(bands=250)
    texts = [
        "one",
        generate_sentence(1, 8),
        generate_sentence(1, 10),
        generate_sentence(1, 3000),
        apply_random_edits(generate_words(1, 3000), 150, 0),
    ]

    sketches = config.sketches(*config.shingles(pa.array(texts)))

    assert (sketches >> np.uint64(48) < 2 * config.bins).all()
    for a, b in combinations(range(len(texts)), 2):
        left = shingles_of(texts[a])
        right = shingles_of(texts[b])
        assert (sketches[a] == sketches[b]).mean() == pytest.approx(
            len(left & right) / len(left | right), abs=0.06
        )


def test_connected_components_of_long_chains_across_partitions(spark):
    nodes = random.Random(3).sample(range(-50, 500), 120)
    chains = nodes[:80], nodes[80:]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:])]
    ).repartition(3)

    with scratch(spark, "test") as workspace:
        components = connected_components(edges_df, workspace).collect()

    assert sorted(components) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
