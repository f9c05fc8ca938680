import random
import re

import numpy as np

from dropwise.llm import decontamination
from dropwise.llm.decontamination import Patterns, drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    record_calls,
    generate_sentence,
)

BENCHMARK_ITEMS = [
    *((seed, generate_sentence(seed, 25, 30)) for seed in (2, 9, 10)),
    (11, generate_sentence(10, 25, 30)),
    (11, "Short, but COMPLETE!"),
    (12, "東京"),
    (13, "echo " * 15),
    (None, "an item without id"),
    (14, None),
    (15, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(doc_id, text):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions),
    )


def test_contamination_matches_reference_search_across_slices(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "short but",
        "complete",
        "SHORT_but\ncomplete",
        "echo " * 20_000,
    ]
    for seed in range(100, 200):
        start = rng.randrange(16)
        leaked_words = generate_words(rng.choice([2, 9, 10]), 25, 30)[
            start : start + rng.randrange(8, 14)
        ]
        leaked_words += ["an item without id"] * (seed % 9 == 0)
        texts.append(
            ", ".join(generate_words(seed, rng.randrange(300), 30) + leaked_words)
        )
    docs = documents(spark, [*enumerate(texts), (10, texts[10]), (None, "東京")])
    expected = [reference_search(*row) for row in enumerate(texts)]

    contamination_df = find_contamination(docs, benchmark(spark), slice_bytes=250)
    cleaned_df = drop_contaminated(docs, benchmark(spark), slice_bytes=250)

    assert sorted(contamination_df.collect()) == expected
    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in cleaned_df.collect()) == [
        row[0] for row in expected if not row[-1]
    ]


def test_search_skips_most_positions_in_clean_text(monkeypatch):
    patterns = Patterns.build(np.arange(100), np.arange(91), np.zeros(91, int), 10)
    hash_counts = record_calls(
        monkeypatch, decontamination, "_block_hashes", lambda _, ends, *rest: len(ends)
    )

    matches = list(patterns.search(np.random.default_rng(0).integers(0, 1000, 80_000)))

    assert not any(len(starts) for starts, _ in matches) and sum(hash_counts) < 11_000


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, [], [], False)]
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
