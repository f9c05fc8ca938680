import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dropwise.llm import quality
from dropwise.llm.arrays import lengths_to_offsets
from dropwise.llm.block_max import BlockMaxIndex
from dropwise.llm.examples import sample_labelled_documents
from dropwise.llm.quality import QualitySettings, fit_quality, score_quality
from dropwise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_sentence,
)

# Synthetic placeholders for insults.
INSULTS = ["grobnik", "grobling", "snarf", "blurgh", "vexwit", "zib"]
SMALL_SETTINGS = QualitySettings(buckets=2**14, min_steps=400)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, verdict int").coalesce(1)


def make_toxic_text(seed):
    return " ".join(
        generate_words(seed, 120) + random.Random(seed).choices(INSULTS, k=4)
    )


def make_low_quality_text(seed):
    words = generate_words(seed, 80)
    return [
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        f"{words[0]} " * 80,
    ][seed // 4 % 3]


TOXIC_TEXTS = [
    make_toxic_text(seed) if seed % 7 == 0 else generate_sentence(seed, 120)
    for seed in range(500)
]
TOXIC_TEXTS += [*EDGE_CASE_TEXTS, generate_sentence(1, 50_000)]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels_df = labels(spark, [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(350)])
    return fit_toxicity(documents(spark, enumerate(TOXIC_TEXTS)), labels_df, "verdict")


def test_drops_held_out_toxic_documents_and_keeps_clean_ones(spark, toxicity_model):
    docs_df = documents(
        spark, [*enumerate(TOXIC_TEXTS), (None, "no id"), (499, TOXIC_TEXTS[499])]
    )

    filtered_df = drop_toxic(docs_df, toxicity_model)

    clean_ids = [
        doc_id for doc_id in range(len(TOXIC_TEXTS)) if doc_id % 7 or doc_id >= 500
    ]
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*clean_ids, None, 499]
    )


def test_neighbour_cosine_similarities_are_exact_and_scores_are_calibrated(
    spark, toxicity_model
):
    terms = toxicity_model.terms.to_pylist()

    def count_terms(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        term_counts = Counter(
            words
            + [word[:n] + "*" for word in words for n in (4, 5, 6) if len(word) >= n]
        )
        return [*(term_counts[term] for term in terms), len(words)]

    counts = np.array(list(map(count_terms, TOXIC_TEXTS)))
    doc_freq = (counts > 0).sum(axis=0)
    vectors = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq)))
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    scores = collect_by_id(
        score_toxicity(documents(spark, enumerate(TOXIC_TEXTS)), toxicity_model)
    )

    for doc_id in range(350, 500):
        cosines, neighbours = (
            vectors[:350] @ vectors[doc_id],
            scores[doc_id]["neighbours"],
        )
        neighbour_cosines = [
            neighbour["cosine"]
            for neighbour in neighbours
            for _ in range(neighbour["examples"])
        ]
        assert neighbour_cosines[:10] == pytest.approx(
            sorted(cosines, reverse=True)[:10]
        )
        assert all(
            neighbour["cosine"] == pytest.approx(cosines[neighbour["example_id"]])
            for neighbour in neighbours
        )
    assert (
        np.mean(
            [
                (scores[doc_id]["score"] - (doc_id % 7 == 0)) ** 2
                for doc_id in range(350, 500)
            ]
        )
        < 0.01
    )
    assert scores[500] == {
        "doc_id": 500,
        "score": pytest.approx(1 / 7, abs=0.01),
        "terms": [],
        "neighbours": [],
    }


def test_toxicity_model_retains_all_significant_terms(spark):
    # 600 synthetic placeholders for insults, each with three unique prefixes.
    insults = [
        [f"{letter}{group:03}snarf" for letter in "abcd"] for group in range(150)
    ]
    texts = [
        " ".join(
            generate_words(seed, 30)
            + (insults[seed // 4 % 150] if seed % 4 == 0 else [])
        )
        for seed in range(7800)
    ]
    rows = list(enumerate(texts))
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(7200)]
    )

    model = fit_toxicity(documents(spark, rows), labels_df, "verdict")

    retained_docs = collect_by_id(drop_toxic(documents(spark, rows[7200:]), model))
    assert Counter("clean" if doc_id % 4 else "toxic" for doc_id in retained_docs) == {
        "clean": 450
    }
    assert sum(not term.startswith("w") for term in model.terms.to_pylist()) == 2400


def test_block_max_index_memory_is_linear_in_postings():
    size = 10_000

    index = BlockMaxIndex.build(
        np.arange(size + 1), np.arange(size), np.ones(size), size
    )

    assert sum(np.asarray(field).nbytes for field in vars(index).values()) < 50 * size


def test_block_max_index_matches_brute_force_search():
    rng = np.random.default_rng(0)
    # Multiples of 0.25 sum exactly in floating point and produce many ties.
    dense = rng.integers(1, 5, (400, 30)) / 4 * (rng.random((400, 30)) < 0.1)
    index = BlockMaxIndex.build(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
        30,
        8,
    )

    for query in dense[:100]:
        dot_products = dense @ query
        expected_ids = [
            i for i in np.argsort(-dot_products, stable=True)[:7] if dot_products[i] > 0
        ]
        actual_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert actual_ids.tolist() == expected_ids and np.array_equal(
            scores, dot_products[expected_ids]
        )


def test_multi_worker_quality_model_is_deterministic_and_classifies_held_out_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_WORKER_BYTES", 40_000)
    texts = [
        make_low_quality_text(seed) if seed % 4 == 0 else generate_sentence(seed, 80)
        for seed in range(400)
    ] + [generate_sentence(1, 50_000)]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [(401, 0), (402, 0)],
    )

    model = fit_quality(
        documents(spark, rows), labels_df, "verdict", settings=SMALL_SETTINGS
    )
    refit_model = fit_quality(
        documents(spark, reversed(rows), 1),
        labels_df,
        "verdict",
        settings=SMALL_SETTINGS,
    )

    scores = collect_by_id(
        score_quality(documents(spark, [*rows, (None, "no id")]), model)
    )
    assert [
        doc_id for doc_id in range(300, 401) if scores[doc_id]["score"] < 0.3
    ] == list(range(300, 400, 4))
    assert len(scores) == len(rows) + 1 and all(
        0 <= row["score"] <= 1 for row in scores.values()
    )
    assert all(map(np.array_equal, model.weights.value, refit_model.weights.value))


@pytest.mark.parametrize(
    "known", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_classifiers_handle_insufficient_labels_and_empty_input(spark, known):
    docs_df = documents(spark, [(1, "a b"), (2, None), (2, None)])
    empty_df = documents(spark, [])

    toxicity_clf = fit_toxicity(
        docs_df if known else empty_df, labels(spark, known), "verdict"
    )
    quality_clf = fit_quality(
        docs_df if known else empty_df,
        labels(spark, known),
        "verdict",
        settings=SMALL_SETTINGS,
    )

    for scores in (
        score_toxicity(docs_df, toxicity_clf).collect(),
        score_quality(docs_df, quality_clf).collect(),
    ):
        assert len(scores) == 3 and all(
            math.isfinite(row.score) and 0 <= row.score <= 0.5 for row in scores
        )
    assert (
        score_toxicity(empty_df, toxicity_clf).collect()
        == score_quality(empty_df, quality_clf).collect()
        == []
    )


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels_df = labels(
        spark,
        [
            (1, 0),
            (1, 1),
            (2, 0),
            (3, None),
            (None, 1),
            *((doc_id, 1) for doc_id in range(10, 50)),
        ],
    )

    assert sorted(
        sample_labelled_documents(docs_df, labels_df, "verdict", 2).collect()
    ) == [(1, "a", 1), (2, "", 0)]
    assert sample_labelled_documents(docs_df, labels_df, "verdict", 1).count() == 1
