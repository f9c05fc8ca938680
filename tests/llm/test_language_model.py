import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from dropwise.llm import gram_tables, language_model
from dropwise.llm.blocks import pack_blocks, unpack_blocks
from dropwise.llm.gram_tables import estimate_bucket_count, look_up
from dropwise.llm.grouping import Groups, find_key_indices
from dropwise.llm.language_model import (
    LanguageModel,
    fit_language_model,
    good_turing_discounts,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_sentence,
)

END = b" "
TRAINING_TEXTS = [
    *(generate_sentence(seed, 60, 300) for seed in range(40)),
    *EDGE_CASE_TEXTS,
    *["always the same"] * 9,
    "x y " * 5000,
]


def tokens_of(text):
    return [END, *(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """Recursive Katz backoff model that computes each backoff weight by summing over the full vocabulary."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for start in range(max(0, i - order + 1), i + 1):
                    self.followers[tuple(tokens[start:i])][tokens[i]] += 1
        count_of_counts = Counter(
            (len(history), n)
            for history, counts in self.followers.items()
            for n in counts.values()
        )
        self.amounts = [
            good_turing_discounts([count_of_counts[size, n] for n in range(7)], 5)
            for size in range(order)
        ]
        self.distributions = {}

    def distribution(self, history):
        if history not in self.distributions:
            backoff_probs = self.distribution(history[1:]) if history else {None: 1.0}
            counts = self.followers.get(history, {})
            discounted = {
                word: n - self.amounts[len(history)][min(n, 6)]
                for word, n in counts.items()
            }
            probs = {
                word: n / (sum(counts.values()) + (discounted == counts))
                for word, n in discounted.items()
            }
            weight = (1 - sum(probs.values())) / sum(
                p for word, p in backoff_probs.items() if word not in probs
            )
            self.distributions[history] = {
                word: weight * p for word, p in backoff_probs.items()
            } | probs
        return self.distributions[history]

    def score(self, text):
        tokens = [
            word if word in self.followers[()] else None for word in tokens_of(text)
        ]
        histories = (
            tuple(tokens[max(0, i - self.order + 1) : i]) for i in range(1, len(tokens))
        )
        return sum(
            math.log10(self.distribution(history)[word])
            for history, word in zip(histories, tokens[1:])
        )


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("language") / "the model")
    fit_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)), path, part_rows=5000
    )
    return path


def test_scores_match_reference_model(spark, model_path):
    texts = [
        *TRAINING_TEXTS,
        *(generate_sentence(seed, 50, 400) for seed in range(100, 110)),
        "always the other",
        "x y x z",
    ]
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    counts = reference.followers[()]
    # Use enough chunks to force replication of the small tables.
    docs = documents(spark, [*enumerate(texts), (None, "no id")]).repartition(10)

    scores = collect_by_id(
        score_documents(docs, LanguageModel.load(spark, model_path), passes=2)
    )

    assert len(scores) == len(texts)
    for doc_id, text in enumerate(texts):
        tokens = tokens_of(text)[1:]
        base_score = sum(
            math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
            for word in tokens
        )
        assert scores[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(word in counts for word in tokens),
            "base_score": pytest.approx(base_score, rel=1e-10),
            "score": pytest.approx(reference.score(text), rel=1e-9),
        }


def test_higher_order_model_with_duplicate_rows(spark, tmp_path):
    texts = [generate_sentence(seed, 80, 12) for seed in range(10)] + ["w1", "w1", ""]
    rows = [(len(text), text) for text in texts]
    model = fit_language_model(documents(spark, rows), str(tmp_path / "model"), order=4)
    rows.append((0, generate_sentence(99, 80, 14)))

    scores = (
        score_documents(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )

    reference = ReferenceKatzModel(texts, 4)
    assert np.allclose(
        sorted(scores),
        sorted((doc_id, reference.score(text)) for doc_id, text in rows),
        rtol=1e-9,
    )


def test_empty_tables(spark, tmp_path):
    model = fit_language_model(documents(spark, []), str(tmp_path / "model"), order=2)

    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(documents(spark, []), model).collect() == []


def test_lookup_does_not_shuffle_stored_tables(spark, model_path):
    _, bigrams, trigrams = LanguageModel.load(spark, model_path).tables

    result_df = look_up(
        trigrams.read(spark),
        [(bigrams, lambda block: block[1:3])],
        lambda _: pack_blocks([], []),
    )

    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


def test_joining_lookup_results_does_not_shuffle_documents(
    spark, tmp_path, monkeypatch
):
    probe_side_plans = []

    def look_up_spy(*args, **kwargs):
        result_df = look_up(*args, **kwargs)
        probe_side_plans.append(
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("FileScan")[0]
        )
        return result_df

    monkeypatch.setattr(language_model, "look_up", look_up_spy)
    rows = [(1, "a b c"), (1, "a b c"), (1, "b c a"), (2, None), (3, "")]
    docs = documents(spark, [*rows, (None, "no id")])

    scores_df = score_documents(
        docs, fit_language_model(docs, str(tmp_path / "model"), order=2)
    )

    reference = ReferenceKatzModel([text for _, text in rows], 2)
    expected = sorted((doc_id, reference.score(text)) for doc_id, text in rows)
    assert np.allclose(
        sorted(scores_df.select("doc_id", "score").collect()), expected, rtol=1e-9
    )
    assert probe_side_plans and not any("Exchange" in plan for plan in probe_side_plans)


def test_successors_are_aggregated_into_few_integer_counts_per_context(
    spark, tmp_path, monkeypatch
):
    messages = []

    def look_up_spy(*args, mail=None):
        if mail is not None:
            messages.append(unpack_blocks(mail.toArrow()))
        return look_up(*args, mail=mail)

    monkeypatch.setattr(language_model, "look_up", look_up_spy)
    texts = [*TRAINING_TEXTS, None, "", " ".join(f"hot v{n}" for n in range(500))]
    docs = documents(spark, enumerate(texts))

    model = fit_language_model(docs, str(tmp_path / "model"), order=2)

    [(contexts, *counts)] = messages
    assert 0 <= np.min(counts) and np.max(counts) <= model.discounts.tokens
    # There are six count classes, and a bigram is never more frequent than its last word.
    assert np.bincount(contexts).max() <= 21
    reference = ReferenceKatzModel(texts, 2)
    scores = collect_by_id(score_documents(docs, model))
    assert [scores[i]["score"] for i in range(len(texts))] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )


def test_backoff_weights_are_sent_only_for_tokens_that_back_off(
    spark, tmp_path, monkeypatch
):
    weights_sent = Counter()
    original_ask = gram_tables._ask

    def ask_spy(probe_df, count, table, key_fn):
        responses_df = original_ask(probe_df, count, table, key_fn)
        if table.values == 3:
            weights_sent[table.width] += np.count_nonzero(
                unpack_blocks(responses_df.toArrow())[-1]
            )
        return responses_df

    monkeypatch.setattr(gram_tables, "_ask", ask_spy)
    train_rows = [
        *((seed, generate_sentence(seed, 200, 50)) for seed in range(3)),
        *2 * [(3, "a b c")],
        (4, None),
        (5, ""),
    ]
    model = fit_language_model(documents(spark, train_rows), str(tmp_path / "model"))
    assert weights_sent.total() == 0
    rows = [*train_rows, (6, "a b a")]

    scores_df = score_documents(
        documents(spark, [*rows, (None, "no id")]).coalesce(1), model
    )

    # Expect weights for the contexts "a b", "b" and "a" in the unseen text, plus the start-of-text context.
    assert weights_sent == {2: 1, 1: 3}
    reference = ReferenceKatzModel([text for _, text in train_rows], 3)
    expected = sorted((doc_id, reference.score(text)) for doc_id, text in rows)
    assert np.allclose(
        sorted(scores_df.select("doc_id", "score").collect()), expected, rtol=1e-9
    )


def test_unigram_model_scores_without_contexts(spark, tmp_path):
    texts = ["a b a", None, "", "a unseen"]
    model = fit_language_model(
        documents(spark, enumerate(texts[:-1])), str(tmp_path / "model"), order=1
    )

    scores = collect_by_id(score_documents(documents(spark, enumerate(texts)), model))

    reference = ReferenceKatzModel(texts[:-1], 1)
    assert [scores[i]["score"] for i in range(len(texts))] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )


def test_bucket_count_scales_with_input_size(spark):
    assert estimate_bucket_count(
        spark.range(1000, numPartitions=500)
    ) == 10 * estimate_bucket_count(spark.range(100, numPartitions=50))


def test_fit_rejects_existing_directory(spark, model_path):
    with pytest.raises(FileExistsError):
        fit_language_model(documents(spark, []), model_path)


def test_total_discount_equals_singleton_mass():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]

    assert np.dot(
        good_turing_discounts(count_of_counts, 5), count_of_counts
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 0, 9, 0, 0, 0, 0], 5) == [0.0] * 7


@pytest.mark.parametrize("largest", [5, 2**62])
def test_key_grouping_and_block_round_trip(largest):
    keys = np.random.default_rng(1).choice([0, 1, 3, largest], (3, 200))
    columns = [
        *keys,
        np.array([-(2**63), -1, 2**63 - 1]),
        np.array([], np.int64),
        np.array([0.1, -7.0]).view(np.int64),
    ]

    groups = Groups(list(keys))

    unique_keys = groups.keys()
    indices = groups.places()
    assert np.array_equal(unique_keys, np.unique(keys, axis=1)) and np.array_equal(
        np.array(unique_keys)[:, indices], keys
    )
    assert np.array_equal(
        find_key_indices([column[::2] for column in unique_keys], list(keys)),
        np.where(indices % 2, -1, indices // 2),
    )
    assert all(map(np.array_equal, unpack_blocks(pack_blocks(columns, [0])), columns))
    assert np.array_equal(
        unpack_blocks(pack_blocks(unique_keys, [4, 5, 6], [0, 1, 30])), unique_keys
    )
