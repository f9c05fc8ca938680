"""Validate query results on the sample tables against SQL, reference tokenizers and held-out labels."""

import math
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dropwise.llm import queries
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import collect_by_id


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["near duplicates", "benchmark overlap", "nearest vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


def test_language_model_trains_on_six_of_seven_folds_and_beats_unigram_baseline(
    spark, sample_dir, texts
):
    scores = collect_by_id(queries.language_model_scores(spark, sample_dir))

    tokens_by_id = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if assign_fold(doc_id, 7) != 2
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected = (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
        )
        assert_rows_equal([list(scores[doc_id].values())[:6]], [expected])
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in scores.values()
            if row["held_out"]
        )
        > 0
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_accuracy_on_held_out_documents(spark, sample_dir, query, label):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))

    scores = collect_by_id(query(spark, data_dir))

    held_out = {
        i: expected
        for i, expected in read_column_by_id(data_dir, "labels", label).items()
        if assign_fold(i, 5) == 0
    }
    assert all(
        row["held_out"] == (assign_fold(doc_id, 5) == 0)
        for doc_id, row in scores.items()
    )
    assert (
        np.mean(
            [
                scores[doc_id]["predicted"] == expected
                for doc_id, expected in held_out.items()
            ]
        )
        >= 0.95
    )


def test_remaining_and_removed_characters_sum_to_original_length(
    spark, sample_dir, texts
):
    cleaned = collect_by_id(queries.deduplicated_texts(spark, sample_dir))

    assert all(
        len(cleaned[i]["text"]) + cleaned[i]["n_removed_chars"] == len(text)
        for i, text in texts.items()
    )
    assert (
        0
        < sum(row["n_removed_chars"] for row in cleaned.values())
        < sum(map(len, texts.values())) / 4
    )


def test_piece_digests_match_sentencepiece(spark, sample_dir, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )

    def build_expected_row(doc_id):
        ids = tokenizer.encode(texts[doc_id], add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), tokenizer.decode(ids))
        )
        return doc_id, len(ids), *digests

    assert_rows_equal(
        queries.piece_round_trip(spark, sample_dir), map(build_expected_row, texts)
    )


def test_token_files_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_TOKENIZER))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts.values()
    ]

    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows_equal(queries.token_file_round_trip(spark, sample_dir), expected)


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_dir, texts):
    assignments = collect_by_id(queries.balanced_shards(spark, sample_dir))

    for doc_id, text in texts.items():
        assert list(assignments[doc_id].values())[1:4] == [
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "bytes",
        ]
    loads = np.bincount(
        [row["shard"] for row in assignments.values()],
        [row["size"] for row in assignments.values()],
    )
    assert len(loads) == 16 and np.ptp(loads) < 0.005 * loads.mean()
    assert len(
        {(texts[doc_id], row["shard"]) for doc_id, row in assignments.items()}
    ) == len(set(texts.values()))
