import random
import re
import unicodedata
from collections import Counter

from pyspark.sql.functions import col, when

from dropwise.llm.repeated_text import (
    DedupUnits,
    drop_repeated_text,
    find_repeated_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    generate_sentence,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def normalize_lines(text):
    return [
        tuple(
            unicodedata.normalize("NFKC", w).lower() for w in WORD_PATTERN.findall(line)
        )
        for line in text.split("\n")
    ]


def reference_remaining_words(texts, passage_words):
    seen_lines = set()
    seen_passages = set()
    remaining_words = []
    line_counts = Counter(line for text in texts for line in normalize_lines(text))
    for text in texts:
        lines = normalize_lines(text)
        words, removed_positions, start = (
            [word for line in lines for word in line],
            set(),
            0,
        )
        for line in lines:
            if (len(line) >= 5 or line_counts[line] > 4) and line in seen_lines:
                removed_positions.update(range(start, start + len(line)))
            seen_lines.add(line)
            start += len(line)
        for start in range(len(words) - passage_words + 1):
            if (
                passage := tuple(words[start : start + passage_words])
            ) in seen_passages:
                removed_positions.update(range(start, start + passage_words))
            seen_passages.add(passage)
        remaining_words.append(
            [
                word
                for i, word in enumerate(WORD_PATTERN.findall(text))
                if i not in removed_positions
            ]
        )
    return remaining_words


def test_removal_matches_reference_and_offsets_index_original_text(spark):
    rng = random.Random(5)
    shared_passages = [
        generate_sentence(seed, length).replace("w1", "é😀")
        for seed, length in enumerate((3, 5, 9, 49, 50, 51, 130))
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2] + [
        "loop " * 30_000,
        generate_sentence(77, 40_000),
        generate_sentence(77, 39_000),
    ]
    for seed in range(100, 220):
        passages = [
            rng.choice(
                [
                    *shared_passages,
                    generate_sentence(seed * 9 + i, 20),
                    shared_passages[2].upper(),
                ]
            )
            for i in range(rng.randrange(5))
        ]
        texts.append(
            "".join(
                passage + rng.choice([" ", "\n", " \r\n", "\n\n  ", f" x{seed} "])
                for passage in passages
            )
        )

    results = collect_by_id(find_repeated_text(documents(spark, enumerate(texts))))

    for doc_id, (text, expected) in enumerate(
        zip(texts, reference_remaining_words(texts, 50))
    ):
        bounds = [
            0,
            *(
                offset
                for span in results[doc_id]["removed"]
                for offset in span.values()
            ),
            len(text),
        ]
        assert bounds == sorted(bounds)
        assert results[doc_id]["text"] == "".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
        assert WORD_PATTERN.findall(results[doc_id]["text"]) == expected


def test_preserves_layout_and_handles_nulls_and_duplicate_rows(spark):
    line = "all rights reserved by nobody"
    passage = " ".join(generate_words(1, 60))
    unnormalized_line = "  ALL rights  reserved by \uff4eobody"
    rows = [
        (1, f"{line}\nfirst {passage}"),
        (2, f"top\n{unnormalized_line}\nbefore {passage} after\nend"),
    ]
    docs = documents(spark, [*rows, rows[0], (3, None), (4, line), (None, line)])

    cleaned_df = drop_repeated_text(docs)

    expected = [rows[0], (2, "top\nbefore after\nend"), (3, None), (4, "")]
    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(cleaned_df.select("doc_id", "text").collect()) == expected


def test_deduplicates_short_lines_only_when_frequent(spark):
    # The texts are synthetic test data.
    with_boilerplate = {
        doc_id: f"Menu\nstory {doc_id}\nAll rights reserved." for doc_id in range(5)
    }
    clean = {doc_id: f"Thank you.\nletter {doc_id}" for doc_id in range(10, 14)}

    results = collect_by_id(
        find_repeated_text(
            documents(spark, (with_boilerplate | clean | {20: "buy now\n" * 6}).items())
        )
    )

    deduplicated = {doc_id: f"story {doc_id}\n" for doc_id in range(1, 5)} | {
        20: "buy now\n"
    }
    assert {
        doc_id: row["text"] for doc_id, row in results.items()
    } == with_boilerplate | clean | deduplicated


def test_removes_passages_below_line_length_threshold_on_first_repeat(spark):
    results = collect_by_id(
        find_repeated_text(
            documents(spark, [(1, "a b c d"), (2, "x a b c y")]),
            DedupUnits(passage_words=3),
        )
    )

    assert [results[doc_id]["text"] for doc_id in (1, 2)] == ["a b c d", "x y"]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    docs = documents(
        spark,
        [(1, "a b\nc d\n\nown words"), (2, "a b c d\n \na b\nown"), (3, "a b c\nd")],
    )
    rank = when(col("doc_id") > 1, 0)

    results = collect_by_id(
        find_repeated_text(
            docs, DedupUnits("paragraph", min_words=1, passage_words=None), rank
        )
    )

    assert [results[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "\nown words",
        "a b c d\n \na b\nown",
        "",
    ]


def test_empty_table(spark):
    assert find_repeated_text(documents(spark, [])).collect() == []
