import pytest
from pyspark.sql.functions import col

from dropwise.llm import near_duplicates, repeated_text
from dropwise.llm.id_filter import may_be_among
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_sentence


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-50_000, 50_000, numPartitions=2).toDF("doc_id")
    is_member = col("doc_id") % 10 == 0
    int_ids_df = ids_df.select(col("doc_id").cast("int"))

    pass_counts = dict(
        int_ids_df.where(may_be_among(ids_df.where(is_member)))
        .groupBy(is_member)
        .count()
        .collect()
    )

    assert pass_counts[True] == 10_000 and pass_counts[False] < 0.04 * 90_000


@pytest.mark.parametrize(
    "members", [[], [-(2**63), 2**63 - 1, 0, 0, None]], ids=["no ids", "odd ids"]
)
def test_predicate_is_never_null(spark, members):
    docs = documents(spark, [(doc_id, None) for doc_id in [*members, 7, None]])

    membership = dict(
        docs.select(
            "doc_id", may_be_among(documents(spark, [(i, None) for i in members]))
        ).collect()
    )

    assert membership == {7: False, None: False} | dict.fromkeys(members, True)


def test_filter_passes_all_rows_when_max_ids_is_exceeded(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))

    assert docs.where(may_be_among(docs.where("doc_id < 3"), max_ids=2)).count() == len(
        EDGE_CASE_TEXTS
    )


def test_deduplication_leaves_false_positives_unchanged(spark, monkeypatch):
    for module in near_duplicates, repeated_text:
        monkeypatch.setattr(
            module, "may_be_among", lambda ids: may_be_among(ids, max_ids=0)
        )
    line = generate_sentence(1, 8)
    unchanged = dict(enumerate(EDGE_CASE_TEXTS))
    unchanged[20] = f"{line}\n{generate_sentence(2, 40)}"
    docs = documents(
        spark,
        [
            *unchanged.items(),
            (21, unchanged[20]),
            (22, f"{line}\n{generate_sentence(3, 40)}"),
        ],
    )

    cleaned_df = repeated_text.drop_repeated_text(
        near_duplicates.drop_near_duplicates(docs)
    )

    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(cleaned_df.select("doc_id", "text").collect()) == [
        *unchanged.items(),
        (22, generate_sentence(3, 40)),
    ]
