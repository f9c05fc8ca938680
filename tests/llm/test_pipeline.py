import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql.functions import length, lit

import corpus_pipeline
from dropwise.llm.queries import PIECE_MODEL, tokenizer_file
from dropwise.llm.tables import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_sentence,
)

# The toxic terms are synthetic test data.
TOXIC_DOCS = {
    doc_id: f"{generate_sentence(doc_id, 100)} grobnik snarf vexwit"
    for doc_id in range(100, 130)
}
CLEAN_DOCS = {doc_id: generate_sentence(doc_id, 100) for doc_id in range(200, 350)} | {
    350: generate_sentence(350, 30_000)
}
PASSAGE = generate_sentence(1, 60)
QUESTION = generate_sentence(2, 30)


@pytest.fixture
def data_dir(tmp_path):
    labels = {
        "doc_id": [*TOXIC_DOCS, *CLEAN_DOCS][5:],
        "toxic": ([1] * len(TOXIC_DOCS) + [0] * len(CLEAN_DOCS))[5:],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    unchanged = (
        CLEAN_DOCS
        | dict(enumerate(EDGE_CASE_TEXTS))
        | {400: f"{generate_sentence(400, 90)} {PASSAGE}"}
    )
    dirty = {
        401: f"before {PASSAGE} {generate_sentence(401, 90)}",
        402: CLEAN_DOCS[200],
        403: f"{CLEAN_DOCS[201]} and a few more words",
        404: f"{generate_sentence(404, 90)} {generate_sentence(2, 12).upper()}",
    }
    rows = [
        *(unchanged | TOXIC_DOCS | dirty).items(),
        (210, CLEAN_DOCS[210]),
        (None, "no id"),
    ]
    documents(spark, rows).withColumn("lang", lit(None).cast("string")).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    encoded = collect_by_id(corpus_pipeline.run(spark, data_dir))

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    )
    expected = unchanged | {401: f"before {generate_sentence(401, 90)}"}
    assert encoded.keys() == expected.keys()
    assert all(
        encoded[doc_id]["ids"] == tokenizer.encode(text or "", add_eos=True)
        for doc_id, text in expected.items()
    )


def test_stages_preserve_schema_on_empty_input(spark, data_dir):
    docs = input_df = documents(spark, []).withColumn(
        "n_chars", length("text").cast("long")
    )

    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stored(stage(spark, docs, data_dir), "test")

    assert docs.collect() == []
