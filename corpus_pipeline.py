"""From raw documents to token ids: drop toxic texts, near duplicates, repeated text and benchmark leaks, then encode.

Every stage takes the session, what the stage before it kept, and the folder of the tables. All but the last return
the columns that they were given. Nulls, empty texts and repeated rows are treated as each operator describes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dropwise.llm.decontamination import drop_contaminated
from dropwise.llm.near_duplicates import drop_near_duplicates
from dropwise.llm.piece_encoding import PieceModel, encode_documents
from dropwise.llm.queries import (
    PIECE_MODEL,
    read_table,
    tokenizer_file,
    read_training_labels,
)
from dropwise.llm.repeated_text import drop_repeated_text
from dropwise.llm.tables import scratch, stored
from dropwise.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled neighbours."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and passages, keeping every document. Recompute `n_chars` if present."""
    deduplicated = drop_repeated_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning `doc_id`, `ids` (including EOS) and `n_tokens`."""
    return encode_documents(docs, PieceModel.load(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_text),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "pipeline")
