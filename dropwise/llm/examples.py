"""Labelled examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from dropwise.llm.tables import select_id_and_text, deduplicate_by_id, text_digest


def fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of `doc_id` as a string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id`, the full `text` and an integer `label`.

    Labels that are null, have a null id or match no document are ignored. Duplicate ids resolve to the highest label
    and the text with the smallest digest. Null texts become empty strings.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(
        select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = deduplicate_by_id(
        select_id_and_text(docs).join(broadcast(doc_labels), "doc_id"), text_digest()
    )
    return examples.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))
