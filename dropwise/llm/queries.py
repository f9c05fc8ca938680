"""Queries that run each operator on a directory of Parquet tables and reduce the output to ids, counts and digests."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from dropwise.llm import (
    decontamination,
    language_model,
    near_duplicates,
    piece_encoding,
    quality,
    repeated_text,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from dropwise.llm.examples import fold
from dropwise.llm.tables import Workspace

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# The SQL statements in this module are brute-force DuckDB reference implementations of the corresponding queries.
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the 80% training split. The rest are held out to evaluate the classifiers."""
    return read_table(spark, data_dir, "labels").where(fold(5) != 0)


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    is_held_out = fold(5) == 0
    prediction = (col("score") >= threshold).cast("int")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        prediction.alias("predicted"),
        *extra_cols,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability and perplexity under a trigram model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(7) == 2
    model = language_model.fit_language_model(
        docs.where(~is_held_out), Workspace(spark, "language-model").new_path()
    )
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.discounts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
        FROM words WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT one, other FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.n + b.n - common)
    ), reached AS (
        SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
    )
    SELECT doc_id, n AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting terms and examples."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    return _to_predictions(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. The low threshold retains borderline documents."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir))
    return _to_predictions(quality.score_quality(docs, model), 0.3)


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each text, and report the removed spans and character count."""
    deduplicated = repeated_text.find_repeated_text(
        read_table(spark, data_dir, "documents")
    )
    n_removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.withColumn("n_removed_chars", n_removed_chars)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize_vector(col("embedding"), 256).alias("vector")
    )
    return vector_search.search(
        vector_search.build_index(vectors), vectors.where(col("vec_id") % 50 == 0), k=5
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and of the decoded text."""
    model = piece_encoding.PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return piece_encoding.encode_documents(
        read_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(piece_encoding.decode(col("ids"), model), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to seekable token files, read them back, and return offsets, token counts and checksums."""
    path = Workspace(spark, "tokens").new_path()
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), end_id=2
    )
    tokenized_docs = token_files.read_token_files(spark, path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards, counting one separator per document. Equal texts share a shard."""
    text = coalesce(col("text").cast("string"), lit(""))
    checksum = crc32(text.cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    assignments = sharding.assign_shards(
        docs, 16, octet_length(text) + 1, text, checksum
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


BENCHMARK_OVERLAP_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, item_id::VARCHAR AS item,
            regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    ), windows AS (
        SELECT DISTINCT item, unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS run
        FROM texts WHERE doc_id IS NULL AND len(words) > 0
    ), runs AS (
        SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
            unnest([words[i + 1 : i + n] FOR i IN range(len(words) - n + 1)]) AS run
        FROM texts, (SELECT DISTINCT len(run) AS n FROM windows) WHERE doc_id IS NOT NULL
    ), hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
        FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS place FROM runs JOIN windows USING (run))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
