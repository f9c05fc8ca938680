"""Store a corpus as token ID files that support reading individual documents without decompressing the whole file.

A dataset is a directory containing `data/`, with files in the `seekable` format, and `manifest/`, a Parquet table
with one row per file. Each task attempt writes unique file names and Spark commits the manifest last, so a failed or
retried task can leave orphaned files but never corrupts the dataset.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from dropwise import storage
from dropwise.llm.arrays import from_list_array, slice_by_budget
from dropwise.llm.seekable import FRAME_BYTES, TokenFileReader, TokenFileWriter
from dropwise.llm.tables import select_id_and_text, stored, with_running_total
from dropwise.llm.text import limit_batch_bytes
from dropwise.llm.text_encoder import TextEncoder
from dropwise.task_files import open_folder

FILE_TOKENS = 2**27

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_ENCODING_BYTES = 16 * 2**20
_TOKEN_BATCH_SIZE = 2**21


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    frame_bytes: int = FRAME_BYTES,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write a new dataset sorted by `doc_id`, and return its manifest.

    A task rolls over to a new file once the current one reaches `file_tokens` tokens. Null and empty texts are encoded
    as just `end_id`. Rows with a null ID are dropped; rows with duplicate IDs are all written, sorted by text. Empty
    input produces an empty manifest. `path` must be on a file system supported by PyArrow and must not already
    contain a dataset.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a dataset")
    storage.make_folder(spark, f"{path}/data")
    folder_uri = storage.to_uri(spark, f"{path}/data")
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = limit_batch_bytes(batches, _ENCODING_BYTES)
        for first_batch in batches:
            (fs, folder), file_name = (
                open_folder(folder_uri),
                f"tokens-{uuid.uuid4().hex}.zst",
            )
            n_documents = n_tokens = 0
            with fs.open_output_stream(
                f"{folder}/{file_name}", compression=None
            ) as stream:
                writer = TokenFileWriter(
                    stream,
                    2 if max(encoder.highest_id, end_id) < 2**16 else 4,
                    frame_bytes,
                )
                for batch in chain([first_batch], batches):
                    offsets, token_ids = from_list_array(encoder.encode(batch["text"]))
                    token_ids = np.insert(token_ids, offsets[1:], end_id)
                    writer.append(
                        batch["doc_id"].to_numpy(),
                        offsets + np.arange(len(offsets)),
                        token_ids,
                    )
                    n_documents, n_tokens = n_documents + len(batch), n_tokens + len(
                        token_ids
                    )
                    if n_tokens >= file_tokens:
                        break
                writer.finish()
            bounds = {
                "first_doc_id": first_batch["doc_id"][:1],
                "last_doc_id": batch["doc_id"][-1:],
            }
            yield pa.record_batch(
                {
                    "file": [file_name],
                    **bounds,
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }
            )

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = stored(
        sorted_docs.withColumn("text", make_valid_utf8("text")).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ),
        "token-files",
    )
    manifest = with_running_total(
        file_stats, "start", col("n_tokens"), ["first_doc_id", "last_doc_id", "file"]
    )
    manifest.write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per data file with its document ID range, counts and global token offset (`start`)."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Iterable[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `n_tokens` and `ids` for all or selected documents.

    If `doc_ids` is given, files are pruned by ID range and only the requested documents' frames are fetched.
    IDs missing from the dataset are ignored. A frame checksum mismatch fails the read. If `packed` is true,
    `ids` is a binary column of little-endian 32-bit integers, which can be viewed directly as a tensor.
    """
    folder_uri = storage.to_uri(spark, f"{path}/data")
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(folder_uri, entry, requested_ids, packed)

    manifest = read_manifest(spark, path)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionByRange(max(1, manifest.count()), "start").mapInArrow(
        read_partition, schema
    )


def _read_file(
    folder_uri: str, entry: dict, requested_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    if requested_ids is not None:
        requested_ids = requested_ids[
            (requested_ids >= entry["first_doc_id"])
            & (requested_ids <= entry["last_doc_id"])
        ]
        if not len(requested_ids):
            return
    fs, folder = open_folder(folder_uri)
    with fs.open_input_file(f"{folder}/{entry['file']}") as file:
        reader = TokenFileReader(file)
        doc_indices = (
            np.arange(len(reader.documents))
            if requested_ids is None
            else reader.places_of(requested_ids)
        )
        lengths = reader.documents["n_tokens"][doc_indices].astype(np.int64)
        for chunk in slice_by_budget(lengths, _TOKEN_BATCH_SIZE):
            token_ids = [
                doc_tokens.astype("<i4")
                for doc_tokens in reader.read(doc_indices[chunk])
            ]
            columns = {
                "doc_id": reader.documents["doc_id"][doc_indices[chunk]],
                "start": entry["start"] + reader.starts[doc_indices[chunk]],
                "n_tokens": lengths[chunk],
                "ids": (
                    [doc_tokens.tobytes() for doc_tokens in token_ids]
                    if packed
                    else token_ids
                ),
            }
            yield pa.record_batch(columns)
