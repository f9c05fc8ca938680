import io
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dropwise.llm.queries import BYTE_TOKENIZER, tokenizer_file
from dropwise.llm.seekable import TokenFileReader, TokenFileWriter
from dropwise.llm.text_encoder import TextEncoder
from dropwise.llm.token_files import read_token_files, write_token_files
from dropwise.session import settings as session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_sentence

FRAGMENTS = [
    *" \n\t\r.,'!a1é÷ÿ×Ö©\x1c\x85\u00a0\u2003\u3000",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
TOKEN_IDS = np.random.default_rng(0).integers(0, 100_000, 20_000)


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture
def file_bytes():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4, frame_bytes=1000)
    writer.append(np.arange(200) * 3, np.arange(201) * 100, TOKEN_IDS)
    writer.finish()
    return stream.getvalue()


@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders

    ids = encoder.encode(pa.array(texts, pa.string()))

    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_reader_fetches_only_required_frames(file_bytes):
    file = CountingFile(file_bytes)
    reader = TokenFileReader(file)

    [ids] = reader.read(reader.places_of([150, 151]))

    assert (
        np.array_equal(ids, TOKEN_IDS[5000:5100])
        and file.bytes_read < len(file_bytes) / 20
    )


def test_standard_zstd_decompressor_returns_raw_token_ids(file_bytes):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(file_bytes, read_across_frames=True)
        .read()
    )

    assert decompressed == TOKEN_IDS.astype("<u4").tobytes()


@pytest.mark.parametrize(
    "place", [40, -9 - 101 * 12 + 8], ids=["in a frame", "in its checksum"]
)
def test_corruption_is_detected_and_other_frames_remain_readable(file_bytes, place):
    # Simulate corruption by flipping one bit.
    corrupted = bytearray(file_bytes)
    corrupted[place] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))

    with pytest.raises(ValueError, match="Frame 0"):
        list(reader.read(np.array([0])))
    assert np.array_equal(next(reader.read(np.array([199]))), TOKEN_IDS[-100:])
    with pytest.raises(ValueError, match="seek table"):
        TokenFileReader(io.BytesIO(file_bytes[:-1]))


def test_dataset_round_trip_with_full_and_filtered_reads(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(0, 60_000),
        *(generate_sentence(seed, 30) for seed in range(40)),
    ]
    rows = [*zip(range(-4, 1000, 2), texts), (500, "twice"), (500, "twice")]
    path = str(tmp_path / "token files")
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }

    with session_settings(spark, small_batch_conf):
        docs = documents(spark, [(None, "no id"), *reversed(rows)])
        manifest = write_token_files(
            docs,
            path,
            tokenizer_file(BYTE_TOKENIZER),
            2,
            frame_bytes=300,
            file_tokens=600,
        )

    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert manifest.count() > 3
    assert sorted(read_token_files(spark, path).collect()) == expected
    assert sorted(read_token_files(spark, path, [-4, 1, 40]).collect()) == [
        expected[0],
        expected[22],
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, tokenizer_file(BYTE_TOKENIZER), 2)


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 2
    )

    assert read_token_files(spark, str(tmp_path)).collect() == []
