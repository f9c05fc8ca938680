import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import sentencepiece_model_pb2

from dropwise.llm.piece_encoding import (
    PieceModel,
    decode,
    decode_ids,
    encode_documents,
    encode_texts,
)
from dropwise.llm.queries import PIECE_MODEL, tokenizer_file
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_sentence

HYPOTHESIS_SETTINGS = settings(max_examples=40, deadline=None, database=None)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁\n\raeinst=-.<>/")),
        max_size=30,
    )
)
def test_encoding_matches_sentencepiece(model, library, texts):
    assert encode_texts(pa.array(texts, pa.string()), model).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encodes_concatenated_and_repeated_pieces_and_long_words(model, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = [piece.lstrip("▁") * 5 for piece in pieces] + [
        "".join(rng.sample(pieces, 6)) for _ in range(3000)
    ]
    texts += [
        " " * count + suffix for count in range(100) for suffix in ("", "x", "\r")
    ]
    texts += [
        "a" * 200_001,
        " " * 200_003 + "x",
        "=-" * 50_000,
        "".join(rng.choices("acgt", k=50_000)),
    ]

    assert encode_texts(pa.array(texts), model).to_pylist() == library.encode(texts)


@HYPOTHESIS_SETTINGS
@given(
    lists=st.lists(
        st.lists(
            st.integers(0, 4)
            | st.integers(0, 300)
            | st.sampled_from([35, 198, 172, 28705])
        )
    )
)
def test_decoding_matches_sentencepiece(model, library, lists):
    decoded = decode_ids(pa.array(lists, pa.list_(pa.int32())), model)

    assert decoded.to_pylist() == [library.decode(ids) for ids in lists]


def test_every_row_is_encoded_and_decoded(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<s> </s> <unk>", generate_sentence(1, 50_000)]),
        (3, "one"),
        (None, "no id"),
    ]

    encoded_df = encode_documents(documents(spark, rows), model)

    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    result_df = encoded_df.withColumn("decoded", decode(col("ids"), model))
    assert_rows_equal(
        result_df,
        [(doc_id, ids, len(ids), library.decode(ids)) for doc_id, ids in expected],
    )
    assert encode_documents(documents(spark, []), model).collect() == []


def test_load_rejects_non_bpe_model(tmp_path):
    (tmp_path / "other.model").write_bytes(
        sentencepiece_model_pb2.ModelProto().SerializeToString()
    )

    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel.load(str(tmp_path / "other.model"))
