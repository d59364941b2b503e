"""Tests that round-based BPE encoding and decoding match the sentencepiece library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quaywatch.llm.corpus import read_documents
from quaywatch.llm.merge_rounds import MAX_BATCH_MERGE_LENGTH
from quaywatch.llm.queries import sentencepiece_round_trip
from quaywatch.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.builders import create_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns

EDGE_CASE_TEXT = st.text(" ▁\r\nathe.=*é霧\U0001fae0", max_size=60)
LONG_WORDS = st.text(
    "aeht=", min_size=MAX_BATCH_MERGE_LENGTH - 2, max_size=3 * MAX_BATCH_MERGE_LENGTH
)

# Control tokens, space tokens, and byte-fallback tokens for a space and a three-byte character.
EDGE_CASE_IDS = st.sampled_from([0, 1, 2, 259, 264, 28705, 35, 229, 153, 132])


@pytest.fixture(scope="module")
def path(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(library) -> PieceModel:
    return PieceModel(library.serialized_model_proto())


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT | LONG_WORDS | st.text(), min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == list(map(library.encode, texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(EDGE_CASE_IDS | st.integers(0, 31_999)), min_size=1, max_size=5)
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(library.decode, id_lists))


def test_sample_documents_round_trip_in_single_pass(spark, small_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text)
        texts = (",".join(map(str, ids)), library.decode(ids))
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    result = sentencepiece_round_trip(spark, small_dir)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert_rows_equal(
        result,
        [
            build_expected_row(*row[:2])
            for row in read_documents(spark, small_dir).collect()
        ],
    )


def test_round_trip_preserves_other_columns_on_edge_case_rows(spark, path, library):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "IDS", "decoded"
    ).coalesce(1)
    result = decode_pieces(encode_pieces(docs, path), path)
    assert result.columns == [*docs.columns[:-2], "ids", "decoded"]
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, "extra", ids, library.decode(ids)) for doc_id, ids in encoded]
    assert_rows_equal(result.select("doc_id", "row", "ids", "decoded"), expected)
    assert encode_pieces(documents(spark, []), path).collect() == []


def test_decode_handles_null_and_out_of_range_ids(spark, path, library):
    df = create_df(spark, "ids array<int>", [(None,), ([None, -1, 32_000],)]).coalesce(
        1
    )
    assert_rows_equal(
        decode_pieces(df, path).select("decoded"), [("",), (library.decode([0, 0, 0]),)]
    )
