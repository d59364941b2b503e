"""SentencePiece BPE encoding and decoding of DataFrame columns, matching the library exactly.

The library is only used to load and validate the model. Each batch of texts is split into words,
and BPE merges are applied to the distinct words in vectorised rounds.
"""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from quaywatch.llm import ragged
from quaywatch.llm.corpus import sanitise_text
from quaywatch.llm.merge_rounds import MERGED_SENTINEL, MergeTable
from quaywatch.llm.word_tokens import read_tokenizer_file
from quaywatch.llm.workers import with_computed_columns

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"

_NORMALISATION_PROBE = "  Ｗide ﬁgures\t½  e\u0301\u00a0\U0001fae0\n"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space.

    Raises `ValueError` for any other kind of model.
    """

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self._size = len(pieces)
        self._unknown_id = processor.unk_id()
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_text = ~(
            self._is_byte | self._is_control | processor.is_unknown(all_ids)
        )

        vocab = {pieces[id_]: id_ for id_ in np.flatnonzero(self._is_text).tolist()}
        ranks = np.unique(-np.array(processor.get_score(all_ids)), return_inverse=True)[
            1
        ].tolist()
        self._merges = MergeTable(
            [
                (vocab[piece[:split]], vocab[piece[split:]], ranks[id_], id_)
                for piece, id_ in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            ]
        )
        # Out-of-vocabulary characters get symbol ids beyond the vocabulary, so they never merge.
        self._symbol_of = self._size + np.arange(0x110000, dtype=np.int32)
        for piece, id_ in vocab.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = id_

        surfaces = [
            piece.encode() if is_text else b""
            for piece, is_text in zip(pieces, self._is_text)
        ]
        for byte, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([byte])
        surfaces[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        self._surfaces = pa.array(surfaces, pa.binary())

        probes = [_NORMALISATION_PROBE, *vocab]
        if self.encode(pa.array(probes)).to_pylist() != processor.encode(
            probes, num_threads=1
        ):
            raise ValueError(
                "Needs a BPE model with byte fallback and without normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        unescaped = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(unescaped, ""), "", pc.binary_join_element_wise("", unescaped, " ")
        )
        data, text_offsets = ragged.flatten_bytes(prefixed)
        # Each word includes its leading spaces. Pieces never cross word boundaries.
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)

        words = ragged.to_binary_array(data, word_offsets).dictionary_encode()
        word_ids = self._encode_words(words.dictionary.cast(pa.string()))
        offsets = np.searchsorted(word_offsets, text_offsets)
        ids, offsets = ragged.gather_and_concatenate(
            word_ids, words.indices, offsets, np.int32
        )
        return ragged.to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = ragged.list_offsets(id_lists)
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        data, byte_offsets = ragged.gather_and_concatenate(
            self._surfaces, ids, offsets, np.uint8
        )
        rows = zip(np.split(ids, offsets[1:-1]), np.split(data, byte_offsets[1:-1]))
        return pa.array(
            [self._as_text(row_ids, raw.tobytes()) for row_ids, raw in rows],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        joined = ragged.flatten_bytes(words)[0].tobytes().decode()
        symbols = self._symbol_of[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        lengths = pc.utf8_length(words).to_numpy()
        merged = self._merges.merge(symbols, lengths)

        id_counts = (merged != MERGED_SENTINEL).astype(np.int64)
        oov_indices = np.flatnonzero(merged >= self._size)
        code_points = merged[oov_indices] - self._size
        id_counts[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        fallback_bytes = (
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(merged.astype(np.int32), id_counts)
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ragged.to_binary_array(
            ids,
            ragged.lengths_to_offsets(id_counts)[ragged.lengths_to_offsets(lengths)],
        )

    def _as_text(self, ids: np.ndarray, raw_bytes: bytes) -> str:
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        segments = [raw_bytes]
        if is_control.any():
            # Bytes separated by a control id must not be decoded as one character.
            runs = groupby(self._surfaces.take(ids).to_pylist(), key=bool)
            segments = [b"".join(surfaces) for _, surfaces in runs]
        text = "".join(map(_decode_leniently, segments))
        return (
            text.removeprefix(" ") if self._is_text[ids[is_control.argmin()]] else text
        )


def _decode_leniently(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


def _broadcast_model(df: DataFrame, path: str) -> Broadcast:
    spark = df.sparkSession
    return spark.sparkContext.broadcast(PieceModel(read_tokenizer_file(spark, path)))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode the full `text` into an `ids` column, without BOS or EOS ids. Requires no shuffle.

    Null or empty text yields an empty list. Texts and words may be any length, and ties between
    merges go to the leftmost pair. All rows are preserved, including duplicates, and empty input
    yields empty output. An existing `ids` column is replaced.
    """
    model = _broadcast_model(docs, model_path)
    return with_computed_columns(
        docs,
        sanitise_text(),
        "ids array<int>",
        lambda texts: [model.value.encode(texts)],
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing it if it exists.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode to the
    unknown piece, and each invalid UTF-8 byte to U+FFFD.
    """
    model = _broadcast_model(df, model_path)
    return with_computed_columns(
        df, col("ids"), "decoded string", lambda ids: [model.value.decode(ids)]
    )


def round_trip_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces` in one pass to inspect a model's input."""
    model = _broadcast_model(docs, model_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = model.value.encode(texts)
        return [ids, model.value.decode(ids)]

    return with_computed_columns(
        docs, sanitise_text(), "ids array<int>, decoded string", encode_and_decode
    )
