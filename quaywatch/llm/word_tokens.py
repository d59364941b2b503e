"""Tokenize text with a `tokenizers` file, caching ids so each distinct word is encoded only once."""

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quaywatch.llm import ragged
from quaywatch.sources import files

# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 80 * 1024 * 1024
_WORDS_PER_CALL = 256
_CLOSING_PUNCTUATION = np.array([chr(byte) in '!"#$%&)*,.:;?' for byte in range(256)])
_SPLITTING_PROBE = (
    " It's  12.5 km,\tor SO!!\r\n\nFrom 'Café\x0bNord' \u0301 -\x0cthe end.) a,b"
)


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from local disk, falling back to any filesystem Spark can access."""
    if not os.path.exists(path):
        return files.read_bytes(spark, path)
    with open(path, "rb") as file:
        return file.read()


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into low-cardinality pre-tokens and return them with per-text offsets.

    A pre-token starts at whitespace, which is normalized to a space, or at closing punctuation
    after a letter. A leading capital is lowercased unless an accent might follow it.
    """
    original, text_offsets = ragged.flatten_bytes(texts)
    data = np.where(
        original - ord("\t") <= ord("\r") - ord("\t"), np.uint8(ord(" ")), original
    )
    is_space, lowered = data == ord(" "), data | 0x20
    is_letter = lowered - ord("a") < 26
    np.copyto(
        data[1:-1], lowered[1:-1], where=is_space[:-2] & is_letter[1:-1] & is_letter[2:]
    )

    is_start = np.append(is_space, True)
    word_ends = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_space)[1:]) + 1
    is_start[word_ends] = _CLOSING_PUNCTUATION[data[word_ends]]
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    return ragged.to_binary_array(data, starts).view(pa.string()), np.searchsorted(
        starts, text_offsets
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids by word."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_SPLITTING_PROBE, *added_tokens])
        probe_ids, _ = self._encode_by_word(pa.array([probe]))
        self._allows_splitting = np.array_equal(probe_ids, self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._allows_splitting:
            return self._encode_by_word(texts)
        ids_per_text = [self._encode_whole(text) for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), ragged.lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, offsets = _pre_tokenize(texts)
        words = pre_tokens.dictionary_encode()
        ids_per_word = self._look_up(words.dictionary)
        return ragged.gather_and_concatenate(
            ids_per_word, words.indices, offsets, TOKEN_ID_DTYPE
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self._encode_new(pc.ascii_ltrim_whitespace(new_words).to_pylist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_new(self, words: list[str]) -> pa.Array:
        ids = array("I")
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoded.ids)
            word_indices = array("q", encoded.word_ids)
            counts[start : start + len(batch)] = np.bincount(
                word_indices, minlength=len(batch)
            )
        return ragged.to_binary_array(
            np.array(ids, TOKEN_ID_DTYPE), ragged.lengths_to_offsets(counts)
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: Broadcast) -> _Encoder:
    return _Encoder(definition.value)


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes texts as token ids in Spark tasks, appending `end_id` to each text.

    If a probe shows that the tokenizer ignores case and whitespace and splits words from
    punctuation, each worker reuses a bounded word cache across tasks. Otherwise texts are encoded
    whole, which is several times slower.
    """

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentTokenizer":
        """Load and broadcast a `tokenizers` JSON file, so executors need no local copy."""
        return cls(
            spark.sparkContext.broadcast(read_tokenizer_file(spark, path)), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all `texts`, along with per-text offsets."""
        ids, offsets = _get_worker_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
