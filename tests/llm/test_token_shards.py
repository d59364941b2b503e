"""Tests for wavelet-matrix shards: lossless round trips and lookups that match a plain array."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from quaywatch.llm import token_shards
from quaywatch.llm.corpus import read_documents
from quaywatch.llm.queries import wavelet_token_shards
from quaywatch.llm.wavelet_matrix import BLOCK_BITS, WaveletShard, encode_shard
from tests.builders import create_df
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    unpack_ids,
    documents,
    with_conflicting_columns,
)


def open_tracked_shard(ids: np.ndarray) -> tuple[WaveletShard, int, list[int]]:
    """Return a single-document shard, its file size and a list recording the size of each read."""
    shard_bytes = encode_shard(pa.array([5]), np.array([len(ids)]), ids.astype("<u4"))
    read_sizes = []

    def read_range(offset: int, length: int) -> bytes:
        read_sizes.append(length)
        return shard_bytes[offset : offset + length]

    return WaveletShard(read_range), len(shard_bytes), read_sizes


@pytest.mark.parametrize("size", [1, 9, BLOCK_BITS, 2 * BLOCK_BITS + 5])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 300_000])
def test_lookups_match_uncompressed_array(size, alphabet):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, alphabet, size)
    shard, _, _ = open_tracked_shard(ids)
    assert np.array_equal(shard.decode(), ids)
    positions = np.append(rng.integers(0, size, 20), [0, size - 1])
    assert np.array_equal(shard.access(positions), ids[positions])
    for token_id in (ids[0], ids[-1], alphabet):
        expected = np.flatnonzero(ids == token_id)
        assert shard.count(token_id) == len(expected)
        assert np.array_equal(shard.occurrences(token_id), expected)


def test_shard_is_compressed_and_count_avoids_full_scan():
    ids = np.random.default_rng(1).zipf(1.3, 40 * BLOCK_BITS) % 5_000
    shard, file_size, read_sizes = open_tracked_shard(ids)
    assert shard.count(77) == (ids == 77).sum()
    assert file_size < 1.1 * len(ids) and sum(read_sizes) < 0.1 * file_size


def test_sample_documents_round_trip_in_order(spark, small_dir, library_ids):
    rows = sorted(read_documents(spark, small_dir).collect())
    ids_per_doc = [np.array(library_ids(row.text), "<u4") for row in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row.doc_id, start, len(ids), crc32(ids))
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert_rows_equal(wavelet_token_shards(spark, small_dir), expected)


def test_lookups_across_multiple_shards_with_edge_case_rows(
    spark, tmp_path, configure, tokenizer, library_ids
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "digest", "origin", "ids"
    )
    manifest = token_shards.write_token_shards(
        docs, tokenizer, f"{tmp_path}/a b", shard_tokens=200
    )
    assert manifest.count() > 6

    rows = sorted(
        token_shards.read_token_shards(manifest).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, library_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows_equal([(row.doc_id, unpack_ids(row.ids)) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    corpus = [id_ for row in rows for id_ in unpack_ids(row.ids)]
    target_ids = [1, corpus[-2], 60_000]
    assert_rows_equal(
        token_shards.count_tokens(manifest, target_ids),
        [(id_, corpus.count(id_)) for id_ in target_ids],
    )
    doc_ends = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in rows
    ]
    assert_rows_equal(token_shards.find_token(manifest, 1), doc_ends)
    valid_positions = [0, 250, 5_000, len(corpus) - 1]
    positions_df = create_df(
        spark,
        "position long",
        [(pos,) for pos in [*valid_positions, 0, -1, len(corpus), None]],
    )
    assert_rows_equal(
        token_shards.tokens_at(manifest, positions_df),
        [(pos, corpus[pos]) for pos in valid_positions],
    )


def test_empty_input_produces_no_shards(spark, tmp_path, tokenizer):
    manifest = token_shards.write_token_shards(
        documents(spark, []), tokenizer, str(tmp_path)
    )
    assert token_shards.read_token_shards(manifest).collect() == []
