"""Tests for cost-balanced packing: token preservation, padding overhead and greedy placement."""

from collections import Counter
from dataclasses import replace
from itertools import groupby
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import shiftright, spark_partition_id

from quaywatch.llm.corpus import read_documents
from quaywatch.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from quaywatch.llm.queries import cost_balanced_packing
from quaywatch.operators.skew import get_shuffle_partitions
from tests.builders import create_df
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    unpack_ids,
    documents,
    prose,
    with_conflicting_columns,
)

SMALL_SETTINGS = PackingSettings(
    capacity=64, hidden_size=2, min_cut=4, pool_bytes=2_000
)


def brute_force_pack(doc_tokens: list[int], config: PackingSettings) -> list[list[int]]:
    """Compute the reference greedy packing by scanning every sequence for each piece."""
    pending = [
        (-min(config.capacity, n_tokens - start), doc_idx, start)
        for doc_idx, n_tokens in enumerate(doc_tokens)
        for start in range(0, n_tokens, config.capacity)
    ]
    sequences = [[] for _ in range(ceil(sum(doc_tokens) / config.capacity))]
    placements = []
    while pending:
        pending.sort()
        neg_length, doc_idx, start = pending.pop(0)
        loads = [
            (sum(map(config.cost, lengths)), i, sum(lengths))
            for i, lengths in enumerate(sequences)
        ]
        length = -neg_length
        candidates = [load for load in loads if load[2] - neg_length <= config.capacity]
        _, seq_idx, offset = min(
            candidates, default=min(loads, key=lambda load: (load[2], load))
        )
        if not candidates and config.capacity - offset >= config.min_cut:
            length = config.capacity - offset
            pending.append((neg_length + length, doc_idx, start + length))
        elif not candidates:
            seq_idx, offset = len(sequences), 0
            sequences.append([])
        sequences[seq_idx].append(length)
        placements.append([doc_idx, start, length, seq_idx, offset])
    return sorted(placements)


def assert_gapless(pieces: list, capacity: int) -> None:
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        end = 0
        for piece in sequence:
            assert piece.offset == end and piece.length > 0
            end += piece.length
        assert end <= capacity


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 150), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(doc_tokens):
    # This hidden size makes every cost an exact binary fraction, so rounding cannot affect ties.
    config = PackingSettings(capacity=64, hidden_size=8 / 3, min_cut=4)
    assert place_pieces(doc_tokens, config).tolist() == brute_force_pack(
        doc_tokens, config
    )


def test_balances_by_attention_cost_not_token_count():
    # The first sequence has fewer tokens than the second (40 vs. 42) but a higher cost.
    sequence_ids = place_pieces([40, 21, 21, 10], SMALL_SETTINGS)[:, 3]
    assert sequence_ids.tolist() == [0, 1, 1, 1]


def test_packs_sample_documents_losslessly_with_low_padding(
    spark, medium_dir, library_ids
):
    pieces = sorted(cost_balanced_packing(spark, medium_dir).collect())
    assert_gapless(pieces, 2048)
    texts = dict(read_documents(spark, medium_dir).select("doc_id", "text").collect())
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = np.array(library_ids(texts.pop(doc_id)), "<u4")
        end = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (end, len(ids))
            end += piece.length
            assert piece.ids_crc32 == crc32(ids[piece.start : end])
        assert end == len(ids)
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert (
        not texts and sum(piece.length for piece in pieces) > 0.99 * 2048 * n_sequences
    )


def test_packs_all_edge_case_rows(spark, tokenizer, library_ids):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "pool", "ids", "start"
    )
    pieces = pack_documents(docs, tokenizer, SMALL_SETTINGS).collect()
    assert_gapless(pieces, SMALL_SETTINGS.capacity)
    assert_rows_equal(
        [
            (p.doc_id, *indexed_token)
            for p in pieces
            for indexed_token in enumerate(unpack_ids(p.ids), p.start)
        ],
        [
            (doc_id, *indexed_token)
            for doc_id, text in EDGE_CASE_ROWS
            for indexed_token in enumerate(library_ids(text))
        ],
    )
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_packing_is_independent_of_partitioning(spark, tokenizer, configure):
    docs = documents(
        spark, [(n, prose(n, Random(n).randint(1, 30))) for n in range(80)]
    )
    expected = pack_documents(docs, tokenizer, SMALL_SETTINGS).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert_rows_equal(
        pack_documents(docs.repartition(5), tokenizer, SMALL_SETTINGS), expected
    )


def test_task_count_scales_with_input_while_task_size_stays_bounded(spark, tokenizer):
    docs = spark.range(500 * get_shuffle_partitions(spark)).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    pieces = pack_documents(docs, tokenizer, replace(SMALL_SETTINGS, pool_bytes=670))
    task_pool_pairs = set(
        pieces.select(spark_partition_id(), shiftright("sequence_id", 32)).collect()
    )
    pools_per_task = Counter(task for task, _ in task_pool_pairs)
    assert (
        len(pools_per_task) > get_shuffle_partitions(spark)
        and max(pools_per_task.values()) <= 32
    )


def test_distributes_duplicate_rows_across_pools(spark, tokenizer, at_scale):
    duplicate_docs = documents(spark, [(1, prose(1, 20))] * 120).repartition(8)
    pieces = pack_documents(duplicate_docs, tokenizer, SMALL_SETTINGS).collect()
    assert sum(piece.start == 0 for piece in pieces) == 120
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id: int, offset: int, *ids: int) -> tuple:
        return sequence_id, offset, len(ids), 1.0, np.array(ids, "<u4").tobytes()

    schema = "sequence_id long, offset long, length long, cost double, ids binary"
    pieces = create_df(
        spark,
        schema,
        [make_piece(0, 2, 7), make_piece(0, 0, 5, 6), make_piece(1, 0, 8, 9)],
    )
    assembled = sorted(assemble_sequences(pieces, capacity=6, pad_id=300).collect())
    assert [(unpack_ids(row.ids), row.lengths) for row in assembled] == [
        ([5, 6, 7, 300, 300, 300], [2, 1]),
        ([8, 9], [2]),
    ]
