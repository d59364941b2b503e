"""Tests for Hilbert sharding: curve correctness, shard balance and pruning on every dimension."""

from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from quaywatch.llm.corpus import read_documents
from quaywatch.llm.hilbert import (
    hilbert_index,
    hilbert_shards,
    read_bounding_box,
    write_shards,
)
from quaywatch.llm.queries import SHARD_DIMENSIONS, hilbert_sharding
from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert shard_sizes.keys() <= set(range(num_shards))
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    expected_slots = [
        slot for shard in range(num_shards) for slot in range(shard_sizes[shard])
    ]
    assert [row.slot for row in sorted_rows] == expected_slots
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(list(cells.T), bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_assigns_one_slot_per_sample_document(spark, medium_dir):
    rows = hilbert_sharding(spark, medium_dir).collect()
    assert_balanced_contiguous_shards(rows, 24)
    texts = (
        (row.doc_id, row.text.encode())
        for row in read_documents(spark, medium_dir).collect()
    )
    expected = [(doc_id, len(text) + 8, crc32(text), "rows") for doc_id, text in texts]
    assert_rows_equal([row[:4] for row in rows], expected)


def test_shards_are_balanced_with_edge_cases_and_hot_key(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "copy", "en", None, 4)] * 40,
        (8, "", "é", None, -(2**63)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "position", "Shard", "slot", "curve_index"
    )
    sharded_rows = hilbert_shards(docs.repartition(3), SHARD_DIMENSIONS, 7).collect()
    assert_balanced_contiguous_shards(sharded_rows, 7)
    assert_rows_equal(
        [row[:-3] for row in sharded_rows], [row[:-3] for row in docs.collect()]
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = spark.range(1024, numPartitions=2).selectExpr(
        "id AS doc_id", "'' AS text", "id % 32 AS x", "pow(2, id div 32) AS y"
    )
    write_shards(hilbert_shards(grid, ["x", "y"], 16), ["x", "y"], str(tmp_path))
    for bounding_box in ({"x": (9, 12)}, {"y": (2**9, 2**12)}):
        result = read_bounding_box(spark, str(tmp_path), bounding_box)
        assert result.agg(count("*"), count_distinct("shard")).first() == (128, 4)


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_shards(
        hilbert_shards(documents(spark, []), ["lang"], 24), ["lang"], str(tmp_path)
    )
    assert read_bounding_box(spark, str(tmp_path), {}).collect() == []
