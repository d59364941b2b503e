"""Tests for the adaptive scan: recall against brute force, exact scores and early pruning."""

from math import inf, nan

import numpy as np
import pytest

from quaywatch.llm.corpus import read_embeddings
from quaywatch.llm.dimension_scan import Rotation, Segment, l2_normalise
from quaywatch.llm.nearest_neighbours import (
    IndexSettings,
    SearchSettings,
    build_index,
    exact_search,
    recall,
    search,
)
from quaywatch.llm.queries import adaptive_scan_neighbours
from tests.builders import create_df
from tests.comparing import assert_rows_equal
from tests.llm.texts import with_conflicting_columns

COLUMNS = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, np.ndarray]) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in ids[ids % 20 == 0].tolist():
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[:21] if ids[i] != query_id][:20]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def assert_close_to_brute_force(actual: list, vectors: dict[int, np.ndarray]) -> None:
    expected, actual = sorted(brute_force_neighbours(vectors)), sorted(actual)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(dot_products, rel=1e-12)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) > 0.93 * len(expected)


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = read_embeddings(spark, medium_dir).collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    assert_close_to_brute_force(
        adaptive_scan_neighbours(spark, medium_dir).collect(), vectors
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(30, 70))[rng.integers(0, 30, 3_000)]
    matrix = (matrix + rng.normal(size=matrix.shape)) * rng.lognormal(
        3, 0.5, (3_000, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix))
    df = create_df(spark, COLUMNS, list(vectors.items())).coalesce(2)
    index = build_index(df, IndexSettings(list_vectors=100, segment_vectors=150))
    segment_sizes = [len(ids) for (ids,) in index.segments.select("ids").collect()]
    assert sum(segment_sizes) == 3_000 and max(segment_sizes) < 200

    queries = df.filter("vec_id % 20 = 0")
    settings = SearchSettings(block_queries=60)
    approx_df = search(index, queries, settings)
    exact_df = exact_search(index, queries, settings)
    assert_close_to_brute_force(approx_df.collect(), vectors)
    assert_rows_equal(exact_df, brute_force_neighbours(vectors))
    assert recall(approx_df, exact_df) > 0.93


def test_prunes_distant_candidates_after_first_block():
    rng = np.random.default_rng(4)
    rotation = Rotation.random(64, 16, seed=1)
    query = l2_normalise(rng.normal(size=(1, 64)))
    vectors = l2_normalise(rng.normal(size=(2_000, 64)))
    vectors[:200] = l2_normalise(query + 0.5 * vectors[:200])
    blocks = rotation.blocks(vectors)
    segment = Segment(np.arange(2_000), vectors, 1.0, blocks)
    min_score = (vectors[:200] @ query.T).min(axis=0)
    _, candidates, pairs_per_block = segment.surviving_pairs(
        rotation.blocks(query), min_score, 0.01
    )
    assert pairs_per_block[0] == 2_000 and pairs_per_block[1] < 210
    assert len(candidates) >= 196 and candidates.max() < 200


def test_ignores_invalid_and_duplicate_rows_and_breaks_ties_by_lowest_id(spark):
    extreme_rows = [(9, [-1e30, 0.0]), (20, [0.0, 1e-30])]
    valid_rows = [(0, [1.0, 2.0]), (7, [1.0, 0.0]), (5, [1.0, 0.0]), *extreme_rows]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    ignored_rows = [
        *zip(range(40, 400, 20), invalid_vectors),
        (None, [1.0, 1.0]),
        valid_rows[1],
        (5, [4.0, 0.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, COLUMNS, [*valid_rows, *ignored_rows]),
        "vector",
        "list",
        "score",
    )
    result = search(
        build_index(df, IndexSettings(list_vectors=2)), df.filter("vec_id % 20 = 0")
    )
    assert_rows_equal(
        result,
        brute_force_neighbours(
            {vec_id: np.array(vector) for vec_id, vector in valid_rows}
        ),
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, COLUMNS, [])
    assert search(build_index(empty_df), empty_df).collect() == []
