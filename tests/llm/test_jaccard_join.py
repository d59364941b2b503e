"""Tests that the token-group join finds the same components as an all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from quaywatch.llm import token_groups
from quaywatch.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_components,
)
from quaywatch.llm.queries import token_group_jaccard_join
from quaywatch.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)


def brute_force_jaccard_join(
    rows: list[tuple], settings: JaccardSettings
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - settings.width + 1, bool(words)))
        return {tuple(words[start : start + settings.width]) for start in starts}

    shingle_sets, labels = [extract_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= settings.threshold * (
            len(left) + len(right) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_ids_by_label = {}
    for (doc_id, _), label in zip(rows, labels):
        doc_ids_by_label.setdefault(label, set()).add(doc_id)
    component_ids = [
        min(doc_ids_by_label[label] - {None}, default=None) for label in labels
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate variants above and below any threshold, overlap chains, excerpts and shared passages."""
    rng, texts = Random(seed), []
    for cluster_id, cluster_size in enumerate([70, 25, 6, 3, 2]):
        original = prose((seed, cluster_id), rng.randint(90, 160))
        for variant_index in range(cluster_size):
            positions = rng.sample(range(90), rng.randint(0, 4))
            words = replace_words(original, *positions, mark=variant_index % 3).split()
            texts.append(" ".join(words[: len(words) - rng.choice([0, 0, 5, 20])]))
    chain_words = prose((seed, "chain"), 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 140, 7)]
    texts += [
        f"{prose('shared', 80)} {prose((seed, n), rng.randint(1, 40))}"
        for n in range(40)
    ]
    texts += [
        "one two three",
        "ONE\ttwo  three",
        "one two",
        "three two one",
        "É b",
        "é b",
    ]
    return list(zip(rng.sample(range(1_000, 9_000), len(texts)), texts))


def test_sample_document_components_match_sql(spark, medium_dir):
    components = token_group_jaccard_join(spark, medium_dir)
    assert_matches_sql(components, NEAR_DUPLICATE_COMPONENTS, medium_dir)


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(4, Fraction(17, 20), group_sets=4),
        JaccardSettings(2, Fraction(9, 10)),
    ],
)
def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark, settings):
    boundary_words = prose("tie at the threshold", 20 + settings.width - 1).split()
    truncated_words = boundary_words[
        : int(20 * settings.threshold) + settings.width - 1
    ]
    rows = [
        *generate_near_duplicate_corpus(settings.width),
        *EDGE_CASE_ROWS,
        (200, replace_words(EDGE_CASE_TEXTS[-1], *range(0, 30_000, 100))),
        (201, " ".join(boundary_words)),
        (202, " ".join(truncated_words)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "row_key", "component_id"
    ).coalesce(2)
    actual = jaccard_components(docs, settings).collect()
    assert_rows_equal(actual, brute_force_jaccard_join(rows, settings))
    assert {(200, 11), (202, 201)} <= {(row.doc_id, row.component_id) for row in actual}


def test_keeps_one_row_per_component_with_broadcast_disabled(spark, at_scale):
    original = prose("hot", 120)
    duplicates = [
        (n, replace_words(original, n % 40, mark=n) if n % 2 else original)
        for n in range(300, 360)
    ]
    rows = [*duplicates, *EDGE_CASE_ROWS]
    settings = JaccardSettings(group_sets=8)
    docs = with_conflicting_columns(
        documents(spark, rows), "stays", "row_key"
    ).coalesce(3)
    deduplicated_docs = drop_near_duplicates(docs, settings)
    assert deduplicated_docs.columns == docs.columns
    expected = [*range(len(EDGE_CASE_TEXTS)), 100, 100, -(2**63), None, 300]
    assert_rows_equal(
        deduplicated_docs.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_shared_passage_below_threshold_is_pruned_before_tiled_join(spark, monkeypatch):
    right_row_counts = []
    original_tiled_join = token_groups.tiled_join

    def tiled_join_spy(left, right, key, tile_rows):
        right_row_counts.append(right.count())
        return original_tiled_join(left, right, key, tile_rows)

    monkeypatch.setattr(token_groups, "tiled_join", tiled_join_spy)
    token_sets = spark.range(200, numPartitions=2).selectExpr(
        "id AS set_id",
        "95 + id % 5 AS size",
        "sequence(1L, 80L) AS tokens",
        "0.2D AS rarity",
    )
    edges = token_groups.find_similarity_edges(token_sets, Fraction(4, 5), group_sets=4)
    assert edges.collect() == [] and right_row_counts == [0]


def test_empty_input_produces_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
