"""Tests for text statistics, learned decision lists and boosted trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, when

from quaywatch.llm import queries
from quaywatch.llm.boosted_trees import BoostingSettings, fit_boosted_trees
from quaywatch.llm.corpus import in_fold, read_labels
from quaywatch.llm.decision_list import (
    apply_quality_rules,
    first_match,
    learn_decision_list,
    learn_quality_rules,
)
from quaywatch.llm.quality_classifier import fit_quality_classifier, score_quality
from quaywatch.llm.queries_sql import BASE_QUALITY_COUNTS
from quaywatch.llm.text_statistics import with_statistics
from tests.builders import create_df
from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    cluttered,
    documents,
    prose,
    shouting,
    with_conflicting_columns,
    write_tables,
)

LABEL_COLUMNS = "doc_id long, quality int"
EDGE_CASE_LABELS = [
    (0, 0),
    (100, 1),
    (100, 0),
    (100, 0),
    (None, 1),
    (3, None),
    (4, 7),
    (11, 1),
    (999, 1),
]


@pytest.fixture
def graded(spark) -> tuple:
    """Return a mix of clean, uppercase and symbol-heavy documents, and their quality labels."""
    generators = [prose, prose, prose, shouting, cluttered]
    docs = documents(
        spark, [(n, generators[n % 5](n, 30 + n % 17)) for n in range(300)]
    )
    labels = create_df(spark, LABEL_COLUMNS, [(n, int(n % 5 < 3)) for n in range(300)])
    return docs.coalesce(2), labels.coalesce(1)


def test_text_statistics_match_hand_computed_counts(spark):
    expected_counts = {
        "a b c d e f - a b c d e": (12, 12, 0, 0, 10),
        "x x x x x x": (6, 6, 0, 0, 6),
        "x x x x x": (5, 5, 0, 0, 0),
        "é \U0001fae0 <#>\n \né \U0001fae0 <#>\n \n": (4, 12, 6, 1, 0),
        None: (0, 0, 0, 0, 0),
    }
    stats_df = with_statistics(documents(spark, enumerate(expected_counts)))
    columns = (
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows_equal(
        stats_df.select(*columns),
        [(text, *counts) for text, counts in expected_counts.items()],
    )


def test_rules_run_natively_and_match_sample_labels(spark, medium_dir):
    classified_df = queries.learned_quality_rules(spark, medium_dir)
    assert not any(
        op in get_physical_plan(classified_df)
        for op in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert_matches_sql(
        classified_df.drop("kept", "rejected_by"), BASE_QUALITY_COUNTS, medium_dir
    )
    pdf = classified_df.join(read_labels(spark, medium_dir), "doc_id").toPandas()
    assert not pdf.kept[pdf.base_failed].any()
    assert (pdf.kept == pdf.quality)[~pdf.base_failed].mean() > 0.98


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_quality_queries_handle_edge_case_rows_and_labels(spark, tmp_path, rows):
    labels = create_df(spark, LABEL_COLUMNS, EDGE_CASE_LABELS if rows else [])
    data_dir = write_tables(tmp_path, documents=documents(spark, rows), labels=labels)
    classified_df = queries.learned_quality_rules(spark, data_dir)
    assert_matches_sql(
        classified_df.drop("kept", "rejected_by"), BASE_QUALITY_COUNTS, data_dir
    )
    scored_rows = queries.boosted_quality_scores(spark, data_dir).collect()
    assert_rows_equal([row[:1] for row in scored_rows], [row[:1] for row in rows])
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3) for row in scored_rows
    )


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels(
    spark,
):
    random_cols = {
        name: pmod(F.hash("id", lit(name)), lit(100)) / 100 for name in "abcn"
    }
    ground_truth = expr("a >= 0.6 AND b < 0.5 OR c >= 0.9")
    df = spark.range(6_000, numPartitions=2).withColumns(
        {**random_cols, "doc_id": col("id")}
    )
    noisy_df = df.withColumn("quality", (ground_truth == (col("n") < 0.04)).cast("int"))
    rules = learn_decision_list(noisy_df.where("id < 4000"), list("abc"))
    assert sorted(rule.count(" AND ") for rule in rules) == [0, 1]
    misclassified_df = df.where("id >= 4000").where(
        first_match(rules).isNotNull() != ground_truth
    )
    assert misclassified_df.count() < 20


def test_learned_rules_reject_unlabelled_low_quality_docs_and_report_first_match(
    graded,
):
    docs, labels = graded
    input_df = with_conflicting_columns(
        docs, "quality", "levels", "n_words", "KEPT", "symbol_share"
    )
    rules = learn_quality_rules(
        input_df, with_conflicting_columns(labels.where("doc_id < 200"), "text")
    )
    classified_rows = apply_quality_rules(
        input_df, [*rules, "capital_share > 0.5"]
    ).collect()
    assert all(
        row.kept == (row.doc_id % 5 < 3) and row.quality == "extra"
        for row in classified_rows
    )
    assert {row.rejected_by for row in classified_rows} == {None, *rules}


def test_flattened_trees_match_recursive_traversal_and_learn_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    model = fit_boosted_trees(
        features[:2_000], labels[:2_000], BoostingSettings(trees=30, depth=3)
    )
    assert ((model.predict(features[2_000:]) > 0.5) == labels[2_000:]).mean() > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_left = row[model.features[tree, node]] <= model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (1 if goes_left else 2))

    margins = [
        model.prior + sum(traverse(row, tree) for tree in range(30))
        for row in features[:50]
    ]
    assert model.predict(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_scores_are_accurate_on_held_out_sample_documents(spark, medium_dir):
    scored_df = queries.boosted_quality_scores(spark, medium_dir).where("held_out")
    pdf = scored_df.join(read_labels(spark, medium_dir), "doc_id").toPandas()
    pos_scores, neg_scores = (
        pdf.score[pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (pdf.predicted == pdf.quality).mean() > 0.95 and (
        pos_scores[:, None] > neg_scores
    ).mean() > 0.98


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path_factory, graded
):
    docs, labels = graded
    flipped_quality = when(in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    reversed_docs = docs.orderBy(desc("doc_id"))
    flipped_labels = labels.withColumn("quality", flipped_quality)
    data_dirs = [
        write_tables(tmp_path_factory.mktemp("true"), documents=docs, labels=labels),
        write_tables(
            tmp_path_factory.mktemp("false"),
            documents=reversed_docs,
            labels=flipped_labels,
        ),
    ]
    assert_rows_equal(
        *(queries.boosted_quality_scores(spark, data_dir) for data_dir in data_dirs)
    )


def test_trains_on_bounded_sample_and_scoring_preserves_other_columns(graded):
    docs, labels = graded
    input_df = with_conflicting_columns(docs, "features", "n_words", "quality", "score")
    model = fit_quality_classifier(input_df, labels, max_rows=60)
    assert any(
        model.prior == pytest.approx(np.log((n + 1) / (61 - n))) for n in range(61)
    )
    scored_df = score_quality(input_df, model)
    assert scored_df.columns == input_df.columns
    for row in scored_df.collect():
        assert (row.score > 0.5) == (row.doc_id % 5 < 3) and row.n_words == "extra"
