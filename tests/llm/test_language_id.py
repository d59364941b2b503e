"""Tests for language identification: held-out accuracy, calibration, rejection and label leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from quaywatch.llm.corpus import in_fold, read_documents
from quaywatch.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from quaywatch.llm.queries import language_identification
from quaywatch.llm.subword_model import subword_bag
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    write_tables,
)

# Imbalanced classes: one language has most of the rows, and one has only a few.
LANGUAGES = ["south"] * 16 + ["north"] * 3 + ["east"]
LABELLED_DOCS = [
    (n, prose(n, 1 + n % 37, lang), lang)
    for n, lang in enumerate(LANGUAGES * 25, 1_000)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    unusable_rows = [*EDGE_CASE_ROWS, (1, "123", "digits"), (2, None, "nothing")]
    docs = documents(spark, [*LABELLED_DOCS, *unusable_rows, *LABELLED_DOCS[:1] * 200])
    return fit_language_model(
        with_conflicting_columns(docs, "draw"), LanguageSettings(max_examples=150)
    )


def test_subwords_respect_word_boundaries_and_ignore_case():
    def have_same_subwords(*texts: str) -> bool:
        return all(map(np.array_equal, *(subword_bag(text, 24) for text in texts)))

    # For "ab": a, b, <a, ab, b>, <ab, ab> and <ab>.
    assert subword_bag("ab", 24)[1].tolist() == [1] * 8
    assert have_same_subwords("Éa, bc! 42", "bc éa") and not have_same_subwords(
        "ab", "ba"
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    predictions = language_identification(spark, medium_dir).where("held_out")
    results = predictions.join(read_documents(spark, medium_dir), "doc_id").toPandas()
    is_correct = results.lang_pred == results.lang
    assert (
        is_correct.mean() > 0.98
        and abs(results.score.mean() - is_correct.mean()) < 0.02
    )
    assert not results.rejected[results.n_chars > 200].any()


def test_rare_languages_are_learned_and_unknown_scripts_rejected(spark, model):
    assert model.languages == ["east", "north", "south"]
    known_lang_rows = [
        (n, prose(("new", n), 20, lang), lang)
        for n, lang in enumerate(model.languages * 5)
    ]
    mixed_lang_row = (
        50,
        prose(1, 50, "east") + " " + prose(2, 5_000, "north"),
        "north",
    )
    unknown_script_rows = [
        (60, "слова на незнакомом языке " * 9),
        (61, "λέξεις σε άγνωστη γλώσσα"),
    ]
    docs = documents(
        spark, [*known_lang_rows, mixed_lang_row, *unknown_script_rows]
    ).coalesce(1)
    for row in identify_languages(docs, model).collect():
        assert row.rejected == (row.lang is None)
        assert (
            row.lang_pred == row.lang
            or row.rejected
            and row.lang_pred in model.languages
        )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "lang_pred", "score", "rejected"
    ).coalesce(1)
    predictions = identify_languages(docs, model)
    assert predictions.columns == docs.columns
    rows = predictions.collect()
    assert_rows_equal([row[:2] for row in rows], EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.33 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


def test_held_out_labels_and_row_order_do_not_affect_predictions(
    spark, tmp_path_factory
):
    docs = documents(spark, LABELLED_DOCS[:120])
    mislabelled_docs = docs.withColumn(
        "lang", when(in_fold(2, 4), "wrong").otherwise(col("lang"))
    )
    inputs = (docs, mislabelled_docs.orderBy(desc("doc_id")))
    data_dirs = (
        write_tables(tmp_path_factory.mktemp("in"), documents=df) for df in inputs
    )
    assert_rows_equal(
        *(language_identification(spark, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [(0, ("und", 0.0, True)), (1, ("south", 1.0, False))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, verdict):
    model = fit_language_model(documents(spark, LABELLED_DOCS[:rows]))
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first()[-3:]
        == verdict
    )
    assert identify_languages(documents(spark, []), model).collect() == []
