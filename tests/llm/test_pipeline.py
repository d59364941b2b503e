"""Tests that each corpus pipeline stage applies its filter and retains clean documents."""

import corpus_pipeline
from quaywatch.scratch import stored
from tests.builders import create_df
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    unpack_ids,
    cluttered,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
    write_tables,
)

CLEAN_DOCS = [
    (n, prose(n, 150, lang), lang) for n, lang in enumerate([*SYLLABLES] * 20, 1_000)
]
LOW_QUALITY_DOCS = [(n, cluttered(n, 60), "south") for n in range(2_000, 2_030)]
UNKNOWN_LANGUAGE_DOCS = [(3_000, " ".join(f"слово{'я' * n}" for n in range(30)))]
DUPLICATE_DOCS = [
    (4_000, CLEAN_DOCS[0][1]),
    (4_001, replace_words(CLEAN_DOCS[1][1], 70)),
    CLEAN_DOCS[2],
]


def get_doc_ids(*groups: list[tuple]) -> list[int]:
    return sorted(
        row[0] for rows in groups for row in rows if 1_000 <= (row[0] or 0) < 5_000
    )


def test_each_stage_removes_expected_documents(spark, tmp_path, library_ids):
    label_rows = [
        *((row[0], 1) for row in CLEAN_DOCS[:40]),
        *((row[0], 0) for row in LOW_QUALITY_DOCS[:20]),
    ]
    data_dir = write_tables(
        tmp_path, labels=create_df(spark, "doc_id long, quality int", label_rows)
    )
    input_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *UNKNOWN_LANGUAGE_DOCS,
            *DUPLICATE_DOCS,
            *EDGE_CASE_ROWS,
        ],
    ).coalesce(2)
    docs = with_conflicting_columns(
        input_df, "document", "rejected", "score", "kept", "n_words", "stays"
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    ids_per_stage = [
        get_doc_ids(CLEAN_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS),
        get_doc_ids(CLEAN_DOCS, DUPLICATE_DOCS),
        get_doc_ids(CLEAN_DOCS),
    ]
    for (_, stage), expected_ids in zip(filters, ids_per_stage, strict=True):
        previous_docs = docs
        docs = stored(stage(spark, docs, data_dir))
        retained_rows = docs.collect()
        assert (
            docs.dtypes == previous_docs.dtypes
            and get_doc_ids(retained_rows) == expected_ids
        )
        assert all(
            row.text and row.kept == row.rejected == "extra" for row in retained_rows
        )

    pieces = pack(spark, docs, data_dir).collect()
    packed_ids = sorted(id_ for piece in pieces for id_ in unpack_ids(piece.ids))
    assert packed_ids == sorted(
        id_ for row in retained_rows for id_ in library_ids(row.text)
    )


def test_language_and_quality_filters_handle_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, labels=create_df(spark, "doc_id long, quality int", [])
    )
    docs = documents(spark, [(*row, "south") for row in EDGE_CASE_ROWS]).coalesce(1)

    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    known_language_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert_rows_equal(known_language_df.select("doc_id", "text"), rows_with_letters)

    diverse_rows = [
        row for row in EDGE_CASE_ROWS if len(set((row[1] or "").encode().split())) >= 10
    ]
    good_quality_df = corpus_pipeline.keep_good_quality(spark, docs, data_dir)
    assert_rows_equal(good_quality_df.select("doc_id", "text"), diverse_rows)


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    labels = create_df(spark, "doc_id long, quality int", [])
    data_dir = write_tables(tmp_path, documents=documents(spark, []), labels=labels)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
