"""Tests for chunking, per-word tokenization, running totals and connected components."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, when
from tokenizers import Tokenizer

from quaywatch.llm.components import connected_components
from quaywatch.llm.ordering import assign_positions, running_totals
from quaywatch.llm.word_tokens import DocumentTokenizer
from quaywatch.llm.workers import rechunk_batches
from tests.builders import create_df
from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [
    *"aJIsT'.,!#<|> \t\n\x1c\x85\u00a01éΣ\u030c\u0307\u0338",
    "<|endoftext|>",
    "'LL",
]


def test_rechunking_is_independent_of_input_batch_size():
    table = pa.table(
        {"key": [1, 1, 1, 1, 2, 2], "text": ["ab", "c", "toolong", None, "d", "e"]}
    )
    for batch_size in (1, 4, 6):
        chunks = rechunk_batches(
            table.to_batches(batch_size), "text", max_size=3, key="key"
        )
        texts = [chunk["text"].to_pylist() for chunk in chunks]
        assert texts == [["ab", "c"], ["toolong"], [None], ["d", "e"]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, library_ids, texts
):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = EDGE_CASE_TEXTS[1:-1]
    reference_tokenizer = Tokenizer.from_file(path)
    ids, _ = DocumentTokenizer.load(spark, path, end_id=7).encode(pa.array(texts))
    expected_per_doc = (
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    assert ids.tolist() == [
        id_ for token_ids in expected_per_doc for id_ in [*token_ids, 7]
    ]


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    totals = running_totals(spark.range(200).repartition(3), ["id"], "id")
    assert_rows_equal(
        totals.select("row.id", "before"), [(n, sum(range(n))) for n in range(200)]
    )


def test_assign_positions_balances_partitions_with_skewed_row_sizes(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    row_size = when(col("id") < 100, 100_000).otherwise(1_000)
    positioned_df = assign_positions(
        spark.range(1_000).withColumn("size", row_size), ["id"], col("size")
    )
    assert_rows_equal(
        positioned_df.select("row.id", "position"), [(n, n) for n in range(1_000)]
    )
    rows_by_file = spark.read.parquet(*positioned_df.inputFiles()).groupBy(
        input_file_name()
    )
    assert (
        max(total for _, total in rows_by_file.agg(F.sum("row.size")).collect())
        < 2_500_000
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges = [(n, n + 1) for n in range(60)]
    star_edges = [(500, n) for n in range(100, 400)]
    edges = Random(1).sample([*chain_edges, *star_edges, (900, 901), (901, 900)], 362)
    nodes_by_root = {}
    for node, root in connected_components(
        create_df(spark, "left long, right long", edges)
    ).collect():
        nodes_by_root.setdefault(root, []).append(node)
    expected = [[*range(61)], [*range(100, 400), 500], [900, 901]]
    assert sorted(map(sorted, nodes_by_root.values())) == expected
