"""Tests for size-based shuffle partitioning and tiled joins."""

from pyspark.sql.functions import col, octet_length, spark_partition_id

from quaywatch.llm.ordering import assign_positions
from quaywatch.llm.shuffles import (
    TASK_BYTES_SETTING,
    size_shuffle_partitions,
    tiled_join,
)
from quaywatch.llm.token_shards import write_token_shards
from tests.builders import create_df
from tests.comparing import assert_rows_equal


def test_tiled_join_distributes_key_skewed_on_both_sides_without_losing_rows(
    spark, configure, at_scale
):
    configure({"spark.sql.adaptive.enabled": "false"})
    left_keys = [*"h" * 60, *"l" * 20, *"aab", None]
    right_keys = [*"h" * 50, *"b" * 9, *"ac", None]
    left = create_df(
        spark, "x long, key string", [*enumerate(left_keys), (0, "h")]
    ).coalesce(2)
    right = create_df(
        spark, "y long, key string", [*enumerate(right_keys), (None, "h")]
    ).coalesce(2)
    joined_df = tiled_join(left, right, "key", tile_rows=5).withColumn(
        "task", spark_partition_id()
    )
    rows = joined_df.collect()
    assert_rows_equal([row[:-1] for row in rows], left.join(right, "key").collect())
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3


def test_shuffle_partitions_scale_with_size_only_inside_context_manager(
    spark, configure
):
    configure({TASK_BYTES_SETTING: "1000"})

    def get_executed_plan() -> str:
        counts_df = spark.range(9).groupBy((col("id") % 2).alias("key")).count()
        return counts_df._jdf.queryExecution().executedPlan().toString()

    with size_shuffle_partitions(spark, 777_000):
        assert ", 777)" in get_executed_plan()
    for size_bytes in (None, 0, 1_500):
        with size_shuffle_partitions(spark, size_bytes):
            assert ", 8)" in get_executed_plan()


def test_document_sort_partitions_scale_with_text_size(
    spark, configure, tokenizer, tmp_path
):
    no_coalesce_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}
    configure({TASK_BYTES_SETTING: "100", **no_coalesce_conf})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    docs = spark.range(400, numPartitions=2).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )

    positions_df = assign_positions(docs, ["doc_id"], octet_length("text"))
    assert_rows_equal(
        positions_df.select("row.doc_id", "position"), [(n, n) for n in range(400)]
    )
    manifest = write_token_shards(docs, tokenizer, str(tmp_path))
    assert len(positions_df.inputFiles()) == manifest.count() == 20
