"""Tests that sketch estimates match exact counts within their stated error bounds."""

import pytest
from pyspark.sql.functions import col, when

from quaywatch.operators.sketches import find_heavy_hitters
from quaywatch.plans import audits
from tests.comparing import assert_rows_equal, connect_duckdb

parametrize_inputs = pytest.mark.parametrize(
    "inputs", ["medium_dir", "awkward_dir", "empty_dir"]
)


@parametrize_inputs
def test_approx_distinct_profile_is_within_tolerance(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    conn = connect_duckdb(data_dir)
    profile = audits.approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == 20
    for table, column, row_count, null_count, distinct_count in profile:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        exact_counts = conn.execute(f"SELECT {count_exprs} FROM {table}").fetchone()
        assert (row_count, null_count) == exact_counts[:2]
        assert distinct_count == pytest.approx(exact_counts[2], rel=0.05, abs=2)


@parametrize_inputs
def test_approx_heavy_keys_returns_exactly_the_keys_above_threshold(
    spark, request, inputs
):
    data_dir = request.getfixturevalue(inputs)
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{column}', {column}, count(*), (SELECT count(*) FROM {table})
        FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} HAVING 500 * count(*) > (SELECT count(*) FROM {table})"""
        for table, columns in audits.SHUFFLE_KEYS.items()
        for column in columns
    )
    expected = connect_duckdb(data_dir).execute(exact_sql).fetchall()
    assert_rows_equal(audits.approx_heavy_keys(spark, data_dir), expected)


def test_finds_heavy_hitter_confined_to_one_partition_among_unique_keys(spark):
    key = when(col("id") < 210, "early").otherwise(col("id").cast("string"))
    df = spark.range(100_000, numPartitions=10).select(key.alias("key"))
    assert_rows_equal(find_heavy_hitters(df, ["key"]), [("key", "early", 210, 100_000)])
