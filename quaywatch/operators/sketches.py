"""Profile entire sources using fixed-size sketches, without shuffling the raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of about 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""

    def build_column_stats(name: str) -> Column:
        # Hash the values first, because the sketch does not support doubles or empty strings.
        value_hash = when(isnotnull(name), xxhash64(name))
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(value_hash, _SKETCH_BITS))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            approx_distinct.alias("approx_distinct"),
        )

    summary = df.agg(array(*map(build_column_stats, df.columns)).alias("columns"))
    return summary.select(inline("columns"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the values of the string `columns` that occur in more than `min_share` of all rows.

    A frequent-items sketch yields at most 1 / min_share candidates per column, with no false
    negatives. Only the candidates are broadcast and counted in a second scan, which removes the
    false positives.
    """
    frequent_items = df.freqItems(list(columns), min_share).toDF(*columns)
    candidates = frequent_items.unpivot(
        [], list(columns), "column_name", "values"
    ).select("column_name", explode("values").alias("key_value"))
    counts = (
        df.unpivot([], list(columns), "column_name", "key_value")
        .join(broadcast(candidates), ["column_name", "key_value"], "left_semi")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("table_rows", df.agg(count("*")).scalar())
    )
    return counts.filter(col("approx_rows") > col("table_rows") * min_share)
