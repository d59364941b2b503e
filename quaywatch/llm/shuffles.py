"""Shuffle helpers that keep task size stable regardless of corpus size or key skew."""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, pmod, sequence, xxhash64

from quaywatch.operators.skew import dimension_join, get_shuffle_partitions
from quaywatch.scratch import stored
from quaywatch.session import defaults

# Target number of input bytes per shuffle task.
TASK_BYTES_SETTING = "spark.quaywatch.taskBytes"
DEFAULT_TASK_BYTES = 64 * 1024 * 1024

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_shuffle_partitions(
    spark: SparkSession, size_bytes: int | None
) -> AbstractContextManager:
    """Return a context in which shuffles start with enough partitions for `size_bytes`.

    Adaptive query execution coalesces small partitions, but never splits those of a sort or an
    aggregation. An initial partition count already set on the session takes precedence.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    n_tasks = ceil((size_bytes or 0) / task_bytes)
    return defaults(
        spark,
        (
            {_INITIAL_PARTITIONS: str(n_tasks)}
            if n_tasks > get_shuffle_partitions(spark)
            else {}
        ),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Inner join two materialised tables that may both be heavily skewed on `key`.

    Rows with a hot key are salted by row hash into buckets of about `tile_rows`. Each pair of left
    and right buckets is joined as a separate tile, so no single task processes an entire hot key.
    """
    keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = keys.groupBy(key).agg(
        F.ceil(count_if("is_left") / tile_rows).alias("_left_part"),
        F.ceil(count_if(~col("is_left")) / tile_rows).alias("_right_part"),
    )
    hot_keys = stored(bucket_counts.filter("_left_part > 1 OR _right_part > 1"))
    if hot_keys.isEmpty():
        return left.join(right, key)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts = dimension_join(df, hot_keys, key, "left").fillna(
            1, [salt_col, other_salt_col]
        )
        salt = pmod(xxhash64(*df.columns), col(salt_col))
        other_salts = explode(sequence(lit(0), col(other_salt_col) - 1))
        matched = with_counts.filter(col(other_salt_col) > 0)
        return matched.withColumn(salt_col, salt).withColumn(
            other_salt_col, other_salts
        )

    salt_cols = ["_left_part", "_right_part"]
    return (
        add_salt(left, *salt_cols)
        .join(add_salt(right, *reversed(salt_cols)), [key, *salt_cols])
        .drop(*salt_cols)
    )
