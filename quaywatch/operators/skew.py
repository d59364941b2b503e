"""Hot key detection and salted joins for skewed data.

A reused label, a placeholder ID or a best-selling part can account for a third of a table. Hot key
detection only affects how rows are partitioned, never a job's results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    rand,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from quaywatch.domain import SEED
from quaywatch.scratch import materialize

# Keys with fewer rows than this are never split, as a single task processes them quickly.
HOT_KEY_ROWS_SETTING = "spark.quaywatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Maximum size of a broadcast dimension table, measured as serialized JSON.
BROADCAST_BYTES_SETTING = "spark.quaywatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALT_BUCKETS_PER_PARTITION = 8
_MIN_SALT_BUCKETS_PER_HOT_KEY = 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions, at least the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _as_text(values: Sequence[Column]) -> Column:
    return array(*(value.cast("string") for value in values))


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, as strings, with the salt bucket count for each.

    `ordinary_rows` is the estimated total row count of all other keys; it is 0 for a small table.
    """

    columns: Sequence[str]
    pieces_by_key: dict[tuple, int]
    ordinary_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.pieces_by_key)

    def total_pieces(self) -> int:
        """Return the total number of salt buckets across all hot keys."""
        return sum(self.pieces_by_key.values())

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add `_pieces`, the number of salt buckets for each row's key: 1 unless the key is hot.

        Null is treated like any other key. The hot keys are safe to broadcast because
        `find_hot_keys` bounds their number.
        """
        if not self:
            return df.withColumn("_pieces", lit(1))
        hot_keys_table = pa.table(
            {
                "_hot_key": pa.array(list(self.pieces_by_key), pa.list_(pa.string())),
                "_pieces": pa.array(self.pieces_by_key.values(), pa.int32()),
            }
        )
        join_condition = _as_text([col(name) for name in self.columns]) == col(
            "_hot_key"
        )
        hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys_table))
        joined = df.join(hot_keys_df, join_condition, "left")
        return joined.withColumn("_pieces", coalesce("_pieces", lit(1))).drop(
            "_hot_key"
        )

    def with_salt(self, df: DataFrame) -> DataFrame:
        """Add `_salt`, each row's 0-based salt bucket.

        The salt is derived from the input partition ID. This also spreads exact duplicates, reads
        no extra columns and, unlike a random salt or a row counter, is stable across task retries.
        """
        salt = spark_partition_id() % col("_pieces")
        return self.with_pieces(df).withColumn("_salt", salt).drop("_pieces")

    def with_every_salt(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `_salt` value of its key."""
        salts = explode(sequence(lit(0), col("_pieces") - 1))
        return self.with_pieces(df).withColumn("_salt", salts).drop("_pieces")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with regular keys and rows with hot keys, in that order."""
        tagged = self.with_pieces(df)
        is_hot = col("_pieces") > 1
        return tagged.filter(~is_hot).drop("_pieces"), tagged.filter(is_hot).drop(
            "_pieces"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys are too large for one task. This scans the key columns.

    Buckets are sized by dividing the table into a fixed number of equal parts, a few per task, and
    a hot key fills more than one. The number of hot keys is therefore bounded by the cluster size,
    not the data size.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    min_sample_count = max(2, min_rows * fraction)
    num_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)

    # Unlike `DataFrame.sample`, a filter is pushed down below any parsing that the keys depend on.
    sample = df.filter(rand(SEED) < fraction)
    key_counts = (
        sample.select(_as_text([col(name) for name in keys]).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("hits"))
        .filter(col("hits") >= min_sample_count)
    )
    # The rollup's grand total has a null key and sorts first.
    top_counts = key_counts.orderBy(desc("hits"), asc_nulls_first("key")).take(
        num_buckets + 1
    )
    if not top_counts:
        return HotKeys(keys, {})
    bucket_size = max(
        top_counts[0].hits / num_buckets,
        min_sample_count / _MIN_SALT_BUCKETS_PER_HOT_KEY,
    )
    hot_counts = {
        tuple(key): count for key, count in top_counts[1:] if count > bucket_size
    }
    buckets_by_key = {
        key: ceil(count / bucket_size) for key, count in hot_counts.items()
    }
    return HotKeys(
        keys,
        buckets_by_key,
        round((top_counts[0].hits - sum(hot_counts.values())) / fraction),
    )


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `df` and replicate the matching `lookup` rows for each salt bucket.

    Returns both sides and their join keys: `keys`, plus `_salt` if any key is hot.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df, lookup, list(keys)
    return hot_keys.with_salt(df), hot_keys.with_every_salt(lookup), [*keys, "_salt"]


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with one row per key.

    `how` must be inner, left, left_semi or left_anti.
    """
    df, lookup, join_keys = salt_join_inputs(df, lookup, keys)
    return df.join(lookup, join_keys, how).drop("_salt")


def dimension_join(
    df: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Join a materialized dimension, using a broadcast join if it is small or else a salted join."""
    broadcast_threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    (size_bytes,) = dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= int(broadcast_threshold):
        return df.join(broadcast(dimension), key, how)
    return lookup_join(df, dimension, [key], how)


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add `flag_col`, which is true for every row with a duplicate key, including null keys.

    Only the keys are shuffled for counting. Full rows are shuffled only if there are too many
    duplicate keys to broadcast.
    """
    keyed = df.withColumn("_key", struct(*keys))
    key_flags = keyed.groupBy("_key").agg((F.count("*") > 1).alias(flag_col))
    flagged = dimension_join(
        keyed, materialize(key_flags.filter(flag_col)), "_key", "left"
    )
    return flagged.select(*df.columns, isnotnull(flag_col).alias(flag_col))
