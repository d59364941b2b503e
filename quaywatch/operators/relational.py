"""Relational helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, row_number, struct
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame, such as settings or scores, from literals to avoid Python workers."""
    structs = (
        struct(
            *(
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, schema)
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. `fill_missing` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` that have a null-safe key match in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` that have no null-safe key match in `right`."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, treating null as smallest.

    Uses an aggregate rather than a window to allow partial aggregation before the shuffle.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    max_rows = df.groupBy(*keys).agg(max_by(payload, struct(*order_by)).alias("_row"))
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def get_top_rows(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the first `count` rows by `order_by`, with a leading 1-based `position` column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(position.alias("position"), "*")


def max_subquery(df: DataFrame, column: Column | str) -> Column:
    """Return the column's maximum as a scalar subquery, so filters on it can be pushed down."""
    return df.agg(F.max(column)).scalar()
