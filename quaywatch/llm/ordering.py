"""Global row positions and running totals, without moving the table into a single partition.

Both functions wrap each input row in a `row` struct to avoid column name collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quaywatch.llm.shuffles import size_shuffle_partitions
from quaywatch.scratch import stored

# monotonically_increasing_id uses this many low bits for the row and the rest for the partition.
_ROW_BITS = 33

_BYTES_PER_PADDING_ROW = 2048


def _range_partition_by_bytes(wrapped: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by bytes. Spark balances by row count, so large rows get padding rows."""
    n_padding_rows = floor(zeroifnull("size") / _BYTES_PER_PADDING_ROW).cast("int")
    exploded = wrapped.withColumn(
        "companion", explode(sequence(lit(0), n_padding_rows))
    )
    padded = exploded.withColumn("row", when(col("companion") == 0, col("row")))
    # Drop the padding with a generator, because a filter would be pushed down before the shuffle.
    original_row = explode(when(isnotnull("row"), array("row")))
    return padded.repartitionByRange(*keys).withColumn("row", original_row)


def _build_sorted_runs(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, size: Column
) -> DataFrame:
    """Materialise the rows as sorted runs and add `earlier_runs`, the total weight of prior runs.

    The broadcast table has one row per shuffle partition.
    """
    keys = {f"key_{i}": key for i, key in enumerate(order_by)}
    wrapped = df.select(
        struct("*").alias("row"),
        weight.cast("long").alias("weight"),
        size.alias("size"),
        # Exact duplicates can only be split across ranges by their source partition.
        spark_partition_id().alias("origin"),
        *(
            (col(key) if isinstance(key, str) else key).alias(name)
            for name, key in keys.items()
        ),
    )
    ordered = _range_partition_by_bytes(
        wrapped, [*keys, "origin"]
    ).sortWithinPartitions(*keys)
    numbered = stored(
        ordered.select("row", "weight", monotonically_increasing_id().alias("id"))
    )
    runs = numbered.withColumns(
        {"run": shiftright("id", _ROW_BITS), "place": col("id") % (1 << _ROW_BITS)}
    )
    totals = runs.groupBy("run").agg(F.sum("weight").alias("weight"))
    run_offset = F.sum("weight").over(Window.orderBy("run")) - col("weight")
    return runs.join(
        broadcast(totals.select("run", run_offset.alias("earlier_runs"))), "run"
    )


def assign_positions(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Return each `row` with its 0-based `position` when sorted ascending by `order_by`.

    The rows are shuffled once. Their `size` in bytes determines the number of partitions and keeps
    them balanced, even if the largest rows sort next to each other.
    """
    with size_shuffle_partitions(df.sparkSession, df.agg(F.sum(size)).first()[0]):
        runs = _build_sorted_runs(df, order_by, lit(1), size)
    position = col("earlier_runs") + col("place")
    return runs.select("row", position.alias("position"))


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str
) -> DataFrame:
    """Return each `row` with `before`, the total weight of prior rows in ascending `order_by`."""
    cumulative_weight = F.sum("weight").over(Window.partitionBy("run").orderBy("place"))
    exclusive_total = col("earlier_runs") + cumulative_weight - col("weight")
    return _build_sorted_runs(df, order_by, col(weight_col), lit(0)).select(
        "row", exclusive_total.alias("before")
    )
