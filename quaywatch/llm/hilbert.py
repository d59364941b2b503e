"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

A lexicographic sort only helps filters on its leading column. Points adjacent on the curve are
close in every dimension, so each contiguous range has a small bounding box in metadata space.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from quaywatch.llm.ordering import assign_positions, running_totals
from quaywatch.llm.workers import ship_library
from quaywatch.scratch import materialize

BITS_PER_DIMENSION = 8


def hilbert_index(coords: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index from one array of cell coordinates per dimension.

    This is a vectorised implementation of the transform in Skilling (2004).
    """
    axes = [coord.astype(np.int64) for coord in coords]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running parity.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _compute_cell_bounds(
    docs: DataFrame, dimension: str, num_rows: int, bits: int
) -> pa.Table:
    """Return the minimum `value` of each non-empty `cell`, using equal-frequency binning."""
    values = docs.select(col(dimension).alias("value"))
    counts_df = materialize(values.groupBy("value").agg(count("*").alias("rows")))
    mid_quantile = (col("before") + col("row.rows") / 2) / max(num_rows, 1)
    cumulative_df = running_totals(counts_df, ["value"], "rows").filter(
        isnotnull("row.value")
    )
    bounds = cumulative_df.groupBy(floor(mid_quantile * (1 << bits)).alias("cell"))
    return bounds.agg(F.min("row.value").alias("value")).toArrow().sort_by("cell")


def _quantise(values: pa.Array, bounds: pa.Table) -> np.ndarray:
    cells = np.zeros(len(values), np.int64)
    as_numpy = partial(pa.Array.to_numpy, zero_copy_only=False)
    lower_bounds = as_numpy(bounds["value"].combine_chunks())
    indices = np.searchsorted(lower_bounds, as_numpy(values.drop_null()), "right") - 1
    cells[as_numpy(pc.is_valid(values))] = bounds["cell"].to_numpy()[indices]
    return cells


def _curve_position(
    docs: DataFrame, dimensions: Sequence[str], num_rows: int, bits: int
) -> Column:
    ship_library(docs.sparkSession)
    bounds = [
        _compute_cell_bounds(docs, dimension, num_rows, bits)
        for dimension in dimensions
    ]

    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(list(map(_quantise, columns, bounds)), bits))

    return arrow_udf(compute_curve_index, "long")(*dimensions)


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and a consecutive zero-based `slot` within it.

    Each dimension, of any orderable primitive type, is binned into 2**`bits` cells at its exact
    quantiles. Shards are contiguous ranges of the curve whose row counts differ by at most one,
    regardless of skew. Full rows are shuffled once.

    Nulls sort first in each dimension. Ties on the curve are broken by `doc_id` (nulls first), then
    by a hash of `text`, which may be null, empty or of any length. Duplicate rows each get their
    own slot. Existing columns with the same names are replaced, and empty input gives empty output.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 16:
        raise ValueError(
            "Needs a shard, a dimension, at most 16 bits each and 63 bits in all"
        )
    num_rows = docs.count()
    curve_index = _curve_position(docs, dimensions, num_rows, bits)
    indexed_df = docs.withColumn("curve_index", curve_index).drop("shard", "slot")
    sort_keys = ["curve_index", "doc_id", xxhash64("text")]
    ranked_df = assign_positions(indexed_df, sort_keys, size=octet_length("text"))
    sharded_df = ranked_df.withColumn(
        "shard", expr(f"position * {num_shards} div {max(num_rows, 1)}")
    )
    slot = expr(f"position - (shard * {num_rows} + {num_shards - 1}) div {num_shards}")
    return sharded_df.select("row.*", col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write `rows/shard=N` partitions, then per-shard min/max stats (`boxes`), to a new `path`."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/rows")
    ranges = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    sharded_df.groupBy("shard").agg(*ranges).write.parquet(f"{path}/boxes")


def read_bounding_box(
    spark: SparkSession, path: str, box: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within the inclusive ranges of `box`, scanning only overlapping shards."""
    shard_filters, row_filters = [], []
    for name, (low, high) in box.items():
        shard_filters.append((col(name)["low"] <= high) & (col(name)["high"] >= low))
        row_filters.append(col(name).between(low, high))
    boxes_df = spark.read.parquet(f"{path}/boxes").filter(
        reduce(and_, shard_filters, lit(True))
    )
    partition_filter = col("shard").isin(
        [shard for (shard,) in boxes_df.select("shard").collect()]
    )
    schema = spark.read.parquet(f"{path}/schema").schema
    return (
        spark.read.schema(schema)
        .parquet(f"{path}/rows")
        .filter(reduce(and_, row_filters, partition_filter))
    )
