"""Window calculations that stay exact and parallel on skewed data.

A window sorts each group in a single task. `apply_per_group` uses standard windows for regular
groups. Hot groups are range-partitioned into slices instead, each processed by its own task, and
one summary row per slice passes boundary values and offsets between slices.

`order_by` is always a list of ascending sort columns. Rows that tie must be interchangeable.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from quaywatch.operators.relational import null_safe_join
from quaywatch.operators.skew import find_hot_keys, get_shuffle_partitions
from quaywatch.scratch import materialize

SortOrder = Sequence[Column | str]

# Approximate maximum number of rows per task for regular groups.
TASK_ROWS_SETTING = "spark.quaywatch.taskRows"
DEFAULT_TASK_ROWS = 500_000


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order by `columns` with nulls last."""
    return [expr for name in columns for expr in (isnull(name), col(name))]


@dataclass(frozen=True)
class Groups:
    """Window operations for groups that each fit in one task.

    `tasks` is the partition count; Spark chooses it if unset.
    """

    keys: Sequence[str]
    tasks: int | None = field(default=None, kw_only=True)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys where safe, so that all later steps share one shuffle."""
        partition_args = [self.tasks] if self.tasks else []
        return df.repartition(*partition_args, *self.keys)

    def with_next(
        self, df: DataFrame, order_by: SortOrder, output_col: str, value: Column
    ) -> DataFrame:
        """Add the next row's `value`, or null on a group's last row."""
        return self._with_neighbour(df, order_by, output_col, value, 1)

    def with_previous(
        self, df: DataFrame, order_by: SortOrder, output_col: str, value: Column
    ) -> DataFrame:
        """Add the previous row's `value`, or null on a group's first row."""
        return self._with_neighbour(df, order_by, output_col, value, -1)

    def with_position(
        self, df: DataFrame, order_by: SortOrder, output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        return df.withColumn(
            output_col, row_number().over(self._window(order_by)).cast("long")
        )

    def with_aggregate(
        self, df: DataFrame, output_col: str, agg_expr: Column
    ) -> DataFrame:
        """Add a group-level aggregate to each row."""
        return df.withColumn(output_col, agg_expr.over(Window.partitionBy(*self.keys)))

    def _with_neighbour(
        self,
        df: DataFrame,
        order_by: SortOrder,
        output_col: str,
        value: Column,
        offset: int,
    ) -> DataFrame:
        return df.withColumn(
            output_col, lead(value, offset).over(self._window(order_by))
        )

    def _window(self, order_by: SortOrder, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self.keys).orderBy(*order_by)


@dataclass(frozen=True)
class SlicedGroups(Groups):
    """Window operations for a bounded number of arbitrarily large groups.

    Broadcast tables have one row per group or slice, so they do not grow with the data. If `slices`
    is unset, Spark chooses the slice count from the data size.
    """

    slices: int | None = None

    def gather(self, df: DataFrame) -> DataFrame:
        return df

    def with_position(
        self, df: DataFrame, order_by: SortOrder, output_col: str
    ) -> DataFrame:
        sliced = self._slice(df, order_by)
        slice_sizes = sliced.groupBy("_slice", *self.keys).agg(
            count("*").alias("_size")
        )
        preceding_count = F.sum("_size").over(self._window(["_slice"])) - col("_size")
        offsets = slice_sizes.select(
            "_slice", *self.keys, preceding_count.alias("_carried")
        )
        windowed = self._within_slices(sliced, order_by, output_col, row_number())
        return self._stitch(
            windowed, offsets, output_col, col("_carried") + col(output_col)
        )

    def with_aggregate(
        self, df: DataFrame, output_col: str, agg_expr: Column
    ) -> DataFrame:
        aggregated = df.groupBy(*self.keys).agg(agg_expr.alias(output_col))
        return null_safe_join(df, broadcast(aggregated), self.keys, "left")

    def _with_neighbour(
        self,
        df: DataFrame,
        order_by: SortOrder,
        output_col: str,
        value: Column,
        offset: int,
    ) -> DataFrame:
        sliced = self._slice(df, order_by)
        # Wrap in a struct to distinguish a null value from having no adjacent row in this slice.
        wrapped = struct(value.alias("value"))
        boundary_value = (min_by if offset > 0 else max_by)(wrapped, struct(*order_by))
        boundaries = sliced.groupBy("_slice", *self.keys).agg(
            boundary_value.alias("_end")
        )
        adjacent_boundary = lead("_end", offset).over(self._window(["_slice"]))
        carryover = boundaries.select(
            "_slice", *self.keys, adjacent_boundary.alias("_carried")
        )
        windowed = self._within_slices(
            sliced, order_by, output_col, lead(wrapped, offset)
        )
        return self._stitch(
            windowed, carryover, output_col, coalesce(output_col, "_carried")["value"]
        )

    def _slice(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Add the range partition ID as `_slice`, materialized because the bounds are sampled."""
        partition_args = [self.slices] if self.slices else []
        # Exact duplicates can only be spread across slices by their source partition ID.
        with_source = df.withColumn("_source", spark_partition_id())
        partitioned = with_source.repartitionByRange(
            *partition_args, *self.keys, *order_by, "_source"
        ).drop("_source")
        return materialize(partitioned.withColumn("_slice", spark_partition_id()))

    def _within_slices(
        self,
        sliced: DataFrame,
        order_by: SortOrder,
        output_col: str,
        window_expr: Column,
    ) -> DataFrame:
        if self.slices:
            # Rows of one key compress so well that Spark's size-based coalescing would merge slices.
            sliced = sliced.repartitionById(self.slices, "_slice")
        return sliced.withColumn(
            output_col, window_expr.over(self._window(order_by, "_slice"))
        )

    def _stitch(
        self, windowed: DataFrame, carryover: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        joined = null_safe_join(
            windowed, broadcast(carryover), ["_slice", *self.keys], "left"
        )
        return joined.withColumn(output_col, value).drop("_slice", "_carried")


def _estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that keeps tasks small, or None if all rows fit in one task.

    Adaptive query execution never splits the partitions of a sort or an aggregate. It coalesces
    them by compressed size, which is a poor estimate of their memory use.
    """
    num_partitions = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(num_partitions, get_shuffle_partitions(spark))
        if num_partitions > 1
        else None
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply `transform` separately to regular and hot groups, each with its own window strategy.

    `transform` should call `gather` first, so that more data means more tasks, not larger ones.
    """
    hot_keys = find_hot_keys(df, keys)
    regular_groups = Groups(
        keys, tasks=_estimate_num_partitions(df.sparkSession, hot_keys.ordinary_rows)
    )
    if not hot_keys:
        return transform(df, regular_groups)
    regular_df, hot_df = hot_keys.split(df)
    hot_result = transform(hot_df, SlicedGroups(keys, hot_keys.total_pieces()))
    return transform(regular_df, regular_groups).unionByName(hot_result)


def with_global_position(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition."""
    return SlicedGroups(keys=()).with_position(df, order_by, output_col)


def with_median(df: DataFrame, key: str, value: str, output_col: str) -> DataFrame:
    """Add the exact median of `value` per key, without collecting a hot key in a single task."""

    def add_median(subset_df: DataFrame, groups: Groups) -> DataFrame:
        ranked = groups.with_position(groups.gather(subset_df), [value], "_position")
        with_size = groups.with_aggregate(ranked, "_size", count("*"))
        is_middle_row = F.abs(2 * col("_position") - col("_size") - 1) <= 1
        median = avg(when(is_middle_row, col(value)))
        return groups.with_aggregate(with_size, output_col, median).drop(
            "_position", "_size"
        )

    return apply_per_group(df, [key], add_median)
