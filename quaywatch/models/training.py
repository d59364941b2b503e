"""Prepare training data for iterative model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaywatch.scratch import materialize

_TASKS_FOR_SMALL_SETS = 8
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 500_000


class NoTrainingRows(ValueError):
    """Raised when there are no rows to train on."""


def checkpoint_training_data(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Checkpoint training data with balanced partitions and a deterministic row order.

    Fitting launches a job per pass, so small datasets use few partitions to limit task overhead.
    Spark samples split thresholds per partition, so the partition count depends only on the row
    count. This keeps the model independent of the cluster and of the input file layout.
    """
    min_partitions = min(_TASKS_FOR_SMALL_SETS, row_count // _MIN_ROWS_PER_TASK)
    partition_count = max(1, min_partitions, row_count // _MAX_ROWS_PER_TASK)
    return materialize(
        df.repartition(partition_count, *keys).sortWithinPartitions(*keys)
    )
