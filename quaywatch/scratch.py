"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quaywatch.session import defaults

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Let AQE size cached partitions by bytes, which also sizes the files written from them.
_CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Clean up shuffle files, which are no longer needed once the table is written.
_WRITE_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Rows may contain long strings or blocks of vectors. Small row groups limit per-task memory use.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "1000",
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, falls back to a temporary directory in local mode and raises otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quaywatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/quaywatch-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that all downstream actions see the same result."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but backed by Parquet to allow column pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    with defaults(spark, _WRITE_DEFAULTS):
        rows.write.options(**_WIDE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lost partitions are recomputed from lineage."""
    with defaults(rows.sparkSession, _CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
