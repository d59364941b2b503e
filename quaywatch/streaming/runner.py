"""Helpers for reading inputs as streams and writing streams to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quaywatch.session import defaults
from quaywatch.sources import files
from quaywatch.sources.inputs import INPUT_SCHEMAS, get_input_path
from quaywatch.sources.warehouse import Warehouse

# Applied unless already set on the session.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Writes one micro-batch. Must be idempotent: a restart may replay a batch with the same ID.
BatchSink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and optional trigger interval.

    Without `every`, a job stops after processing all available input. With an interval such as
    "5 minutes", it runs until it is stopped.
    """

    max_files: int = 1_000
    every: str | None = None


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, pace: Pace
) -> DataFrame:
    """Read an input table as a Parquet file stream with its declared schema."""
    if not files.exists(spark, get_input_path(data_dir, name)):
        raise FileNotFoundError(
            f"There is no {get_input_path(data_dir, name)} to follow"
        )
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The braces make the path a glob, which unlike a plain path can also match a single file.
    path_glob = get_input_path(data_dir, f"{{{name}}}")
    return reader.option("maxFilesPerTrigger", pace.max_files).parquet(path_glob)


def run_stream(
    warehouse: Warehouse, name: str, stream_df: DataFrame, sink: BatchSink, pace: Pace
) -> None:
    """Write each micro-batch's new or updated rows to `sink`, checkpointing under `name`."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"streams/checkpoints/{name}"))
        .trigger(**trigger)
        .foreachBatch(sink)
    )
    with defaults(warehouse.spark, STATE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregate(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    key_cols: list[str],
    pace: Pace,
) -> DataFrame:
    """Upsert a streaming aggregate into a warehouse table and return the table's contents.

    Each micro-batch writes only the keys it updated. The values are totals rather than
    increments, so the write is idempotent.
    """
    table = warehouse.upsert_table(f"streams/{name}", aggregate_df.schema, *key_cols)
    run_stream(
        warehouse, name, aggregate_df, lambda batch_df, _: table.upsert(batch_df), pace
    )
    return table.read()
