"""Streaming job over inventory snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, shiftleft, unix_date

from quaywatch.operators.inventory import (
    STOCK_KEYS,
    STOCK_COLUMN,
    is_stockout,
    filter_valid_snapshots,
)
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.runner import Pace, upsert_stream_aggregate, read_input_stream


def stream_stock_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest stock level for each part and warehouse, and flag stockouts.

    Late-arriving snapshots for earlier dates are ignored. Ties on date resolve to the lowest count.
    """
    snapshots = filter_valid_snapshots(
        read_input_stream(spark, data_dir, "inventory_snapshots", pace)
    )
    # Pack the ordering (latest date, then lowest count) into a long rather than a struct, so that
    # Spark uses hash aggregation instead of sort aggregation.
    ordering_key = shiftleft(unix_date("snapshot_date").cast("long"), 32) - col(
        STOCK_COLUMN
    )
    latest_snapshots = snapshots.groupBy(*STOCK_KEYS).agg(
        F.max("snapshot_date").alias("snapshot_date"),
        max_by(STOCK_COLUMN, ordering_key).alias(STOCK_COLUMN),
    )
    stock_levels = latest_snapshots.withColumn("out_of_stock", is_stockout())
    return upsert_stream_aggregate(
        Warehouse(spark, out_dir), "stock_levels", stock_levels, list(STOCK_KEYS), pace
    )
