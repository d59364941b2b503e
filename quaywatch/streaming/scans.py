"""Streaming jobs over shipment scan events.

All three jobs use aggregations, so each task pre-aggregates its rows before the shuffle. A hot key,
such as a reused label or a heavily duplicated scan, reaches the state store as one row per task.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct, when

from quaywatch import schemas
from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.functions import clock
from quaywatch.operators.lifecycle import EVENT_ORDER
from quaywatch.operators.relational import null_safe_semi_join
from quaywatch.scratch import materialize
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.runner import (
    Pace,
    upsert_stream_aggregate,
    run_stream,
    read_input_stream,
)

HOURLY_COUNTS = schemas.build_schema(
    hour_start=schemas.TIMESTAMP, event_status=schemas.TEXT, scan_count=schemas.LONG
)
STALLED_AFTER = timedelta(days=14)


def _read_scan_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    raw_scans = read_input_stream(spark, data_dir, "shipment_status_history", pace)
    return schemas.conform_to_schema(raw_scans, schemas.STATUS_HISTORY)


def stream_current_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest scan (by event sequence) and the scan count for each shipment."""
    scans = _read_scan_stream(spark, data_dir, pace).dropna(
        subset=["shipment_id", "event_sequence"]
    )
    latest_scans = scans.groupBy("shipment_id").agg(
        F.max(struct(*EVENT_ORDER)).alias("scan"), count("*").alias("scans_seen")
    )
    current_status = latest_scans.select("shipment_id", "scan.*", "scans_seen")
    return upsert_stream_aggregate(
        Warehouse(spark, out_dir),
        "current_status",
        current_status,
        ["shipment_id"],
        pace,
    )


def stream_hourly_event_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain scan counts per hour and status, deduplicating scans however late they arrive."""
    warehouse = Warehouse(spark, out_dir)
    key_cols = ["hour_start", "event_status"]
    table = warehouse.upsert_table("streams/hourly_counts", HOURLY_COUNTS, *key_cols)

    # In a stream, `current_timestamp` is the micro-batch timestamp and is stable across replays.
    # A scan is new if all its occurrences share that timestamp. Unlike `dropDuplicates`, this
    # pre-aggregates duplicates within each task.
    dedup_cols = ["shipment_id", "event_status", "event_ts"]
    deduplicated_scans = (
        _read_scan_stream(spark, data_dir, pace)
        .dropna(subset=dedup_cols)
        .withColumn("seen_at", current_timestamp())
        .groupBy(*dedup_cols)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_scans = batch_df.filter("is_new").withColumn(
            "hour_start", clock.hour_start(col("event_ts"))
        )
        # Materialize even a replayed batch, because evaluating it commits the streaming state.
        increments = materialize(
            new_scans.groupBy(*key_cols).agg(count("*").alias("scan_count"))
        )
        if table.notes().get("batch_id") != batch_id:
            combined_counts = null_safe_semi_join(
                table.read(), increments, key_cols
            ).unionByName(increments)
            totals = combined_counts.groupBy(*key_cols).agg(
                F.sum("scan_count").alias("scan_count")
            )
            table.upsert(totals, batch_id=batch_id)

    run_stream(warehouse, "hourly_counts", deduplicated_scans, upsert_counts, pace)
    return table.read()


def stream_ship_to_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match each shipment's shipped and delivered scans, and flag stalled shipments.

    The scans can arrive in either order, as the first is persisted in the table. The carrier and
    stalled flag are added at read time, so micro-batches never read the shipments table and the
    flag is never stale.
    """
    stages = ("shipped", "delivered")
    status = col("event_status")
    scans = _read_scan_stream(spark, data_dir, pace).filter(status.isin(*stages))
    min_ts_exprs = (
        F.min(when(status == s, col("event_ts"))).alias(f"{s}_ts") for s in stages
    )
    trips = (
        scans.dropna(subset=["shipment_id", "event_ts"])
        .groupBy("shipment_id")
        .agg(*min_ts_exprs)
    )
    stored_trips = upsert_stream_aggregate(
        Warehouse(spark, out_dir), "trips", trips, ["shipment_id"], pace
    )

    shipped_ts = col("shipped_ts")
    delivered_ts = col("delivered_ts")
    is_stalled = delivered_ts.isNull() & (
        shipped_ts < clock.timestamp_ntz_literal(run_ts - STALLED_AFTER)
    )
    carriers = read_input(spark, data_dir, "shipments").select(
        "shipment_id", "carrier_name"
    )
    shipped_trips = stored_trips.filter(shipped_ts.isNotNull()).join(
        carriers, "shipment_id", "left"
    )
    return shipped_trips.select(
        "shipment_id",
        "carrier_name",
        shipped_ts,
        delivered_ts,
        clock.hours_elapsed(shipped_ts, delivered_ts).alias("transit_hours"),
        is_stalled.alias("stalled"),
    )
