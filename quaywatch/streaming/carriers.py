"""Streaming job that incrementally maintains carrier KPIs from shipment updates.

KPIs are never recomputed from all shipments. Each micro-batch adds its new shipment versions to
the aggregates and retracts the versions they supersede. Versions are hash-bucketed by shipment ID,
so a micro-batch reads only the affected buckets.
"""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from quaywatch import schemas
from quaywatch.functions.numeric import is_finite
from quaywatch.operators.changes import get_latest_updates
from quaywatch.operators.metrics import delivery_flags, otif_pct
from quaywatch.operators.relational import null_safe_semi_join, union_all
from quaywatch.operators.star import with_delivery_measures
from quaywatch.schemas import DOUBLE, LONG, TEXT
from quaywatch.scratch import materialize
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.runner import Pace, run_stream, read_input_stream

_CARRIER = schemas.build_schema(carrier_name=TEXT)
_COUNTS = schemas.build_schema(
    shipment_count=LONG, delivered_count=LONG, on_time_count=LONG, delayed_count=LONG
)
CARRIER_AGGREGATES = schemas.build_schema(
    _CARRIER, _COUNTS, cost_band=DOUBLE, total_cost=DOUBLE
)
CARRIER_KPIS = schemas.build_schema(_CARRIER, _COUNTS, avg_cost=DOUBLE, otif_pct=DOUBLE)
BUCKETED_VERSIONS = schemas.build_schema(schemas.VERSIONED_SHIPMENTS, bucket=LONG)

ROWS_PER_BUCKET = 100_000


def _compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Compute each version's contribution to its carrier's aggregates. A `sign` of -1 retracts it.

    NaN, infinite or very large costs cannot be retracted from a floating-point sum. Costs are
    therefore summed in bands by magnitude, and a band is dropped once it has no shipments.
    """
    cost = col("cost")
    magnitude = floor(log(1000.0, greatest(cost, lit(1.0))))
    count_flags = {"shipment_count": lit(True), **delivery_flags()}
    return with_delivery_measures(versions_df.filter(isnotnull("carrier_name"))).select(
        "carrier_name",
        *(
            when(flag, sign).otherwise(0).alias(name)
            for name, flag in count_flags.items()
        ),
        when(is_finite(cost), magnitude).otherwise(cost).alias("cost_band"),
        (cost * sign).alias("total_cost"),
    )


def _merge_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in (*_COUNTS.names, "total_cost"))
    merged_df = (
        union_all(aggregate_dfs).groupBy("carrier_name", "cost_band").agg(*sum_exprs)
    )
    return merged_df.filter(col("shipment_count") > 0)


def _compute_kpis(aggregates_df: DataFrame) -> DataFrame:
    cost_band = col("cost_band")
    cost = when(is_finite(cost_band), col("total_cost")).otherwise(cost_band)
    carriers_df = aggregates_df.groupBy("carrier_name").agg(
        *(F.sum(name).alias(name) for name in _COUNTS.names),
        (F.sum(cost) / F.sum("shipment_count")).alias("avg_cost"),
    )
    return carriers_df.select("*", otif_pct())


def _with_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    return df.withColumn("bucket", pmod(xxhash64("shipment_id"), lit(num_buckets)))


class CarrierKpiStore:
    """Stores carrier KPIs, their underlying aggregates and the current version of each shipment."""

    def __init__(self, warehouse: Warehouse):
        versions = warehouse.upsert_table(
            "streams/shipments", BUCKETED_VERSIONS, "bucket", "shipment_id"
        )
        self.versions = replace(versions, partition_by="bucket")
        self.tallies = warehouse.upsert_table(
            "streams/carrier_tallies", CARRIER_AGGREGATES, "carrier_name", "cost_band"
        )
        self.figures = warehouse.upsert_table(
            "streams/carrier_figures", CARRIER_KPIS, "carrier_name"
        )

    def open(self, shipments_df: DataFrame, bucket_rows: int = ROWS_PER_BUCKET) -> None:
        """Initialize the store from the loaded shipments, unless it is already initialized."""
        if not self.figures.exists():
            num_buckets = max(1, ceil(shipments_df.count() / bucket_rows))
            self.versions.replace(
                _with_bucket(shipments_df, num_buckets), buckets=num_buckets
            )
            self.tallies.replace(
                _merge_aggregates(_compute_deltas(self.versions.read(), 1))
            )
            self.figures.replace(_compute_kpis(self.tallies.read()))

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch with exactly-once semantics.

        Versions are written last, so a replay after a partial failure selects the same updates. The
        batch ID is committed with the aggregates, which prevents double counting.
        """
        num_buckets = self.versions.notes()["buckets"]
        affected_buckets = (
            _with_bucket(updates_df, num_buckets).select("bucket").distinct().collect()
        )
        current_df = self.versions.read(
            col("bucket").isin([bucket for (bucket,) in affected_buckets])
        )
        latest_df = materialize(get_latest_updates(updates_df, current_df))
        if self.tallies.notes().get("batch_id") != batch_id:
            superseded_df = null_safe_semi_join(current_df, latest_df, ["shipment_id"])
            deltas = (_compute_deltas(latest_df, 1), _compute_deltas(superseded_df, -1))
            self.tallies.replace(
                _merge_aggregates(self.tallies.read(), *deltas), batch_id=batch_id
            )
        self.figures.replace(_compute_kpis(self.tallies.read()))
        self.versions.upsert(_with_bucket(latest_df, num_buckets), buckets=num_buckets)


def stream_carrier_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each carrier's shipment counts, average cost and on-time rate as updates arrive."""
    warehouse = Warehouse(spark, out_dir)
    kpi_store = CarrierKpiStore(warehouse)
    kpi_store.open(read_input(spark, data_dir, "shipments"))
    updates_df = read_input_stream(spark, data_dir, "shipment_updates", pace)
    run_stream(warehouse, "carrier_kpis", updates_df, kpi_store.apply, pace)
    return kpi_store.figures.read()
