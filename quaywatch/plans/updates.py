"""Incremental loads that apply daily changes to stored tables without a full rebuild."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quaywatch import schemas
from quaywatch.operators import changes, star
from quaywatch.operators.relational import null_safe_anti_join
from quaywatch.scratch import materialize
from quaywatch.session import run_concurrently
from quaywatch.sources.inputs import read_input
from quaywatch.sources.upsert_table import UpsertTable
from quaywatch.sources.warehouse import MART_SCHEMAS, Warehouse


@dataclass(frozen=True)
class LoadWindow:
    """A load date range from `after` (exclusive) to `until` (inclusive). None means unbounded."""

    after: date | None = None
    until: date | None = None

    def of(self, updates: DataFrame) -> DataFrame:
        """Filter `updates` to the rows whose `load_date` falls within this window."""
        if self.after:
            updates = updates.filter(col("load_date") > self.after)
        if self.until:
            updates = updates.filter(col("load_date") <= self.until)
        return updates


DIMENSION_NAMES = {
    "dim_carrier": "carrier_name",
    "dim_warehouse": "warehouse_id",
    "dim_part": "part_name",
}


def merge_updates(table: UpsertTable, updates: DataFrame) -> None:
    """Upsert the updates that are newer than the stored rows, in a single commit."""
    table.upsert(changes.get_latest_updates(updates, table.read()))


def merge_shipment_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_windows: Sequence[LoadWindow] = (LoadWindow(),),
) -> DataFrame:
    """Upsert new and changed shipments into a stored copy of the input, one load window at a time.

    By default one window covers all changes. Windows may overlap, repeat and come in any order.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.upsert_table(
        "current/shipments", schemas.VERSIONED_SHIPMENTS, "shipment_id"
    )
    if not table.exists():
        table.replace(read_input(spark, data_dir, "shipments"))
    updates = read_input(spark, data_dir, "shipment_updates")
    for load_window in load_windows:
        merge_updates(table, load_window.of(updates))
    return table.read()


class IncrementalStar:
    """Incrementally maintains the shipment fact table and its three dimensions.

    The watermark (last load date) is committed atomically with the fact table, after the
    dimensions. An interrupted refresh therefore leaves no orphaned keys and is safe to retry.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        versioned_fact_schema = schemas.build_schema(
            schemas.FACT_SHIPMENTS, schemas.VERSION
        )
        self.fact = warehouse.upsert_table(
            "current/fact_shipments", versioned_fact_schema, "shipment_id"
        )
        self.dimensions = {
            mart: warehouse.upsert_table(
                f"current/{mart}", MART_SCHEMAS[mart], natural_key
            )
            for mart, natural_key in DIMENSION_NAMES.items()
        }

    def create(self, shipments: DataFrame) -> None:
        """Run the initial load from `shipments`, unless the fact table already exists."""
        if not self.fact.exists():
            self._add_names(shipments)
            self.fact.replace(star.fact_shipments(star.stg_shipments(shipments)))

    def last_load_date(self) -> date | None:
        """Return the latest load date applied to the fact table, or None if there is none."""
        watermark = self.fact.notes().get("last_load_date")
        return date.fromisoformat(watermark) if watermark else None

    def refresh(self, updates: DataFrame) -> None:
        """Apply the updates that arrived after the last load date. No-op if there are none."""
        pending_updates = LoadWindow(after=self.last_load_date()).of(updates)
        (max_load_date,) = pending_updates.agg(F.max("load_date")).first()
        if max_load_date is None:
            return
        latest_updates = materialize(
            changes.get_latest_updates(pending_updates, self.fact.read())
        )
        self._add_names(latest_updates)
        fact_updates = star.fact_shipments(
            star.with_delivery_measures(latest_updates), *schemas.VERSION.names
        )
        self.fact.upsert(fact_updates, last_load_date=max_load_date.isoformat())

    def _add_names(self, shipments: DataFrame) -> None:
        def insert_new_members(table: UpsertTable) -> None:
            incoming_members = star.build_dimension(*table.key, shipments)
            table.upsert(null_safe_anti_join(incoming_members, table.read(), table.key))

        run_concurrently(
            self.spark,
            [partial(insert_new_members, table) for table in self.dimensions.values()],
        )


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_dates: Sequence[date | None] = (None,),
) -> DataFrame:
    """Incrementally refresh the shipment fact table, with the same result as a full rebuild.

    Runs one refresh per entry in `cutoff_dates`, applying the changes that arrived on or before
    that date. By default a single refresh applies all changes.
    """
    incremental_star = IncrementalStar(Warehouse(spark, out_dir))
    incremental_star.create(read_input(spark, data_dir, "shipments"))
    updates = read_input(spark, data_dir, "shipment_updates")
    for cutoff_date in cutoff_dates:
        incremental_star.refresh(LoadWindow(until=cutoff_date).of(updates))
    return incremental_star.fact.read().select(*schemas.FACT_SHIPMENTS.names)


def shipment_status_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each shipment's status history with validity periods (SCD Type 2)."""
    updates = read_input(spark, data_dir, "shipment_updates")
    periods = changes.status_periods(read_input(spark, data_dir, "shipments"), updates)
    table = Warehouse(spark, out_dir).table(
        "marts/status_periods", schemas.STATUS_PERIODS
    )
    return table.replace(periods)
