"""Seeded synthetic inputs of any size, for trying out or load-testing a deployment.

Values are derived from a hash of the row key, so generation runs in parallel and is deterministic
on any cluster.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    element_at,
    explode,
    floor,
    lit,
    md5,
    sequence,
    struct,
    when,
)

from quaywatch import schemas
from quaywatch.domain import DELIVERED, SEED, SHIPMENT_STATUSES
from quaywatch.functions.hashing import uniform_fraction, uniform_integer
from quaywatch.sources.inputs import get_input_path

# Inclusive bounds for each uniformly sampled field. Costs are in cents and durations are in days.
RANGES = {
    "quantity": (1, 500),
    "cost": (10_000, 5_000_000),
    "order_age": (1, 45),
    "promised_lead": (2, 14),
    "delivery_slip": (-2, 5),
    "stock": (1, 5_000),
    "unit_cost": (500, 50_000),
}
STOCKOUT_SHARE = 0.05
SNAPSHOT_DAYS = 730


@dataclass(frozen=True)
class Catalog:
    """The number of distinct parts, warehouses and carriers in the synthetic data."""

    parts: int = 500
    warehouses: int = 5
    carriers: int = 5

    def shelves(self, spark: SparkSession) -> DataFrame:
        """Return every (part, warehouse) combination."""
        row_id = col("id")
        return spark.range(self.parts * self.warehouses).select(
            _name("Part", row_id % self.parts + 1).alias("part_name"),
            _name("WH", floor(row_id / self.parts) + 1).alias("warehouse_id"),
        )


def _name(prefix: str, number: Column) -> Column:
    return concat_ws("-", lit(prefix), number)


def _draw_in_range(seed: int, range_name: str, key: Column) -> Column:
    return uniform_integer(seed, range_name, key, *RANGES[range_name]).cast("int")


def generate_shipments(
    spark: SparkSession,
    count: int,
    as_of: date,
    catalog: Catalog = Catalog(),
    seed: int = SEED,
) -> DataFrame:
    """Generate a raw extract of `count` valid shipments with order dates in the weeks before `as_of`."""
    row_id = col("id")

    def draw_index(salt: str, num_choices: Column | int) -> Column:
        return uniform_integer(seed, salt, row_id, 1, num_choices).cast("int")

    order_date = date_sub(lit(as_of), _draw_in_range(seed, "order_age", row_id))
    lead_days = _draw_in_range(seed, "promised_lead", row_id)
    status = element_at(
        lit(list(SHIPMENT_STATUSES)), draw_index("status", len(SHIPMENT_STATUSES))
    )
    delivery_date = (
        order_date + lead_days + _draw_in_range(seed, "delivery_slip", row_id)
    )
    columns = {
        "shipment_id": md5(concat_ws(":", lit(seed), lit(as_of), row_id)),
        "part_name": _name("Part", draw_index("part", catalog.parts)),
        "carrier_name": _name("Carrier", draw_index("carrier", catalog.carriers)),
        "warehouse_id": _name("WH", draw_index("warehouse", catalog.warehouses)),
        "quantity": _draw_in_range(seed, "quantity", row_id),
        "cost": _draw_in_range(seed, "cost", row_id) / 100,
        "status": status,
        "order_date": order_date,
        "shipment_date": order_date + draw_index("dispatch", lead_days + 1) - 1,
        "promised_delivery_date": order_date + lead_days,
        "actual_delivery_date": when(status == DELIVERED, delivery_date),
    }
    return schemas.conform_to_schema(
        spark.range(count).withColumns(columns), schemas.RAW_SHIPMENTS
    )


def generate_inventory_snapshots(
    part_warehouse_df: DataFrame,
    end_date: date,
    days: int = SNAPSHOT_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Generate `days` raw daily inventory snapshots per (part, warehouse) pair, ending on `end_date`."""
    snapshot_dates = sequence(date_sub(lit(end_date), days - 1), lit(end_date))
    grid_df = part_warehouse_df.withColumn("snapshot_date", explode(snapshot_dates))
    row_key = struct("snapshot_date", "part_name", "warehouse_id")
    is_stockout = uniform_fraction(seed, "stockout", row_key) < STOCKOUT_SHARE
    measures = {
        "warehouse_inventory": when(is_stockout, 0).otherwise(
            _draw_in_range(seed, "stock", row_key)
        ),
        "inventory_cost_per_unit": _draw_in_range(seed, "unit_cost", col("part_name"))
        / 100,
    }
    return schemas.conform_to_schema(
        grid_df.withColumns(measures), schemas.RAW_INVENTORY
    )


def write_sample_inputs(
    spark: SparkSession,
    data_dir: str,
    num_shipments: int,
    as_of: date,
    catalog: Catalog = Catalog(),
    days: int = SNAPSHOT_DAYS,
) -> None:
    """Write the inputs required for a first daily batch. Existing inputs are never overwritten."""
    shipments_df = generate_shipments(spark, num_shipments, as_of, catalog)
    shipments_df.write.parquet(get_input_path(data_dir, "raw_shipments"))
    inventory_df = generate_inventory_snapshots(catalog.shelves(spark), as_of, days)
    inventory_df.write.parquet(get_input_path(data_dir, "inventory_snapshots"))
