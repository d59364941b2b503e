"""Jobs on inventory levels and stock availability for orders."""

from pyspark.sql import DataFrame, SparkSession

from quaywatch import schemas
from quaywatch.operators import inventory
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "inventory_snapshots")


def latest_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory snapshot with stockouts flagged."""
    latest_snapshot = inventory.get_latest_snapshot(_read_inventory(spark, data_dir))
    return latest_snapshot.withColumn("is_stockout", inventory.is_stockout())


def inventory_daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units on hand, stock value and stockout rate per warehouse and day."""
    return inventory.compute_daily_position(_read_inventory(spark, data_dir))


def inventory_dense_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a dense daily inventory snapshot, forward-filling missing days."""
    table = Warehouse(spark, out_dir).table(
        "marts/inventory_daily", schemas.DENSE_INVENTORY
    )
    return table.replace(
        inventory.forward_fill_inventory(_read_inventory(spark, data_dir))
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period of consecutive stockout days and count the orders placed during it."""
    shipments = read_input(spark, data_dir, "shipments")
    return inventory.stockout_spells(_read_inventory(spark, data_dir), shipments)


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each part's days of cover and flag parts with less than a week of stock."""
    shipments = read_input(spark, data_dir, "shipments")
    return inventory.stockout_risk(_read_inventory(spark, data_dir), shipments)


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder point and shortfall per part and warehouse.

    The reorder point covers one week of demand at a 95% service level.
    """
    shipments = read_input(spark, data_dir, "shipments")
    return inventory.reorder_points(_read_inventory(spark, data_dir), shipments)


def stock_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stock as of each shipment's order date and flag whether it covers the order."""
    shipments = read_input(spark, data_dir, "shipments")
    orders = shipments.select(
        "shipment_id", "order_date", "quantity", *inventory.STOCK_KEYS
    )
    return inventory.stock_at_order(orders, _read_inventory(spark, data_dir)).drop(
        *inventory.STOCK_KEYS
    )
