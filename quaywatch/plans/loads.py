"""Idempotent full refreshes of the shipments, status history and inventory tables."""

from pyspark.sql import DataFrame, SparkSession

from quaywatch.sources.extract import read_valid_extract
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse


def reload_shipments(warehouse: Warehouse) -> DataFrame:
    """Overwrite the shipments table from staging, preserving its existing schema."""
    return warehouse.shipments.load(warehouse.staged_shipments.read_as_stored())


def restore_shipments(warehouse: Warehouse) -> DataFrame:
    """Recreate the shipments table from staging, restoring both its data and its schema."""
    return warehouse.shipments.replace(warehouse.staged_shipments.read_as_stored())


def load_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the extract's valid rows and reload the shipments table, skipping the quality gate."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.staged_shipments.replace(read_valid_extract(spark, data_dir))
    return reload_shipments(warehouse)


def load_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all status events, parsing their timestamps."""
    events = read_input(spark, data_dir, "shipment_status_history")
    return Warehouse(spark, out_dir).status_history.load(events)


def load_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all inventory snapshots, parsing their dates."""
    snapshots = read_input(spark, data_dir, "inventory_snapshots")
    return Warehouse(spark, out_dir).inventory.load(snapshots)
