"""Audits that report source data quality issues by row or by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaywatch.domain import SHIPMENT_STATUSES, STAGES
from quaywatch.operators import data_tests, inventory, lifecycle, sketches
from quaywatch.operators.relational import union_all
from quaywatch.sources.inputs import read_input, read_scans

# Each table's status column and its accepted values.
STATUS_COLUMNS = {
    "raw_shipments": ("status", SHIPMENT_STATUSES),
    "shipments": ("status", SHIPMENT_STATUSES),
    "shipment_status_history": ("event_status", STAGES),
}

# The columns used as shuffle keys in each raw source.
SHUFFLE_KEYS = {
    "raw_shipments": ("shipment_id", "part_name"),
    "shipment_status_history": ("shipment_id",),
    "inventory_snapshots": ("warehouse_id",),
}


def _union_with_table_name(findings: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in findings.items()
    )


def inventory_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inventory snapshots with a null part, warehouse or stock level, once per null value."""
    snapshots = read_input(spark, data_dir, "inventory_snapshots")
    return data_tests.check_not_null(
        snapshots, [*inventory.STOCK_KEYS, inventory.STOCK_COLUMN]
    )


def unaccepted_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per unknown status in the raw extract, shipments and status history."""
    findings = {
        name: data_tests.check_accepted_values(
            read_input(spark, data_dir, name), column, accepted
        ).withColumnRenamed(column, "status_value")
        for name, (column, accepted) in STATUS_COLUMNS.items()
    }
    return _union_with_table_name(findings)


def orphan_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw scan events that have no matching loaded shipment."""
    scans = read_input(spark, data_dir, "shipment_status_history")
    shipments = read_input(spark, data_dir, "shipments")
    return data_tests.check_relationships(scans, "shipment_id", shipments)


def part_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find part and warehouse pairs that appear in shipments or inventory, but not both."""
    snapshots = read_input(spark, data_dir, "inventory_snapshots")
    return inventory.find_coverage_gaps(
        read_input(spark, data_dir, "shipments"), snapshots
    )


def inventory_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find part and warehouse pairs with multiple inventory snapshots on the same date."""
    return inventory.find_grain_conflicts(
        read_input(spark, data_dir, "inventory_snapshots")
    )


def lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with missing, duplicate or out-of-order scans, or null scan timestamps."""
    return lifecycle.audit_scans(read_scans(spark, data_dir))


def status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose status is inconsistent with their highest-sequence scan."""
    shipments = read_input(spark, data_dir, "shipments")
    return lifecycle.reconcile_status(shipments, read_scans(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls and estimate distinct values for each column of the raw sources."""
    return _union_with_table_name(
        {
            name: sketches.profile_columns(read_input(spark, data_dir, name))
            for name in SHUFFLE_KEYS
        }
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the shipment IDs, parts and warehouses in the raw sources."""
    findings = {
        name: sketches.find_heavy_hitters(read_input(spark, data_dir, name), columns)
        for name, columns in SHUFFLE_KEYS.items()
    }
    return _union_with_table_name(findings)
