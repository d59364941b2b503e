"""Jobs that build the star schema and run its data tests."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    lit,
)

from quaywatch.domain import SHIPMENT_STATUSES, STAGES
from quaywatch.operators import star
from quaywatch.operators.data_tests import ColumnTests, check_suite
from quaywatch.operators.relational import union_all
from quaywatch.session import run_concurrently
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SOURCES = ("shipments", "inventory_snapshots", "shipment_status_history")
KEY_COLUMNS = ("carrier_key", "warehouse_key", "part_key", "date_key", "shipment_id")

STAR_TESTS = (
    ColumnTests("stg_shipments", "shipment_id", not_null=True, unique=True),
    ColumnTests("stg_shipments", "status", accepted=SHIPMENT_STATUSES),
    ColumnTests("stg_shipments", "quantity", not_null=True),
    ColumnTests("stg_shipments", "cost", not_null=True),
    ColumnTests("stg_inventory_snapshots", "part_name", not_null=True),
    ColumnTests("stg_inventory_snapshots", "warehouse_id", not_null=True),
    ColumnTests("stg_inventory_snapshots", "warehouse_inventory", not_null=True),
    ColumnTests("stg_status_history", "shipment_id", not_null=True),
    ColumnTests("stg_status_history", "event_status", not_null=True, accepted=STAGES),
    ColumnTests("dim_carrier", "carrier_key", not_null=True, unique=True),
    ColumnTests("dim_warehouse", "warehouse_key", not_null=True, unique=True),
    ColumnTests("dim_part", "part_key", not_null=True, unique=True),
    ColumnTests("dim_date", "date_key", not_null=True, unique=True),
    ColumnTests("fact_shipments", "shipment_id", not_null=True, unique=True),
    ColumnTests("fact_shipments", "carrier_key", not_null=True, parent="dim_carrier"),
    ColumnTests(
        "fact_shipments", "warehouse_key", not_null=True, parent="dim_warehouse"
    ),
    ColumnTests("fact_shipments", "part_key", not_null=True, parent="dim_part"),
    ColumnTests(
        "fact_inventory_snapshot", "part_key", not_null=True, parent="dim_part"
    ),
    ColumnTests(
        "fact_inventory_snapshot",
        "warehouse_key",
        not_null=True,
        parent="dim_warehouse",
    ),
    ColumnTests("fact_inventory_snapshot", "warehouse_inventory", not_null=True),
    ColumnTests(
        "fact_shipment_status_history",
        "shipment_id",
        not_null=True,
        parent="fact_shipments",
    ),
    ColumnTests("fact_shipment_status_history", "event_status", not_null=True),
)


class BuildFailed(RuntimeError):
    """Raised when the star schema fails one or more data tests."""


def register_staging_views(
    shipments: DataFrame, inventory: DataFrame, status_events: DataFrame
) -> dict[str, DataFrame]:
    """Register the three staging models as temp views for use from SQL and return them by name."""
    views = {
        "stg_shipments": star.stg_shipments(shipments),
        "stg_inventory_snapshots": star.stg_inventory_snapshots(inventory),
        "stg_status_history": star.stg_status_history(status_events),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def register_warehouse_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register and return the staging views over the warehouse's loaded tables."""
    source_tables = (warehouse.shipments, warehouse.inventory, warehouse.status_history)
    return register_staging_views(*(table.read_as_stored() for table in source_tables))


def _replace_marts(warehouse: Warehouse, **marts: DataFrame) -> None:
    write_tasks = [
        partial(warehouse.marts[name].replace, df) for name, df in marts.items()
    ]
    run_concurrently(warehouse.spark, write_tasks)


def write_marts(warehouse: Warehouse, views: Mapping[str, DataFrame]) -> None:
    """Overwrite the four dimension tables, then the three fact tables."""
    shipments = views["stg_shipments"]
    inventory = views["stg_inventory_snapshots"]
    _replace_marts(
        warehouse,
        dim_carrier=star.dim_carrier(shipments),
        dim_warehouse=star.dim_warehouse(shipments),
        dim_part=star.dim_part(shipments, inventory),
        dim_date=star.dim_date(warehouse.spark),
    )
    warehouse_dim = warehouse.marts["dim_warehouse"].read()
    _replace_marts(
        warehouse,
        fact_shipments=star.fact_shipments(shipments),
        fact_inventory_snapshot=star.fact_inventory_snapshot(inventory, warehouse_dim),
        fact_shipment_status_history=views["stg_status_history"],
    )


def failed_test_names(results: DataFrame) -> list[str]:
    """Return failed test names, such as "not_null of dim_part.part_key", in deterministic order."""
    failed_tests = sorted(results.filter(~col("passed")).collect())
    return [
        f"{test.test_name} of {test.model}.{test.column_name}" for test in failed_tests
    ]


def run_star_tests(
    warehouse: Warehouse, views: Mapping[str, DataFrame], strict: bool
) -> DataFrame:
    """Run all data tests on the staging views and the stored marts, and record the results.

    If any test fails, log a warning, or raise `BuildFailed` when `strict` is set.
    """
    models = {**views, **{name: mart.read() for name, mart in warehouse.marts.items()}}
    results = warehouse.test_results.replace(check_suite(models, STAR_TESTS))
    failed_count = results.filter(~col("passed")).count()
    if failed_count:
        message = f"The build failed {failed_count} data test(s); see {warehouse.test_results.path}"
        if strict:
            raise BuildFailed(message)
        log.warning(message)
    return results


def _build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    views = register_staging_views(
        *(read_input(spark, data_dir, name) for name in SOURCES)
    )
    write_marts(warehouse, views)
    return views


def _compute_mart_stats(name: str, mart: DataFrame) -> DataFrame:
    null_key_flags = array(*(isnull(key) for key in KEY_COLUMNS if key in mart.columns))
    return mart.agg(
        lit(name).alias("model"),
        count("*").alias("row_count"),
        count_if(array_contains(null_key_flags, True)).alias("null_key_rows"),
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the staging views and write all seven marts. Returns row counts for each mart."""
    warehouse = Warehouse(spark, out_dir)
    _build(spark, data_dir, warehouse)
    return union_all(
        _compute_mart_stats(name, mart.read()) for name, mart in warehouse.marts.items()
    )


def star_test_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the star schema and run its 35 data tests. Returns one result row per test."""
    warehouse = Warehouse(spark, out_dir)
    return run_star_tests(warehouse, _build(spark, data_dir, warehouse), strict)


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the on-time flag and the lead time to the loaded shipments."""
    return star.stg_shipments(read_input(spark, data_dir, "shipments"))


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carrier dimension with surrogate keys."""
    return star.dim_carrier(read_input(spark, data_dir, "shipments"))


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse dimension from shipments, with surrogate keys."""
    return star.dim_warehouse(read_input(spark, data_dir, "shipments"))


def dim_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the part dimension from shipments and inventory snapshots, with surrogate keys."""
    inventory = read_input(spark, data_dir, "inventory_snapshots")
    return star.dim_part(read_input(spark, data_dir, "shipments"), inventory)


def dim_date_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the order count for each date."""
    return star.with_order_counts(
        star.dim_date(spark), read_input(spark, data_dir, "shipments")
    )


def fact_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the shipment fact table."""
    fact = star.fact_shipments(stg_shipments(spark, data_dir))
    return Warehouse(spark, out_dir).marts["fact_shipments"].replace(fact)


def fact_inventory_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the inventory fact table and the warehouse dimension it references."""
    marts = Warehouse(spark, out_dir).marts
    warehouse_dim = marts["dim_warehouse"].replace(dim_warehouse(spark, data_dir))
    staged_inventory = star.stg_inventory_snapshots(
        read_input(spark, data_dir, "inventory_snapshots")
    )
    fact = star.fact_inventory_snapshot(staged_inventory, warehouse_dim)
    return marts["fact_inventory_snapshot"].replace(fact)


def fact_shipment_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the status history fact table with all events and their parsed timestamps."""
    staged_events = star.stg_status_history(
        read_input(spark, data_dir, "shipment_status_history")
    )
    return (
        Warehouse(spark, out_dir)
        .marts["fact_shipment_status_history"]
        .replace(staged_events)
    )
