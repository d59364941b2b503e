"""The star schema: three staging views, four dimensions and three facts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayname,
    dayofmonth,
    lit,
    month,
    quarter,
    when,
    year,
)

from quaywatch import schemas
from quaywatch.domain import DELIVERED
from quaywatch.functions.hashing import surrogate_key
from quaywatch.operators.relational import union_all
from quaywatch.operators.skew import dimension_join

CALENDAR_START = date(2023, 1, 1)
CALENDAR_DAYS = 1826

# Maps each dimension's natural key to the surrogate key used in the fact tables.
SURROGATE_KEY_COLUMNS = {
    "carrier_name": "carrier_key",
    "warehouse_id": "warehouse_key",
    "part_name": "part_key",
}
DATE_COLUMNS = (
    "order_date",
    "shipment_date",
    "promised_delivery_date",
    "actual_delivery_date",
)


def is_delivered() -> Column:
    """Return whether a shipment's status equals `DELIVERED`, or null if the status is null."""
    return col("status") == DELIVERED


def delivery_day() -> Column:
    """Return a delivered shipment's actual delivery date, falling back to the promised date."""
    return when(
        is_delivered(), coalesce("actual_delivery_date", "promised_delivery_date")
    )


def with_delivery_measures(shipments: DataFrame) -> DataFrame:
    """Add `is_on_time` (null unless the shipment is delivered) and `lead_time_days`."""
    is_on_time = col("actual_delivery_date") <= col("promised_delivery_date")
    return shipments.select(
        "*",
        when(is_delivered(), is_on_time).alias("is_on_time"),
        datediff("actual_delivery_date", "order_date").alias("lead_time_days"),
    )


def stg_shipments(shipments: DataFrame) -> DataFrame:
    """Select the shipment schema's columns and add the delivery measures.

    Extra columns are dropped. A missing column raises an error rather than propagating nulls to
    every mart.
    """
    return with_delivery_measures(shipments.select(*schemas.SHIPMENTS.names))


def stg_inventory_snapshots(inventory: DataFrame) -> DataFrame:
    """Select and cast the columns of the inventory schema."""
    return schemas.conform_to_schema(
        inventory.select(*schemas.INVENTORY.names), schemas.INVENTORY
    )


def stg_status_history(scans: DataFrame) -> DataFrame:
    """Select and cast the status history columns. The fact table stores these rows unchanged."""
    return schemas.conform_to_schema(
        scans.select(*schemas.STATUS_HISTORY.names), schemas.STATUS_HISTORY
    )


def build_dimension(key_col: str, *sources: DataFrame) -> DataFrame:
    """Return the distinct `key_col` values in `sources`, including null, with surrogate keys."""
    keys = union_all(source.select(key_col) for source in sources).distinct()
    return keys.select(
        surrogate_key(key_col).alias(SURROGATE_KEY_COLUMNS[key_col]), key_col
    )


def dim_carrier(shipments: DataFrame) -> DataFrame:
    """Build the carrier dimension from shipments."""
    return build_dimension("carrier_name", shipments)


def dim_warehouse(shipments: DataFrame) -> DataFrame:
    """Build the warehouse dimension from shipments. Inventory-only warehouses are excluded."""
    return build_dimension("warehouse_id", shipments)


def dim_part(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build the part dimension from shipments and inventory so both facts can reference it."""
    return build_dimension("part_name", shipments, inventory)


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension with one row per calendar day."""
    day = date_add(lit(start), col("id").cast("int"))
    return spark.range(days, numPartitions=1).select(
        day.alias("date_key"),
        day.alias("date_day"),
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        dayname(day).alias("day_of_week"),
        quarter(day).alias("quarter"),
    )


def fact_shipments(staged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the shipment fact table, replacing natural keys with surrogate keys.

    All three dimensions are populated from shipments, so every natural key has a dimension row.
    Hashing it yields the same surrogate key as a join would, without a shuffle.
    """
    keyed_df = staged_df.withColumns(
        {key: surrogate_key(name) for name, key in SURROGATE_KEY_COLUMNS.items()}
    )
    fact_df = keyed_df.withColumnsRenamed(
        {name: f"{name}_key" for name in DATE_COLUMNS}
    )
    return fact_df.select(*schemas.FACT_SHIPMENTS.names, *extra_columns)


def fact_inventory_snapshot(staged_df: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build the inventory snapshot fact table, replacing natural keys with surrogate keys.

    Every inventory part has a dimension row. Warehouses with no shipments do not, so their key
    is null.
    """
    keyed_df = dimension_join(staged_df, warehouses, "warehouse_id", "left")
    keyed_df = keyed_df.withColumn("part_key", surrogate_key("part_name"))
    return keyed_df.select(*schemas.FACT_INVENTORY.names)


def attach_dimension(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension to a fact table. Rows with null keys are dropped unless `how` is left."""
    return dimension_join(fact_df, dim_df, key, how)


def with_order_counts(calendar: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add the number of shipments ordered each day to the date dimension."""
    order_counts = shipments.groupBy(col("order_date").alias("date_key")).agg(
        count("*").alias("order_count")
    )
    return calendar.join(order_counts, "date_key", "left").fillna({"order_count": 0})
