"""Readers for input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from quaywatch import schemas
from quaywatch.sources import files
from quaywatch.sources.tables import empty

INPUT_SCHEMAS = {
    "raw_shipments": schemas.RAW_SHIPMENTS,
    "shipments": schemas.SHIPMENTS,
    "shipment_status_history": schemas.RAW_STATUS_HISTORY,
    "inventory_snapshots": schemas.RAW_INVENTORY,
    "shipment_feed": schemas.FEED,
    "shipment_updates": schemas.SHIPMENT_UPDATES,
    "past_forecasts": schemas.PAST_FORECASTS,
    "quality_history": schemas.QUALITY_HISTORY,
    "run_reports": schemas.RUN_REPORTS,
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_input_as_stored(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for schema drift detection."""
    return spark.read.parquet(get_input_path(data_dir, table_name))


def read_history(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a history table from previous runs, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, get_input_path(data_dir, table_name)):
        return read_input(spark, data_dir, table_name)
    return empty(spark, INPUT_SCHEMAS[table_name])


def read_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipment status history and parse its timestamps."""
    raw_df = read_input(spark, data_dir, "shipment_status_history")
    return schemas.conform_to_schema(raw_df, schemas.STATUS_HISTORY)
