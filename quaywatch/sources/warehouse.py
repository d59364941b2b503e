"""The output warehouse's directory layout and table definitions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaywatch import schemas
from quaywatch.scratch import new_scratch_path
from quaywatch.sources.tables import AppendTable, DatePartitionedTable, Table
from quaywatch.sources.upsert_table import UpsertTable

MART_SCHEMAS = {
    "dim_carrier": schemas.DIM_CARRIER,
    "dim_warehouse": schemas.DIM_WAREHOUSE,
    "dim_part": schemas.DIM_PART,
    "dim_date": schemas.DIM_DATE,
    "fact_shipments": schemas.FACT_SHIPMENTS,
    "fact_inventory_snapshot": schemas.FACT_INVENTORY,
    "fact_shipment_status_history": schemas.STATUS_HISTORY,
}

# Set to "true" to partition the shipment fact by date, once daily volume is enough to avoid small files.
# The inventory fact is always partitioned, since the stockout rate reads only the latest snapshot date.
PARTITION_FACTS_SETTING = "spark.quaywatch.partitionFacts"


def format_run_name(run_ts: datetime) -> str:
    """Format a run timestamp as a directory name that sorts chronologically."""
    return run_ts.isoformat().replace(":", "")


def import_history(table: AppendTable, history_df: DataFrame) -> None:
    """Seed `table` with history that predates this warehouse, unless it was already imported."""
    imported_partition = table.entry("imported")
    if not imported_partition.exists():
        imported_partition.replace(history_df)


class Warehouse:
    """All job outputs, stored at fixed paths under one root directory.

    If no root is given, a new directory under the session's scratch directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark)

        self.quarantine = self.append_table(
            "quarantine/shipments", schemas.QUARANTINE, "run_date"
        )
        self.staged_shipments = self.table("staged/shipments", schemas.SHIPMENTS)
        self.staged_status_history = self.table(
            "staged/status_history", schemas.MILESTONES
        )

        self.shipments = self.table("loaded/shipments", schemas.SHIPMENTS)
        self.status_history = self.table(
            "loaded/shipment_status_history", schemas.STATUS_HISTORY
        )
        self.inventory = self.table("loaded/inventory_snapshots", schemas.INVENTORY)

        partition_columns = {"fact_inventory_snapshot": "snapshot_date"}
        if spark.conf.get(PARTITION_FACTS_SETTING, "false") == "true":
            partition_columns["fact_shipments"] = "order_date_key"
        self.marts = {
            name: Table(
                spark, self.path(f"marts/{name}"), schema, partition_columns.get(name)
            )
            for name, schema in MART_SCHEMAS.items()
        }
        self.test_results = self.table("marts/test_results", schemas.TEST_RESULTS)

        self.demand_model_path = self.path("forecast/demand_model")
        self.forecast = self.table("forecast/demand_forecast", schemas.FORECAST)
        self.forecast_errors = self.table(
            "forecast/holdout_errors", schemas.FORECAST_ERRORS
        )

        self.quality_history = self.append_table(
            "runs/quality_history", schemas.QUALITY_HISTORY
        )
        self.findings = self.append_table("runs/findings", schemas.FINDINGS)
        self.metrics = self.append_table("runs/metrics", schemas.METRICS)
        self.forecast_methods = self.append_table(
            "runs/forecast_methods", schemas.FORECAST_METHODS
        )
        self.run_reports = self.append_table("runs/reports", schemas.RUN_REPORTS)
        self.digests = self.append_table("runs/digests", schemas.DIGEST)

    def register_views(self) -> None:
        """Register the existing tables as Spark SQL temporary views."""
        tables = {
            "quarantine": self.quarantine,
            "shipments": self.shipments,
            "shipment_status_history": self.status_history,
            "inventory_snapshots": self.inventory,
            **self.marts,
            "test_results": self.test_results,
            "demand_forecast": self.forecast,
            "forecast_methods": self.forecast_methods,
            "quality_history": self.quality_history,
            "run_reports": self.run_reports,
        }
        for name, table in tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType) -> Table:
        """Return a full-refresh table."""
        return Table(self.spark, self.path(name), schema)

    def append_table(
        self, name: str, schema: StructType, partition_key: str = "run"
    ) -> AppendTable:
        """Return a table that appends one partition per run or micro-batch."""
        return AppendTable(self.spark, self.path(name), schema, partition_key)

    def dated_table(
        self, name: str, schema: StructType, date_column: str
    ) -> DatePartitionedTable:
        """Return a table partitioned by `date_column`."""
        return DatePartitionedTable(self.spark, self.path(name), schema, date_column)

    def upsert_table(
        self, name: str, schema: StructType, *key_columns: str
    ) -> UpsertTable:
        """Return a table that supports upserts on `key_columns`."""
        return UpsertTable(self.spark, self.path(name), schema, key_columns)
