"""Builders for small test inputs. Rows are dicts, and omitted columns are null."""

from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywatch.sources.inputs import INPUT_SCHEMAS


def day(day_of_year: int) -> date:
    """Return the date for a day of 2024, where 1 is January 1st."""
    return date(2023, 12, 31) + timedelta(days=day_of_year)


def shipment(shipment_id: str | None, **changes: object) -> dict:
    """Build a valid shipment delivered on time, with `changes` overriding the defaults."""
    return {
        "shipment_id": shipment_id,
        "part_name": "P1",
        "carrier_name": "C1",
        "quantity": 10,
        "cost": 5.0,
        "shipment_date": day(2),
        "status": "delivered",
        "warehouse_id": "W1",
        "order_date": day(1),
        "promised_delivery_date": day(5),
        "actual_delivery_date": day(4),
        **changes,
    }


def to_raw_row(row: dict) -> dict:
    """Return a copy of the row with dates and timestamps as ISO 8601 strings."""
    return {
        name: v.isoformat() if isinstance(v, date) else v for name, v in row.items()
    }


def raw_shipment(shipment_id: str | None, **changes: object) -> dict:
    """Build a valid raw extract row, with `changes` overriding the defaults."""
    return to_raw_row(shipment(shipment_id, **changes))


def _to_arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or from tuples in column order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Append one Parquet file to each named input table and return the input directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so that a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(rows, INPUT_SCHEMAS[name]), table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def get_file_mtimes(root: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `root`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }
