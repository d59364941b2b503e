"""Fault injection for verifying that the monitors detect data quality issues at full scale.

Each operator returns a corrupted copy of its input. Random faults are derived from the row key and
the seed, so they affect the same rows on every run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from quaywatch.domain import SEED
from quaywatch.functions.hashing import uniform_fraction
from quaywatch.operators.relational import max_subquery


def _has_column(rows: DataFrame, column: str) -> bool:
    return column.lower() in (name.lower() for name in rows.columns)


def _require_column(rows: DataFrame, column: str) -> None:
    if not _has_column(rows, column):
        raise ValueError(f"The table has no column {column!r}")


def drop_rows(
    rows: DataFrame, fraction: float = 0.8, key: str = "shipment_id", seed: int = SEED
) -> DataFrame:
    """Drop each row with probability `fraction`."""
    return rows.filter(uniform_fraction(seed, "drop", col(key)) >= fraction)


def null_out(
    rows: DataFrame,
    column: str = "carrier_name",
    fraction: float = 0.15,
    key: str = "shipment_id",
    seed: int = SEED,
) -> DataFrame:
    """Set `column` to null on each row with probability `fraction`."""
    _require_column(rows, column)
    keep_value = uniform_fraction(seed, f"null {column}", col(key)) >= fraction
    return rows.withColumn(column, when(keep_value, col(column)))


def replace_values(
    rows: DataFrame,
    column: str = "status",
    value: str = "returned",
    count: int = 100,
    key: str = "shipment_id",
) -> DataFrame:
    """Set `column` to `value` on the `count` rows with the smallest keys."""
    _require_column(rows, column)
    cutoff_key = max_subquery(rows.select(key).orderBy(key).limit(count), key)
    return rows.withColumn(
        column, when(col(key) <= cutoff_key, value).otherwise(col(column))
    )


def drop_column(rows: DataFrame, column: str = "carrier_name") -> DataFrame:
    """Drop a column, which must exist."""
    _require_column(rows, column)
    return rows.drop(column)


def add_column(
    rows: DataFrame, column: str = "tracking_pin", kind: str = "string"
) -> DataFrame:
    """Append an all-null column of SQL type `kind`. The column must not already exist."""
    if _has_column(rows, column):
        raise ValueError(f"The table already has a column {column!r}")
    return rows.withColumn(column, lit(None).cast(kind))
