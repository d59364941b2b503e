"""Table schemas and helpers for conforming DataFrames to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quaywatch.functions.parsing import coerce

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _to_raw_schema(schema: StructType) -> StructType:
    """Return the raw version of a schema, with date and timestamp columns typed as strings."""
    return build_schema(
        **{
            f.name: TEXT if f.dataType in (DATE, TIMESTAMP) else f.dataType
            for f in schema
        }
    )


SHIPMENTS = build_schema(
    shipment_id=TEXT,
    part_name=TEXT,
    carrier_name=TEXT,
    quantity=INT,
    cost=DOUBLE,
    shipment_date=DATE,
    status=TEXT,
    warehouse_id=TEXT,
    order_date=DATE,
    promised_delivery_date=DATE,
    actual_delivery_date=DATE,
)
STATUS_HISTORY = build_schema(
    shipment_id=TEXT, event_status=TEXT, event_ts=TIMESTAMP, event_sequence=INT
)
INVENTORY = build_schema(
    snapshot_date=DATE,
    part_name=TEXT,
    warehouse_id=TEXT,
    warehouse_inventory=INT,
    inventory_cost_per_unit=DOUBLE,
)

RAW_SHIPMENTS = _to_raw_schema(SHIPMENTS)
RAW_STATUS_HISTORY = _to_raw_schema(STATUS_HISTORY)
RAW_INVENTORY = _to_raw_schema(INVENTORY)
QUARANTINE = build_schema(RAW_SHIPMENTS, reason=TEXT)
MILESTONES = build_schema(
    shipment_id=TEXT,
    event_sequence=INT,
    event_status=TEXT,
    planned_ts=TIMESTAMP,
    event_ts=TIMESTAMP,
)

FEED_METADATA = build_schema(line_id=LONG, batch_date=DATE)
FEED = build_schema(FEED_METADATA, payload=TEXT)
FEED_SHIPMENTS = build_schema(FEED_METADATA, SHIPMENTS)
FEED_QUARANTINE = build_schema(FEED, shipment_id=TEXT, reason=TEXT)
EVOLVING_FEED = build_schema(FEED_SHIPMENTS, added_fields=MapType(TEXT, TEXT))
ADDED_COLUMNS = build_schema(column_name=TEXT, added_on=DATE)
HELD_FEED = build_schema(FEED, missing_columns=TEXT)

VERSION = build_schema(update_id=LONG, changed_at=TIMESTAMP)
SHIPMENT_UPDATES = build_schema(VERSION, build_schema(load_date=DATE), SHIPMENTS)
VERSIONED_SHIPMENTS = build_schema(SHIPMENTS, VERSION)

DIM_CARRIER = build_schema(carrier_key=TEXT, carrier_name=TEXT)
DIM_WAREHOUSE = build_schema(warehouse_key=TEXT, warehouse_id=TEXT)
DIM_PART = build_schema(part_key=TEXT, part_name=TEXT)
DIM_DATE = build_schema(
    date_key=DATE,
    date_day=DATE,
    year=INT,
    month=INT,
    day=INT,
    day_of_week=TEXT,
    quarter=INT,
)
FACT_SHIPMENTS = build_schema(
    shipment_id=TEXT,
    carrier_key=TEXT,
    warehouse_key=TEXT,
    part_key=TEXT,
    order_date_key=DATE,
    shipment_date_key=DATE,
    promised_delivery_date_key=DATE,
    actual_delivery_date_key=DATE,
    status=TEXT,
    quantity=INT,
    cost=DOUBLE,
    lead_time_days=INT,
    is_on_time=BOOLEAN,
)
FACT_INVENTORY = build_schema(
    snapshot_date=DATE,
    part_key=TEXT,
    warehouse_key=TEXT,
    warehouse_inventory=INT,
    inventory_cost_per_unit=DOUBLE,
)
TEST_RESULTS = build_schema(
    model=TEXT, column_name=TEXT, test_name=TEXT, failures=LONG, passed=BOOLEAN
)

DENSE_INVENTORY = build_schema(
    snapshot_date=DATE,
    part_name=TEXT,
    warehouse_id=TEXT,
    warehouse_inventory=INT,
    days_since_count=INT,
)
STATUS_PERIODS = build_schema(
    shipment_id=TEXT,
    period_number=INT,
    status=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)

FORECAST = build_schema(order_date=DATE, part_name=TEXT, predicted_quantity=DOUBLE)
PAST_FORECASTS = build_schema(build_schema(issued_date=DATE), FORECAST)
FORECAST_ERRORS = build_schema(holdout_rows=LONG, mae=DOUBLE, rmse=DOUBLE)
FORECAST_METHODS = build_schema(run_ts=TIMESTAMP, method=TEXT)

QUALITY_HISTORY = build_schema(
    run_ts=TIMESTAMP,
    row_count=LONG,
    null_rates=TEXT,
    distinct_statuses=TEXT,
    column_names=TEXT,
)
FINDINGS = build_schema(check_name=TEXT, message=TEXT)
METRICS = build_schema(metric=TEXT, subject=TEXT, metric_value=DOUBLE)
RUN_REPORTS = build_schema(run_ts=TIMESTAMP, report_type=TEXT, content=TEXT)
HEADLINE_KPIS = build_schema(
    otif_pct=DOUBLE,
    avg_lead_time_days=DOUBLE,
    delay_rate_pct=DOUBLE,
    stockout_rate_pct=DOUBLE,
)
DIGEST = build_schema(
    HEADLINE_KPIS, headline=TEXT, quality_report=TEXT, metrics_report=TEXT, digest=TEXT
)


def cast_to_field(df: DataFrame, field: StructField) -> Column:
    """Cast the column of `df` matching the field's name (case-insensitive) to the field's type.

    Returns a typed null column if there is no match.
    """
    for source_field in df.schema:
        if source_field.name.lower() == field.name.lower():
            return coerce(
                col(f"`{source_field.name}`"), source_field.dataType, field.dataType
            )
    return lit(None).cast(field.dataType)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, dropping any extra columns."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*(cast_to_field(df, field).alias(field.name) for field in schema))
