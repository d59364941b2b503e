"""DuckDB reference queries for the jobs in `star`."""

from quaywatch.plans.shared_sql import (
    FACT_COLUMNS,
    STATUS_EVENTS_CTE,
    STAGE_NAMES,
    STATUS_NAMES,
    as_date,
)

STG_SHIPMENTS = """
SELECT *,
       if(status = 'delivered', actual_delivery_date <= promised_delivery_date, NULL) AS is_on_time,
       (actual_delivery_date - order_date)::INTEGER AS lead_time_days
FROM shipments
"""

DIM_CARRIER = (
    "SELECT DISTINCT md5(carrier_name) AS carrier_key, carrier_name FROM shipments"
)

DIM_WAREHOUSE = (
    "SELECT DISTINCT md5(warehouse_id) AS warehouse_key, warehouse_id FROM shipments"
)

DIM_PART = """
SELECT md5(part_name) AS part_key, part_name
FROM (SELECT part_name FROM shipments UNION SELECT part_name FROM inventory_snapshots)
"""

DIM_DATE_ORDER_COUNTS = """
SELECT date_key, date_key AS date_day, year(date_key)::INTEGER AS year,
       month(date_key)::INTEGER AS month, day(date_key)::INTEGER AS day,
       strftime(date_key, '%a') AS day_of_week, quarter(date_key)::INTEGER AS quarter,
       count(shipment_id) AS order_count
FROM (SELECT DATE '2023-01-01' + range::INTEGER AS date_key FROM range(1826))
LEFT JOIN shipments ON order_date = date_key
GROUP BY date_key
"""

FACT_SHIPMENTS = f"SELECT {FACT_COLUMNS} FROM shipments"

FACT_INVENTORY_SNAPSHOT = f"""
SELECT {as_date("snapshot_date")} AS snapshot_date, part_key, warehouse_key, warehouse_inventory,
       inventory_cost_per_unit
FROM inventory_snapshots
LEFT JOIN ({DIM_PART}) USING (part_name)
LEFT JOIN ({DIM_WAREHOUSE}) USING (warehouse_id)
"""

FACT_SHIPMENT_STATUS_HISTORY = f"WITH {STATUS_EVENTS_CTE} SELECT * FROM scans"

_MODELS_CTE = f"""
stg_shipments AS ({STG_SHIPMENTS}),
stg_inventory_snapshots AS (FROM inventory_snapshots),
stg_status_history AS (FROM shipment_status_history),
dim_carrier AS ({DIM_CARRIER}),
dim_warehouse AS ({DIM_WAREHOUSE}),
dim_part AS ({DIM_PART}),
dim_date AS ({DIM_DATE_ORDER_COUNTS}),
fact_shipments AS ({FACT_SHIPMENTS}),
fact_inventory_snapshot AS ({FACT_INVENTORY_SNAPSHOT}),
fact_shipment_status_history AS (FROM shipment_status_history)"""

_MART_KEYS = {
    "dim_carrier": "carrier_key",
    "dim_warehouse": "warehouse_key",
    "dim_part": "part_key",
    "dim_date": "date_key",
    "fact_shipments": "shipment_id || carrier_key || warehouse_key || part_key",
    "fact_inventory_snapshot": "part_key || warehouse_key",
    "fact_shipment_status_history": "shipment_id",
}

BUILD_STAR_SCHEMA = f"WITH {_MODELS_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{mart}' AS model, count(*) AS row_count, count(*) - count({keys}) AS null_key_rows
    FROM {mart}"""
    for mart, keys in _MART_KEYS.items()
)

_PRIMARY_KEYS = [
    ("stg_shipments", "shipment_id"),
    ("fact_shipments", "shipment_id"),
    ("dim_carrier", "carrier_key"),
    ("dim_warehouse", "warehouse_key"),
    ("dim_part", "part_key"),
    ("dim_date", "date_key"),
]
_FOREIGN_KEYS = [
    ("fact_shipments", "carrier_key", "dim_carrier"),
    ("fact_shipments", "warehouse_key", "dim_warehouse"),
    ("fact_shipments", "part_key", "dim_part"),
    ("fact_inventory_snapshot", "part_key", "dim_part"),
    ("fact_inventory_snapshot", "warehouse_key", "dim_warehouse"),
    ("fact_shipment_status_history", "shipment_id", "fact_shipments"),
]
_OTHER_NOT_NULL_COLUMNS = [
    ("stg_shipments", "quantity"),
    ("stg_shipments", "cost"),
    ("stg_inventory_snapshots", "part_name"),
    ("stg_inventory_snapshots", "warehouse_id"),
    ("stg_inventory_snapshots", "warehouse_inventory"),
    ("fact_inventory_snapshot", "warehouse_inventory"),
    ("stg_status_history", "shipment_id"),
    ("stg_status_history", "event_status"),
    ("fact_shipment_status_history", "event_status"),
]
_ACCEPTED_VALUES = [
    ("stg_shipments", "status", STATUS_NAMES),
    ("stg_status_history", "event_status", STAGE_NAMES),
]


def _build_test_sql(
    model: str, column: str, test_name: str, failure_clause: str
) -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, '{test_name}' AS test_name,
        count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT {column} FROM {model} WHERE {column} {failure_clause})"""


STAR_TEST_SUITE = f"WITH {_MODELS_CTE}\n" + "\nUNION ALL\n".join(
    [
        *(
            _build_test_sql(
                model, column, "unique", "IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
            )
            for model, column in _PRIMARY_KEYS
        ),
        *(
            _build_test_sql(model, column, "not_null", "IS NULL")
            for model, column, *_ in _PRIMARY_KEYS
            + _FOREIGN_KEYS
            + _OTHER_NOT_NULL_COLUMNS
        ),
        *(
            _build_test_sql(
                model, column, "accepted_values", f"NOT IN {values} GROUP BY 1"
            )
            for model, column, values in _ACCEPTED_VALUES
        ),
        *(
            _build_test_sql(
                model,
                column,
                "relationships",
                f"IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{column} = {model}.{column})",
            )
            for model, column, parent in _FOREIGN_KEYS
        ),
    ]
)
