"""DuckDB SQL fragments shared by the reference queries.

The queries favor clarity over performance and read each input from a view of the same name.
"""

DATE_COLUMNS = (
    "shipment_date",
    "order_date",
    "promised_delivery_date",
    "actual_delivery_date",
)
SHIPMENT_COLUMNS = """shipment_id, part_name, carrier_name, quantity, cost, shipment_date, status,
    warehouse_id, order_date, promised_delivery_date, actual_delivery_date"""
SHIPMENT_COLUMN_NAMES = sorted(name.strip() for name in SHIPMENT_COLUMNS.split(","))
STAGE_NAMES = (
    "['created', 'picked', 'packed', 'shipped', 'out_for_delivery', 'delivered']"
)
STATUS_NAMES = "['delayed', 'delivered', 'in_transit']"
RUN_TS = "TIMESTAMP '2024-04-29 06:00:00'"


def as_date(text: str) -> str:
    """Return SQL that parses `text` as a yyyy-MM-dd date, yielding null if it is invalid."""
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {matches_format} AND {text} >= '0001' THEN try_cast({text} AS DATE) END"


def as_timestamp(text: str) -> str:
    """Return SQL that parses `text` as a timestamp, yielding null if it is invalid.

    The format is yyyy-MM-ddTHH:mm:ss with up to six fractional-second digits.
    """
    time_pattern = "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    matches_format = (
        f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time_pattern}')"
    )
    return f"CASE WHEN {matches_format} AND {text} >= '0001' THEN try_cast({text} AS TIMESTAMP) END"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of integers, rounded half away from zero to one decimal place."""
    return f"round(10 * ({numerator}) / nullif({denominator}, 0)) / 10"


DELIVERED = "count(*) FILTER (status = 'delivered')"
DELAYED_COUNT = "count(*) FILTER (status = 'delayed')"
ON_TIME_COUNT = "count(*) FILTER (status = 'delivered' AND actual_delivery_date <= promised_delivery_date)"
OTIF_PCT = rounded_ratio(f"100 * {ON_TIME_COUNT}", DELIVERED)
DELAY_RATE_PCT = rounded_ratio(f"100 * {DELAYED_COUNT}", "count(*)")
AVG_LEAD_TIME = rounded_ratio(
    "sum(actual_delivery_date - order_date)", "count(actual_delivery_date)"
)

TYPED_DATES = ", ".join(f"{as_date(name)} AS {name}" for name in DATE_COLUMNS)


def validation_reasons_sql(duplicate_condition: str, parse_date=str) -> str:
    """Return SQL that lists a row's validation failure reasons.

    `parse_date` maps a column name to a SQL expression of type DATE.
    """
    date_checks = ", ".join(
        f"if({parse_date(name)} IS NULL, '{name} cannot be parsed as a date', NULL)"
        for name in DATE_COLUMNS[:3]
    )
    return f"""[reason FOR reason IN [
        if(coalesce(replace(shipment_id, ' ', ''), '') = '', 'shipment_id is null', NULL),
        if({duplicate_condition}, 'shipment_id is duplicate', NULL),
        if(quantity IS NULL, 'quantity cannot be coerced to int', NULL),
        if(quantity <= 0, 'quantity is not a positive integer', NULL),
        if(cost IS NULL, 'cost cannot be coerced to float', NULL),
        if(cost < 0, 'cost is negative', NULL),
        if(status NOT IN {STATUS_NAMES}, $$status not in {STATUS_NAMES}$$, NULL),
        {date_checks}
    ] IF reason IS NOT NULL]"""


VALIDATION_CTE = f"""
counted AS (
    SELECT *, count(shipment_id) OVER (PARTITION BY shipment_id) AS copies FROM raw_shipments
), judged AS (
    SELECT * EXCLUDE (copies), {validation_reasons_sql("copies > 1", as_date)} AS reasons FROM counted
), valid AS (
    SELECT * EXCLUDE (reasons) REPLACE ({TYPED_DATES}) FROM judged WHERE len(reasons) = 0
)"""

STATUS_EVENTS_CTE = f"""
scans AS (SELECT * REPLACE ({as_timestamp("event_ts")} AS event_ts) FROM shipment_status_history)"""

INVENTORY_CTE = f"""
counts AS (
    SELECT * REPLACE ({as_date("snapshot_date")} AS snapshot_date) FROM inventory_snapshots
)"""

DEDUPLICATED_INVENTORY_CTE = f"""{INVENTORY_CTE}, readings AS (
    SELECT snapshot_date, part_name, warehouse_id, min(warehouse_inventory) AS warehouse_inventory
    FROM counts
    WHERE snapshot_date IS NOT NULL AND part_name IS NOT NULL AND warehouse_id IS NOT NULL
      AND warehouse_inventory IS NOT NULL
    GROUP BY ALL
)"""

CURRENT_VERSIONS_CTE = f"""
versions AS (
    SELECT {SHIPMENT_COLUMNS}, update_id, changed_at FROM shipment_updates
    UNION ALL
    SELECT {SHIPMENT_COLUMNS}, NULL, NULL FROM shipments
), current_versions AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)"""

FACT_COLUMNS = """
    shipment_id, md5(carrier_name) AS carrier_key, md5(warehouse_id) AS warehouse_key,
    md5(part_name) AS part_key, order_date AS order_date_key, shipment_date AS shipment_date_key,
    promised_delivery_date AS promised_delivery_date_key,
    actual_delivery_date AS actual_delivery_date_key, status, quantity, cost,
    (actual_delivery_date - order_date)::INTEGER AS lead_time_days,
    if(status = 'delivered', actual_delivery_date <= promised_delivery_date, NULL) AS is_on_time"""
