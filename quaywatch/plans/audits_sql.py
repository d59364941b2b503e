"""DuckDB reference queries for the jobs in `audits`."""

from quaywatch.plans.shared_sql import (
    INVENTORY_CTE,
    STATUS_EVENTS_CTE,
    STAGE_NAMES,
    STATUS_NAMES,
)

INVENTORY_NULL_ROWS = """
SELECT 'part_name' AS failed_column, * FROM inventory_snapshots WHERE part_name IS NULL
UNION ALL
SELECT 'warehouse_id', * FROM inventory_snapshots WHERE warehouse_id IS NULL
UNION ALL
SELECT 'warehouse_inventory', * FROM inventory_snapshots WHERE warehouse_inventory IS NULL
"""

UNACCEPTED_STATUS_VALUES = f"""
SELECT 'raw_shipments' AS table_name, status AS status_value, count(*) AS row_count
FROM raw_shipments WHERE status NOT IN {STATUS_NAMES} GROUP BY status
UNION ALL
SELECT 'shipments', status, count(*)
FROM shipments WHERE status NOT IN {STATUS_NAMES} GROUP BY status
UNION ALL
SELECT 'shipment_status_history', event_status, count(*)
FROM shipment_status_history WHERE event_status NOT IN {STAGE_NAMES} GROUP BY event_status
"""

ORPHAN_STATUS_EVENTS = """
SELECT * FROM shipment_status_history
WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (SELECT shipment_id FROM shipments)
"""

PART_COVERAGE_GAPS = """
WITH shipped AS (
    SELECT part_name, warehouse_id, 'shipped_only' AS side, count(*) AS row_count
    FROM shipments GROUP BY ALL
), stocked AS (
    SELECT part_name, warehouse_id, 'stocked_only' AS side, count(*) AS row_count
    FROM inventory_snapshots GROUP BY ALL
)
SELECT * FROM (
    FROM shipped ANTI JOIN stocked USING (part_name, warehouse_id)
    UNION ALL
    FROM stocked ANTI JOIN shipped USING (part_name, warehouse_id)
)
WHERE part_name IS NOT NULL AND warehouse_id IS NOT NULL
"""

INVENTORY_GRAIN_CONFLICTS = f"""
WITH {INVENTORY_CTE}
SELECT snapshot_date, part_name, warehouse_id, count(*) AS row_count,
       min(warehouse_inventory) AS min_stock, max(warehouse_inventory) AS max_stock,
       count(DISTINCT warehouse_inventory) > 1 AS conflicting
FROM counts
WHERE snapshot_date IS NOT NULL AND part_name IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

LIFECYCLE_AUDIT = f"""
WITH {STATUS_EVENTS_CTE}, steps AS (
    SELECT shipment_id, event_sequence::BIGINT AS step, count(*) AS scans, min(event_ts) AS first_ts
    FROM scans WHERE event_sequence >= 0 GROUP BY ALL
), backward AS (
    SELECT shipment_id FROM steps WHERE first_ts IS NOT NULL
    QUALIFY first_ts < lag(first_ts) OVER (PARTITION BY shipment_id ORDER BY step)
), totals AS (
    SELECT shipment_id AS id, count(*) AS event_count, count(*) - count(event_ts) AS untimed_events
    FROM scans WHERE shipment_id IS NOT NULL GROUP BY shipment_id
), audited AS (
    SELECT id AS shipment_id, event_count,
           (SELECT coalesce(max(step) + 1 - count(*), 0) FROM steps WHERE steps.shipment_id = id)
               AS missing_steps,
           (SELECT count(*) FROM steps WHERE steps.shipment_id = id AND scans > 1)
               AS repeated_steps,
           (SELECT count(*) FROM backward WHERE backward.shipment_id = id) AS backward_steps,
           untimed_events
    FROM totals
)
SELECT * FROM audited WHERE missing_steps + repeated_steps + backward_steps + untimed_events > 0
"""

STATUS_RECONCILIATION = """
WITH furthest AS (
    SELECT shipment_id,
           first(event_status ORDER BY event_sequence DESC, event_status DESC) AS last_stage
    FROM shipment_status_history
    WHERE event_sequence IS NOT NULL AND event_status IS NOT NULL
    GROUP BY shipment_id
)
SELECT shipment_id, status,
       CASE status WHEN 'delivered' THEN 'delivered' WHEN 'delayed' THEN 'shipped'
                   ELSE 'out_for_delivery' END AS expected_stage,
       last_stage
FROM shipments LEFT JOIN furthest USING (shipment_id)
WHERE last_stage IS DISTINCT FROM expected_stage
"""
