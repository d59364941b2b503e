"""DuckDB SQL for the expected output of the `scans` jobs after all input is processed."""

from quaywatch.plans.shared_sql import RUN_TS, STATUS_EVENTS_CTE

STREAM_CURRENT_STATUS = f"""
WITH {STATUS_EVENTS_CTE}
SELECT shipment_id, event_sequence, event_ts, event_status,
       count(*) OVER (PARTITION BY shipment_id) AS scans_seen
FROM scans WHERE shipment_id IS NOT NULL AND event_sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY event_sequence DESC, event_ts DESC NULLS LAST, event_status DESC NULLS LAST
) = 1
"""

STREAM_HOURLY_EVENT_COUNTS = f"""
WITH {STATUS_EVENTS_CTE}
SELECT date_trunc('hour', event_ts) AS hour_start, event_status,
       count(DISTINCT (shipment_id, event_ts)) AS scan_count
FROM scans WHERE shipment_id IS NOT NULL AND event_status IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
"""

STREAM_SHIP_TO_DELIVERY = f"""
WITH {STATUS_EVENTS_CTE}, trips AS (
    SELECT shipment_id, min(event_ts) FILTER (event_status = 'shipped') AS shipped_ts,
           min(event_ts) FILTER (event_status = 'delivered') AS delivered_ts
    FROM scans WHERE shipment_id IS NOT NULL GROUP BY shipment_id
)
SELECT shipment_id, carrier_name, shipped_ts, delivered_ts,
       (epoch_us(delivered_ts) - epoch_us(shipped_ts)) / 3600e6 AS transit_hours,
       delivered_ts IS NULL AND shipped_ts < {RUN_TS} - INTERVAL 14 DAY AS stalled
FROM trips LEFT JOIN shipments USING (shipment_id) WHERE shipped_ts IS NOT NULL
"""
