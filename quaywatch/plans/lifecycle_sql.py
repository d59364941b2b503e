"""DuckDB reference queries for the jobs in `lifecycle`."""

from quaywatch.plans.shared_sql import STATUS_EVENTS_CTE, STAGE_NAMES, rounded_ratio

# Omits `event_ts` because its jitter depends on a Spark-specific hash function.
PLANNED_MILESTONES = f"""
WITH journeys AS (
    SELECT shipment_id, order_date,
           CASE status WHEN 'delivered' THEN 6 WHEN 'delayed' THEN 4 ELSE 5 END AS stages,
           coalesce(if(status = 'delivered', actual_delivery_date, NULL), promised_delivery_date)
               - order_date AS days
    FROM shipments
)
SELECT shipment_id, step::INTEGER AS event_sequence, {STAGE_NAMES}[step + 1] AS event_status,
       order_date + to_seconds(step * greatest(days, 1) * 86400 // (stages - 1)) AS planned_ts
FROM (SELECT *, unnest(range(stages)) AS step FROM journeys)
"""

NEXT_STATUS_EVENT = f"""
WITH {STATUS_EVENTS_CTE}
SELECT shipment_id, event_sequence, event_status, event_ts,
       lead(event_status) OVER scan_order AS next_status, lead(event_ts) OVER scan_order AS next_ts
FROM scans
WINDOW scan_order AS (
    PARTITION BY shipment_id
    ORDER BY event_sequence NULLS LAST, event_ts NULLS LAST, event_status NULLS LAST
)
"""

STATUS_TRANSITION_HOURS = f"""
SELECT transition, count(*) AS pairs, {rounded_ratio("sum(hours)", "count(hours)")} AS avg_hours
FROM (
    SELECT event_status || ' -> ' || next_status AS transition,
           epoch(date_trunc('hour', next_ts) - date_trunc('hour', event_ts)) / 3600 AS hours
    FROM ({NEXT_STATUS_EVENT}) WHERE next_ts IS NOT NULL
)
GROUP BY transition
"""

# The exact values from which the transition percentiles are estimated.
SORTED_TRANSITION_HOURS = f"""
SELECT transition, list(hours ORDER BY hours) AS hours
FROM (
    SELECT event_status || ' -> ' || next_status AS transition,
           (epoch_us(next_ts) - epoch_us(event_ts)) / 3600e6 AS hours
    FROM ({NEXT_STATUS_EVENT})
)
WHERE transition IS NOT NULL AND hours IS NOT NULL
GROUP BY transition
"""

STAGE_BOTTLENECKS = f"""
WITH {STATUS_EVENTS_CTE}, reached AS (
    SELECT shipment_id, event_status, list_position({STAGE_NAMES}, event_status) AS stage,
           epoch(date_trunc('hour', min(event_ts))) / 3600 AS hour
    FROM scans WHERE event_ts IS NOT NULL GROUP BY shipment_id, event_status
)
SELECT warehouse_id, a.event_status || ' -> ' || b.event_status AS transition,
       count(*) AS shipment_count, sum(b.hour - a.hour) / count(*) AS avg_hours,
       row_number() OVER (PARTITION BY warehouse_id ORDER BY avg_hours DESC, a.stage)::INTEGER
           AS position
FROM reached a
JOIN reached b ON a.shipment_id = b.shipment_id AND b.stage = a.stage + 1
JOIN shipments ON shipments.shipment_id = a.shipment_id
WHERE warehouse_id IS NOT NULL
GROUP BY warehouse_id, a.stage, a.event_status, b.event_status
"""
