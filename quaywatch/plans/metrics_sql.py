"""DuckDB reference queries for the jobs in `metrics`."""

from quaywatch.plans.demand_sql import FORECAST_TOTALS
from quaywatch.plans.inventory_sql import LATEST_INVENTORY_SNAPSHOT, STOCK_AT_ORDER
from quaywatch.plans.lifecycle_sql import STATUS_TRANSITION_HOURS
from quaywatch.plans.shared_sql import (
    AVG_LEAD_TIME,
    DELAY_RATE_PCT,
    ON_TIME_COUNT,
    OTIF_PCT,
    rounded_ratio,
)

HEADLINE_KPIS = f"""
SELECT {OTIF_PCT} AS otif_pct, {AVG_LEAD_TIME} AS avg_lead_time_days,
       {DELAY_RATE_PCT} AS delay_rate_pct,
       (SELECT {rounded_ratio("100 * count(*) FILTER (is_stockout)", "count(*)")}
        FROM ({LATEST_INVENTORY_SNAPSHOT})) AS stockout_rate_pct
FROM shipments
"""

CARRIER_SCORECARD = f"""
SELECT carrier_name, {OTIF_PCT} AS otif_pct,
       if(max(cost) < 1e15,
          round((100 * sum(try_cast(cost AS DECIMAL(24, 6))))::DOUBLE / count(*)) / 100,
          avg(cost)) AS avg_cost,
       {DELAY_RATE_PCT} AS delay_rate_pct,
       row_number() OVER (ORDER BY otif_pct NULLS LAST, carrier_name)::INTEGER AS position
FROM shipments WHERE carrier_name IS NOT NULL GROUP BY carrier_name
"""

SUPPLY_CHAIN_METRICS = f"""
WITH headline AS ({HEADLINE_KPIS}), carriers AS ({CARRIER_SCORECARD})
SELECT 'otif_pct' AS metric, 'all' AS subject, otif_pct AS metric_value FROM headline
UNION ALL SELECT 'avg_lead_time_days', 'all', avg_lead_time_days FROM headline
UNION ALL SELECT 'delay_rate_pct', 'all', delay_rate_pct FROM headline
UNION ALL SELECT 'stockout_rate_pct', 'all', stockout_rate_pct FROM headline
UNION ALL SELECT 'carrier_otif_pct', carrier_name, otif_pct FROM carriers
UNION ALL SELECT 'carrier_avg_cost', carrier_name, avg_cost FROM carriers
UNION ALL SELECT 'carrier_delay_rate_pct', carrier_name, delay_rate_pct FROM carriers
UNION ALL SELECT 'transition_avg_hours', transition, avg_hours FROM ({STATUS_TRANSITION_HOURS})
UNION ALL SELECT 'next_7_day_total', part_name, next_7_day_total FROM ({FORECAST_TOTALS})
"""

KPI_CUBE = f"""
SELECT grouping(carrier_name, warehouse_id, order_month)::INTEGER AS rollup_level,
       carrier_name, warehouse_id, order_month, count(*) AS shipment_count, sum(cost) AS total_cost,
       {OTIF_PCT} AS otif_pct, {DELAY_RATE_PCT} AS delay_rate_pct,
       {AVG_LEAD_TIME} AS avg_lead_time_days
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM shipments)
GROUP BY CUBE (carrier_name, warehouse_id, order_month) HAVING count(*) > 0
"""

CARRIER_ROLLING_OTIF = f"""
WITH deliveries AS (
    SELECT *, coalesce(actual_delivery_date, promised_delivery_date) AS day
    FROM shipments WHERE status = 'delivered'
)
SELECT carrier_name, delivery_day, count(*) AS delivered_28d, {ON_TIME_COUNT} AS on_time_28d,
       {OTIF_PCT} AS otif_pct
FROM (SELECT DISTINCT carrier_name, day AS delivery_day FROM deliveries)
JOIN deliveries USING (carrier_name)
WHERE day BETWEEN delivery_day - 27 AND delivery_day
GROUP BY carrier_name, delivery_day
"""

WAREHOUSE_FILL_RATES = f"""
SELECT warehouse_id, delivered_count, covered + short AS judged_count,
       {rounded_ratio("100 * (covered_on_time + short_on_time)", "judged_count")} AS on_time_pct,
       {rounded_ratio("100 * covered", "judged_count")} AS in_full_pct,
       {rounded_ratio("100 * covered_on_time", "judged_count")} AS on_time_in_full_pct,
       {rounded_ratio("100 * short_on_time", "short")} AS on_time_when_short_pct
FROM (
    SELECT warehouse_id, count(*) AS delivered_count,
           count(*) FILTER (can_fill) AS covered, count(*) FILTER (NOT can_fill) AS short,
           count(*) FILTER (can_fill AND actual_delivery_date <= promised_delivery_date)
               AS covered_on_time,
           count(*) FILTER (NOT can_fill AND actual_delivery_date <= promised_delivery_date)
               AS short_on_time
    FROM shipments JOIN ({STOCK_AT_ORDER}) USING (shipment_id)
    WHERE status = 'delivered' AND warehouse_id IS NOT NULL GROUP BY warehouse_id
)
"""

OPEN_BACKLOG_DAILY = """
WITH spans AS (
    SELECT *, least(
        if(status = 'delivered', coalesce(actual_delivery_date, promised_delivery_date), NULL),
        (SELECT max(order_date) + 1 FROM shipments)
    ) - order_date AS open_days
    FROM shipments
), open_days AS (
    SELECT *, order_date + unnest(range(open_days))::INTEGER AS backlog_date FROM spans
)
SELECT warehouse_id, backlog_date, count(*) AS open_shipments,
       sum(quantity)::BIGINT AS open_quantity,
       count(*) FILTER (promised_delivery_date < backlog_date) AS overdue_shipments
FROM open_days GROUP BY warehouse_id, backlog_date
"""

COST_OUTLIERS = """
SELECT shipment_id, part_name, carrier_name, cost / quantity AS unit_cost,
       median(cost / quantity) OVER (PARTITION BY part_name) AS median_unit_cost
FROM shipments
WHERE part_name IS NOT NULL AND quantity > 0 AND isfinite(cost)
QUALIFY unit_cost > 10 * median_unit_cost
"""
