"""DuckDB reference queries for the jobs in `inventory`."""

from quaywatch.plans.shared_sql import (
    INVENTORY_CTE,
    DEDUPLICATED_INVENTORY_CTE,
    rounded_ratio,
)

LATEST_INVENTORY_SNAPSHOT = f"""
WITH {INVENTORY_CTE}
SELECT *, coalesce(warehouse_inventory = 0, false) AS is_stockout
FROM counts WHERE snapshot_date = (SELECT max(snapshot_date) FROM counts)
"""

INVENTORY_DAILY_POSITION = f"""
WITH {DEDUPLICATED_INVENTORY_CTE}, valued AS (
    SELECT readings.*, max(inventory_cost_per_unit) AS unit_cost
    FROM readings JOIN counts USING (snapshot_date, part_name, warehouse_id, warehouse_inventory)
    GROUP BY ALL
)
SELECT snapshot_date, warehouse_id, count(*) AS parts_counted,
       sum(warehouse_inventory)::BIGINT AS units_on_hand,
       sum(warehouse_inventory * unit_cost) AS stock_value,
       {rounded_ratio("100 * count(*) FILTER (warehouse_inventory = 0)", "count(*)")} AS stockout_rate_pct
FROM valued GROUP BY snapshot_date, warehouse_id
"""

INVENTORY_DENSE_GRID = f"""
WITH {DEDUPLICATED_INVENTORY_CTE}, shelves AS (
    SELECT part_name, warehouse_id, min(snapshot_date) AS first_day,
           (SELECT max(snapshot_date) FROM readings) - first_day + 1 AS days
    FROM readings GROUP BY part_name, warehouse_id
), grid AS (
    SELECT first_day + unnest(range(days))::INTEGER AS snapshot_date, part_name, warehouse_id
    FROM shelves
)
SELECT grid.*, warehouse_inventory,
       (grid.snapshot_date - readings.snapshot_date)::INTEGER AS days_since_count
FROM grid ASOF JOIN readings USING (part_name, warehouse_id, snapshot_date)
"""

STOCKOUT_SPELLS = f"""
WITH {DEDUPLICATED_INVENTORY_CTE}, empty_days AS (
    SELECT part_name, warehouse_id, snapshot_date AS day,
           lag(snapshot_date) OVER shelf IS DISTINCT FROM snapshot_date - 1 AS starts,
           lead(snapshot_date) OVER shelf IS DISTINCT FROM snapshot_date + 1 AS ends
    FROM readings WHERE warehouse_inventory = 0
    WINDOW shelf AS (PARTITION BY part_name, warehouse_id ORDER BY snapshot_date)
), spells AS (
    SELECT part_name, warehouse_id, a.day AS start_date, min(b.day) AS end_date
    FROM empty_days a JOIN empty_days b USING (part_name, warehouse_id)
    WHERE a.starts AND b.ends AND b.day >= a.day GROUP BY ALL
)
SELECT spells.*, (end_date - start_date + 1)::INTEGER AS spell_days,
       count(shipment_id) AS orders_hit, coalesce(sum(quantity), 0)::BIGINT AS quantity_hit
FROM spells LEFT JOIN shipments s
  ON s.part_name = spells.part_name AND s.warehouse_id = spells.warehouse_id
 AND order_date BETWEEN start_date AND end_date
GROUP BY ALL
"""

STOCKOUT_RISK = f"""
WITH {DEDUPLICATED_INVENTORY_CTE}, stock AS (
    SELECT part_name, snapshot_date, sum(greatest(warehouse_inventory, 0))::BIGINT AS units_on_hand
    FROM readings WHERE snapshot_date = (SELECT max(snapshot_date) FROM readings) GROUP BY ALL
)
SELECT stock.part_name, units_on_hand, coalesce(sum(quantity), 0)::BIGINT AS demand_28d,
       28 * units_on_hand / nullif(demand_28d, 0) AS days_of_cover,
       4 * units_on_hand < demand_28d AS at_risk
FROM stock LEFT JOIN shipments s
  ON s.part_name = stock.part_name AND order_date BETWEEN snapshot_date - 27 AND snapshot_date
GROUP BY stock.part_name, units_on_hand
"""

# 1.64... is the 95% quantile of the standard normal distribution.
REORDER_POINTS = f"""
WITH {DEDUPLICATED_INVENTORY_CTE}, calendar AS (
    SELECT part_name, warehouse_id, greatest(warehouse_inventory, 0) AS units_on_hand,
           snapshot_date - unnest(range(56))::INTEGER AS order_date
    FROM readings WHERE snapshot_date = (SELECT max(snapshot_date) FROM readings)
), days AS (
    SELECT calendar.*, coalesce(sum(quantity), 0) AS units
    FROM calendar LEFT JOIN shipments USING (part_name, warehouse_id, order_date) GROUP BY ALL
)
SELECT part_name, warehouse_id, units_on_hand, avg(units) AS daily_demand,
       1.6448536269514722 * sqrt(7 * var_pop(units)) AS safety_stock,
       ceil(sum(units) / 8 + safety_stock)::BIGINT AS reorder_point,
       greatest(reorder_point - units_on_hand, 0) AS shortfall
FROM days GROUP BY part_name, warehouse_id, units_on_hand
"""

STOCK_AT_ORDER = f"""
WITH {DEDUPLICATED_INVENTORY_CTE}
SELECT shipment_id, order_date, quantity, snapshot_date, warehouse_inventory,
       warehouse_inventory >= quantity AS can_fill
FROM shipments s ASOF LEFT JOIN readings r
  ON s.part_name = r.part_name AND s.warehouse_id = r.warehouse_id AND order_date >= snapshot_date
"""
