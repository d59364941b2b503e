"""DuckDB SQL for the expected output of the `stock` job after all input is processed."""

from quaywatch.plans.shared_sql import DEDUPLICATED_INVENTORY_CTE

STREAM_STOCK_LEVELS = f"""
WITH {DEDUPLICATED_INVENTORY_CTE}
SELECT part_name, warehouse_id, snapshot_date, warehouse_inventory,
       warehouse_inventory = 0 AS out_of_stock
FROM readings
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY part_name, warehouse_id)
"""
