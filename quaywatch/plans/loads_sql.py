"""DuckDB reference queries for the jobs in `loads`."""

from quaywatch.plans.shared_sql import INVENTORY_CTE, VALIDATION_CTE, STATUS_EVENTS_CTE

LOAD_SHIPMENTS = f"WITH {VALIDATION_CTE} SELECT * FROM valid"

LOAD_STATUS_HISTORY = f"WITH {STATUS_EVENTS_CTE} SELECT * FROM scans"

LOAD_INVENTORY = f"WITH {INVENTORY_CTE} SELECT * FROM counts"
