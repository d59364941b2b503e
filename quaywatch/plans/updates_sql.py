"""DuckDB reference queries for the jobs in `updates`."""

from quaywatch.plans.shared_sql import CURRENT_VERSIONS_CTE, FACT_COLUMNS

MERGE_SHIPMENT_UPDATES = f"WITH {CURRENT_VERSIONS_CTE} SELECT * FROM current_versions"

INCREMENTAL_FACT_REFRESH = (
    f"WITH {CURRENT_VERSIONS_CTE} SELECT {FACT_COLUMNS} FROM current_versions"
)

SHIPMENT_STATUS_PERIODS = f"""
WITH {CURRENT_VERSIONS_CTE}, timeline AS (
    SELECT shipment_id, changed_at, first(status ORDER BY update_id DESC) AS status
    FROM versions GROUP BY shipment_id, changed_at
), starts AS (
    SELECT * FROM timeline
    WINDOW by_time AS (PARTITION BY shipment_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER by_time = 1 OR status IS DISTINCT FROM lag(status) OVER by_time
)
SELECT shipment_id, (row_number() OVER in_turn)::INTEGER AS period_number, status,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_turn AS (PARTITION BY shipment_id ORDER BY changed_at NULLS FIRST)
"""
