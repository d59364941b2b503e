"""DuckDB reference queries for the jobs in `ingest`."""

from quaywatch.plans.shared_sql import (
    VALIDATION_CTE,
    SHIPMENT_COLUMN_NAMES,
    TYPED_DATES,
)

VALIDATE_SHIPMENTS = f"""
WITH {VALIDATION_CTE}
SELECT * EXCLUDE (reasons) REPLACE ({TYPED_DATES}), len(reasons) = 0 AS is_valid FROM judged
"""

QUARANTINE_SHIPMENTS = f"""
WITH {VALIDATION_CTE}
SELECT * EXCLUDE (reasons), array_to_string(reasons, '; ') AS reason
FROM judged WHERE len(reasons) > 0
"""

QUARANTINE_GATE = f"""
WITH {VALIDATION_CTE}
SELECT count(*) AS total_rows,
       count(*) FILTER (len(reasons) = 0) AS valid_rows,
       total_rows - valid_rows AS quarantined_rows,
       quarantined_rows / nullif(total_rows, 0) AS quarantine_ratio,
       total_rows > 0 AND 10 * quarantined_rows <= total_rows AS passed
FROM judged
"""

QUARANTINE_REASONS_BY_CARRIER = f"""
WITH {VALIDATION_CTE}, sized AS (
    SELECT carrier_name, reasons, count(*) OVER (PARTITION BY carrier_name) AS carrier_rows
    FROM judged
)
SELECT carrier_name, reason, count(*) AS rejected_rows, carrier_rows,
       count(*) / carrier_rows AS rejected_share
FROM (SELECT carrier_name, carrier_rows, unnest(reasons) AS reason FROM sized)
GROUP BY carrier_name, reason, carrier_rows
"""

DUPLICATE_SHIPMENT_IDS = """
SELECT shipment_id, count(*) AS row_count, count(DISTINCT received) AS distinct_rows
FROM raw_shipments AS received
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id HAVING count(*) > 1
"""

_DIFF_EXPRESSIONS = ", ".join(
    f"if(valid.{name} IS DISTINCT FROM shipments.{name}, '{name}', NULL)"
    for name in SHIPMENT_COLUMN_NAMES
)

EXTRACT_VS_LOADED_DIFF = f"""
WITH {VALIDATION_CTE}
SELECT shipment_id, 'changed' AS change_type, concat_ws(',', {_DIFF_EXPRESSIONS}) AS changed_columns
FROM valid JOIN shipments USING (shipment_id) WHERE changed_columns <> ''
UNION ALL
SELECT shipment_id, 'added', NULL FROM valid ANTI JOIN shipments USING (shipment_id)
UNION ALL
SELECT shipment_id, 'removed', NULL FROM shipments ANTI JOIN valid USING (shipment_id)
"""
