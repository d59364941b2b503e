"""DuckDB reference queries for the jobs in `faults` that do not use random sampling."""

INJECT_NEW_STATUS = """
SELECT * REPLACE (if(row_number() OVER (ORDER BY shipment_id) <= 100, 'returned', status) AS status)
FROM shipments
"""

INJECT_SCHEMA_CHANGE = """
SELECT * EXCLUDE (carrier_name), NULL::VARCHAR AS tracking_pin FROM shipments
"""
