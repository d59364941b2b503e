"""DuckDB SQL equivalent of the `carriers` job's output after all input has been processed."""

from quaywatch.plans.shared_sql import (
    CURRENT_VERSIONS_CTE,
    DELAYED_COUNT,
    DELIVERED,
    ON_TIME_COUNT,
    OTIF_PCT,
)

STREAM_CARRIER_KPIS = f"""
WITH {CURRENT_VERSIONS_CTE}
SELECT carrier_name, count(*) AS shipment_count, {DELIVERED} AS delivered_count,
       {ON_TIME_COUNT} AS on_time_count, {DELAYED_COUNT} AS delayed_count, avg(cost) AS avg_cost,
       {OTIF_PCT} AS otif_pct
FROM current_versions WHERE carrier_name IS NOT NULL GROUP BY carrier_name
"""
