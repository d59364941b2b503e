"""DuckDB reference queries for the jobs in `daily_batch`."""

from quaywatch.plans.ingest_sql import QUARANTINE_GATE
from quaywatch.plans.lifecycle_sql import PLANNED_MILESTONES
from quaywatch.plans.loads_sql import LOAD_SHIPMENTS
from quaywatch.plans.metrics_sql import HEADLINE_KPIS
from quaywatch.plans.quality_sql import QUALITY_CHECK_RUN
from quaywatch.plans.shared_sql import RUN_TS
from quaywatch.plans.star_sql import STAR_TEST_SUITE

# These CTEs shadow the loaded tables with the batch's valid extract rows and their milestones.
_RUN_CTE = f"""
gate AS ({QUARANTINE_GATE}),
shipments AS ({LOAD_SHIPMENTS}),
shipment_status_history AS ({PLANNED_MILESTONES}),
written AS (
    SELECT true AS passed, count(*) AS staged_rows, 7 * count(DISTINCT part_name) AS forecast_rows,
           (SELECT count(*) FROM shipment_status_history) AS event_rows,
           (SELECT count(*) FROM inventory_snapshots) AS inventory_rows
    FROM shipments
)"""

DAILY_BATCH_SUMMARY = f"""
WITH {_RUN_CTE}, outcome AS (
    SELECT true AS passed, *,
           (SELECT count(*) FROM ({STAR_TEST_SUITE}) WHERE failures > 0) AS failed_tests,
           (SELECT count(*) FROM ({QUALITY_CHECK_RUN})) AS findings
    FROM ({HEADLINE_KPIS})
)
SELECT {RUN_TS}::DATE AS run_date, passed AS gate_passed, total_rows AS raw_rows, staged_rows,
       quarantined_rows, event_rows, inventory_rows, failed_tests, forecast_rows, findings,
       otif_pct, avg_lead_time_days, delay_rate_pct, stockout_rate_pct
FROM gate LEFT JOIN written USING (passed) LEFT JOIN outcome USING (passed)
"""

DAILY_BATCH_TABLE_SIZES = f"""
WITH {_RUN_CTE}, sizes AS (
    SELECT quarantined_rows AS quarantine,
           coalesce(staged_rows, 0) AS shipments,
           coalesce(staged_rows, 0) AS fact_shipments,
           coalesce(event_rows, 0) AS shipment_status_history,
           coalesce(inventory_rows, 0) AS inventory_snapshots,
           coalesce(forecast_rows, 0) AS demand_forecast,
           (SELECT count(*) FROM quality_history) + if(passed, 1, 0) AS quality_history,
           (SELECT count(*) FROM run_reports) + if(passed, 2, 0) AS run_reports
    FROM gate LEFT JOIN written USING (passed)
)
SELECT * FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count)
"""
