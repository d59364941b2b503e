"""DuckDB reference query for the job in `releases`."""

from quaywatch.plans.shared_sql import STAGE_NAMES, STATUS_NAMES
from quaywatch.plans.star_sql import BUILD_STAR_SCHEMA, STAR_TEST_SUITE

_BUILD_SUMMARY = f"""
SELECT model, row_count, (SELECT count(*) FROM ({STAR_TEST_SUITE}) WHERE NOT passed) AS failed
FROM ({BUILD_STAR_SCHEMA})"""

PUBLISH_TESTED_MARTS = f"""
WITH unscreened AS ({_BUILD_SUMMARY}), screened AS (
    WITH shipments AS (
        FROM main.shipments
        WHERE carrier_name || warehouse_id || part_name IS NOT NULL
          AND (status IS NULL OR status IN {STATUS_NAMES})
    ), inventory_snapshots AS (
        FROM main.inventory_snapshots SEMI JOIN shipments USING (warehouse_id)
        WHERE part_name IS NOT NULL AND warehouse_inventory IS NOT NULL
    ), shipment_status_history AS (
        FROM main.shipment_status_history SEMI JOIN shipments USING (shipment_id)
        WHERE event_status IN {STAGE_NAMES}
    ) {_BUILD_SUMMARY}
)
SELECT 'screened' AS build_name, model, failed AS failed_tests, failed = 0 AS published,
       row_count AS built_rows, row_count AS visible_rows
FROM screened
UNION ALL
SELECT 'unscreened', model, u.failed, u.failed = 0, u.row_count,
       if(u.failed = 0, u.row_count, s.row_count)
FROM unscreened u JOIN screened s USING (model)
"""
