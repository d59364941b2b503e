"""DuckDB reference queries for the jobs in `reports`."""

from quaywatch.plans.demand_sql import FORECAST_TOTALS
from quaywatch.plans.metrics_sql import HEADLINE_KPIS, SUPPLY_CHAIN_METRICS

LATEST_REPORTS = """
SELECT report_type, run_ts, content FROM run_reports
QUALIFY row_number() OVER (
    PARTITION BY report_type ORDER BY run_ts DESC, content DESC NULLS LAST
) = 1
"""

REPORT_HISTORY = """
SELECT row_number() OVER (ORDER BY run_ts DESC, content DESC NULLS LAST)::INTEGER AS position,
       run_ts, content
FROM run_reports WHERE report_type = 'quality' QUALIFY position <= 10
"""

# Omits the `report` column because its wording is not fixed.
METRIC_HIGHLIGHTS = f"""
WITH figures AS (
    FROM ({SUPPLY_CHAIN_METRICS})
    UNION ALL
    SELECT 'change', part_name, next_7_day_total - previous_total FROM ({FORECAST_TOTALS})
), wanted (highlight, metric, direction) AS (
    VALUES ('worst_carrier_otif', 'carrier_otif_pct', 1),
           ('highest_carrier_cost', 'carrier_avg_cost', -1),
           ('highest_carrier_delay', 'carrier_delay_rate_pct', -1),
           ('slowest_transition', 'transition_avg_hours', -1),
           ('stockout_rate', 'stockout_rate_pct', -1),
           ('sharpest_forecast_change', 'change', NULL)
)
SELECT highlight, subject, metric_value FROM wanted JOIN figures USING (metric)
WHERE subject IS NOT NULL AND isfinite(metric_value)
QUALIFY row_number() OVER (
    PARTITION BY highlight ORDER BY coalesce(direction * metric_value, -abs(metric_value)), subject
) = 1
"""

PUBLISH_DIGEST = f"""
WITH newest AS ({LATEST_REPORTS}), parts AS (
    SELECT *,
           'OTIF: ' || coalesce(printf('%.1f', otif_pct), 'None')
           || '% | Avg lead time: ' || coalesce(printf('%.1f', avg_lead_time_days), 'None')
           || 'd | Delay rate: ' || coalesce(printf('%.1f', delay_rate_pct), 'None')
           || '% | Stockout rate: ' || coalesce(printf('%.1f', stockout_rate_pct), 'None')
           || '%' AS headline,
           (SELECT content FROM newest WHERE report_type = 'quality') AS quality_report,
           (SELECT content FROM newest WHERE report_type = 'metrics') AS metrics_report
    FROM ({HEADLINE_KPIS})
)
SELECT *, concat_ws(chr(10) || chr(10),
                    'Daily shipment digest' || chr(10) || headline,
                    'Data quality' || chr(10) || quality_report,
                    'Supply chain' || chr(10) || metrics_report) AS digest
FROM parts
"""
