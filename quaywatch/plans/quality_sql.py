"""DuckDB reference queries for the jobs in `quality`."""

from quaywatch.plans.shared_sql import RUN_TS, SHIPMENT_COLUMN_NAMES

_MONITORED_COLUMNS = ["part_name", "carrier_name", "warehouse_id"]


def _null_rate(name: str) -> str:
    return (
        f"coalesce(count(*) FILTER ({name} IS NULL) / nullif(count(*), 0), 0) AS {name}"
    )


def _stored_null_rate(name: str) -> str:
    return f"coalesce((null_rates ->> '{name}')::DOUBLE, 0) AS {name}"


_CURRENT_PROFILE = f"""
SELECT {RUN_TS} AS run_ts, count(*) AS row_count, {", ".join(map(_null_rate, _MONITORED_COLUMNS))},
       coalesce(list(DISTINCT status) FILTER (status IS NOT NULL), []) AS statuses,
       (SELECT list(lower(column_name)) FROM (DESCRIBE shipments)) AS names
FROM shipments"""

_HISTORICAL_PROFILES = f"""
SELECT run_ts, row_count, {", ".join(map(_stored_null_rate, _MONITORED_COLUMNS))},
       from_json(distinct_statuses, '["VARCHAR"]') AS statuses,
       from_json(column_names, '["VARCHAR"]') AS names
FROM quality_history"""

_RATE_FINDINGS = " ".join(
    f"""UNION ALL SELECT run_ts, 'null_rate', '{name}', was.{name}, {name} FROM paired
    WHERE {name} - was.{name} > 0.02::DOUBLE""" for name in _MONITORED_COLUMNS
)

_LIST_FINDINGS = " ".join(
    f"""UNION ALL SELECT DISTINCT run_ts, '{check_name}', item, NULL, NULL
    FROM (SELECT *, unnest({items}) AS item FROM paired) WHERE NOT list_contains({reference_items}, item)"""
    for check_name, items, reference_items in [
        ("new_status", "statuses", "was.statuses"),
        ("columns_added", "names", "was.names"),
        ("columns_gone", "was.names", "names"),
        ("expected_missing", SHIPMENT_COLUMN_NAMES, "names"),
    ]
)

_DRIFT_CTE = f"""
paired AS (SELECT *, lag(profiles) OVER (ORDER BY run_ts) AS was FROM profiles),
drift AS (
    SELECT run_ts, 'row_count' AS check_name, 'rows' AS subject,
           was.row_count::DOUBLE AS previous_value, row_count::DOUBLE AS current_value
    FROM paired WHERE was.row_count <> 0 AND 5 * abs(row_count - was.row_count) > was.row_count
    {_RATE_FINDINGS} {_LIST_FINDINGS}
)"""

PROFILE_SHIPMENTS = f"""
SELECT run_ts, row_count, {", ".join(f"{name} AS {name}_null_rate" for name in _MONITORED_COLUMNS)},
       array_to_string(list_sort(statuses), ',') AS distinct_statuses,
       array_to_string(list_sort(names), ',') AS column_names
FROM ({_CURRENT_PROFILE})
"""

DRIFT_HISTORY_REPLAY = (
    f"WITH profiles AS ({_HISTORICAL_PROFILES}), {_DRIFT_CTE} SELECT * FROM drift"
)

QUALITY_CHECK_RUN = f"""
WITH profiles AS (
    ({_HISTORICAL_PROFILES} WHERE run_ts < {RUN_TS} ORDER BY run_ts DESC LIMIT 1) UNION ALL {_CURRENT_PROFILE}
), {_DRIFT_CTE}, today AS (
    SELECT * FROM drift WHERE run_ts = {RUN_TS}
)
SELECT check_name,
       printf('Row count changed %+.1f%% vs previous run (%d -> %d)',
              round_even(1000 * (current_value - previous_value) / previous_value, 0) / 10,
              previous_value::BIGINT, current_value::BIGINT) AS message
FROM today WHERE check_name = 'row_count'
UNION ALL
SELECT check_name,
       printf('Null rate for ''%s'' rose from %.1f%% to %.1f%%', subject,
              round_even(1000 * previous_value, 0) / 10, round_even(1000 * current_value, 0) / 10)
FROM today WHERE check_name = 'null_rate'
UNION ALL
SELECT check_name,
       CASE check_name WHEN 'new_status' THEN 'New status value(s) seen: '
                       WHEN 'columns_gone' THEN 'Column(s) disappeared since last run: '
                       WHEN 'columns_added' THEN 'New column(s) appeared since last run: '
                       ELSE 'Expected column(s) missing from schema: ' END
       || '[' || string_agg('''' || subject || '''', ', ' ORDER BY subject) || ']'
FROM today WHERE current_value IS NULL GROUP BY check_name
"""
