"""DuckDB reference queries for the jobs in `feed`."""

from quaywatch.plans.shared_sql import (
    SHIPMENT_COLUMNS,
    SHIPMENT_COLUMN_NAMES,
    TYPED_DATES,
    validation_reasons_sql,
)

_LAST_FIELDS = ", ".join(
    f"last(text ORDER BY place) FILTER (name = '{name}') AS {name}"
    for name in SHIPMENT_COLUMN_NAMES
)

PARSED_LINES_CTE = f"""
objects AS (
    SELECT line_id, batch_date, try_cast(payload AS JSON) AS object FROM shipment_feed
), listed AS (
    SELECT line_id, batch_date, json_keys(object) AS names, object ->> '$.*' AS texts
    FROM objects WHERE json_type(object) = 'OBJECT'
), fields AS (
    SELECT line_id, batch_date, generate_subscripts(names, 1) AS place, unnest(texts) AS text,
           translate(unnest(names), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name
    FROM listed
), texts AS (
    SELECT line_id, batch_date, {_LAST_FIELDS}
    FROM shipment_feed LEFT JOIN fields USING (line_id, batch_date)
    GROUP BY line_id, batch_date
), lines AS (
    SELECT * REPLACE (
        if(regexp_full_match(quantity, '[+-]?[0-9]+'), try_cast(quantity AS INTEGER), NULL)
            AS quantity,
        if(regexp_full_match(cost, '[+-]?[0-9]*[.]?[0-9]*'), try_cast(cost AS DOUBLE), NULL)
            AS cost,
        {TYPED_DATES}
    ) FROM texts
), batches AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS earlier_date
    FROM shipment_feed GROUP BY batch_date
)"""

LOAD_FEED_BY_NAME = (
    f"WITH {PARSED_LINES_CTE} SELECT line_id, batch_date, {SHIPMENT_COLUMNS} FROM lines"
)

BACKFILL_FEED_BATCHES = f"""
WITH {PARSED_LINES_CTE}, counted AS (
    SELECT *, count(shipment_id) OVER (PARTITION BY batch_date, shipment_id) AS copies FROM lines
), judged AS (
    SELECT batch_date, len({validation_reasons_sql("copies > 1")}) > 0 AS rejected FROM counted
)
SELECT batch_date, count(*) AS total_rows, count(*) FILTER (rejected) AS quarantined_rows,
       10 * quarantined_rows <= total_rows AS passed,
       if(passed, total_rows - quarantined_rows, 0) AS loaded_rows
FROM judged GROUP BY batch_date
"""

EVOLVE_FEED_SCHEMA = f"""
WITH {PARSED_LINES_CTE}, days AS (
    SELECT batch_date, count(DISTINCT line_id) AS line_count,
           count(DISTINCT name) FILTER (name IN {SHIPMENT_COLUMN_NAMES}) < {len(SHIPMENT_COLUMN_NAMES)} AS held
    FROM shipment_feed LEFT JOIN fields USING (line_id, batch_date) GROUP BY batch_date
), added AS (
    SELECT batch_date, name, last(text ORDER BY place) AS text
    FROM fields JOIN days USING (batch_date)
    WHERE NOT held AND name NOT IN {[*SHIPMENT_COLUMN_NAMES, "line_id", "batch_date"]}
    GROUP BY line_id, batch_date, name
), cells AS (
    FROM added
    UNION ALL
    FROM (
        UNPIVOT (SELECT batch_date, COLUMNS({SHIPMENT_COLUMN_NAMES})::VARCHAR FROM lines)
        ON {SHIPMENT_COLUMNS} INTO NAME name VALUE text
    )
), target AS (
    SELECT name, min(batch_date) AS added_on FROM added GROUP BY name
    UNION ALL
    SELECT unnest({SHIPMENT_COLUMN_NAMES}), NULL
)
SELECT batch_date, name AS column_name, held, added_on, if(held, 0, line_count) AS loaded_rows,
       count(text) FILTER (NOT held) AS filled_rows
FROM (FROM days, target) LEFT JOIN cells USING (batch_date, name)
GROUP BY ALL
"""

FEED_RESENT_SHIPMENTS = f"""
WITH {PARSED_LINES_CTE}
SELECT shipment_id, count(DISTINCT batch_date) AS batch_count, count(*) AS line_count,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM lines WHERE replace(shipment_id, ' ', '') <> '' GROUP BY shipment_id HAVING batch_count > 1
"""

FEED_DRIFT_FINDINGS = f"""
WITH {PARSED_LINES_CTE}, figures AS (
    UNPIVOT (
        SELECT batch_date, count(*)::DOUBLE AS "rows",
               count(*) FILTER (part_name IS NULL) / count(*) AS part_name,
               count(*) FILTER (carrier_name IS NULL) / count(*) AS carrier_name,
               count(*) FILTER (warehouse_id IS NULL) / count(*) AS warehouse_id
        FROM lines GROUP BY batch_date
    ) ON COLUMNS(* EXCLUDE (batch_date)) INTO NAME subject VALUE figure
), statuses AS (
    SELECT batch_date, status, count(*) AS lines FROM lines WHERE status IS NOT NULL GROUP BY ALL
)
SELECT b.batch_date, if(now.subject = 'rows', 'row_count', 'null_rate') AS check_name, now.subject,
       was.figure AS previous_value, now.figure AS current_value
FROM batches b
JOIN figures now ON now.batch_date = b.batch_date
JOIN figures was ON was.batch_date = b.earlier_date AND was.subject = now.subject
WHERE if(now.subject = 'rows', 5 * abs(now.figure - was.figure) > was.figure,
         now.figure - was.figure > 0.02::DOUBLE)
UNION ALL
SELECT b.batch_date, 'new_status', now.status, 0, now.lines
FROM batches b JOIN statuses now ON now.batch_date = b.batch_date
WHERE b.earlier_date IS NOT NULL
  AND now.status NOT IN (SELECT status FROM statuses WHERE batch_date = b.earlier_date)
"""

FEED_MIX_DRIFT = f"""
WITH {PARSED_LINES_CTE}, cells AS (
    SELECT batch_date AS day,
           unnest(['status', 'part_name', 'carrier_name', 'warehouse_id']) AS column_name,
           unnest([status, part_name, carrier_name, warehouse_id]) AS text
    FROM lines
), tallies AS (
    SELECT batch_date, column_name, text,
           count(*) FILTER (day = batch_date) AS now, count(*) FILTER (day = earlier_date) AS was
    FROM batches JOIN cells ON day BETWEEN earlier_date AND batch_date GROUP BY ALL
), changes AS (
    SELECT *, sum(now) OVER whole AS all_now, sum(was) OVER whole AS all_was,
           now * all_was - was * all_now AS gap, all_now * all_was AS scale
    FROM tallies WINDOW whole AS (PARTITION BY batch_date, column_name)
)
SELECT batch_date, column_name, sum(abs(gap)) / (2 * scale) AS moved_share,
       moved_share > 0.05 AND sum(gap * gap / (now + was)) / scale
           > count(*) - 1 + 2 * sqrt((count(*) - 1) * ln(1000)) + 2 * ln(1000) AS drifted,
       first(text ORDER BY abs(gap) DESC, text NULLS FIRST) AS top_value,
       first(gap ORDER BY abs(gap) DESC, text NULLS FIRST) / scale AS top_change
FROM changes GROUP BY batch_date, column_name, scale
"""

FEED_SCHEMA_DRIFT = f"""
WITH {PARSED_LINES_CTE}, names AS (
    SELECT DISTINCT batch_date, name FROM fields
), inherited AS (
    SELECT b.batch_date, name FROM batches b JOIN names ON names.batch_date = b.earlier_date
), expected AS (
    SELECT batch_date, unnest({SHIPMENT_COLUMN_NAMES}) AS name FROM batches
)
SELECT batch_date, 'columns_added' AS check_name, name AS column_name, false AS destructive
FROM (FROM names EXCEPT FROM inherited) WHERE batch_date > (SELECT min(batch_date) FROM batches)
UNION ALL
SELECT batch_date, 'columns_gone', name, true FROM (FROM inherited EXCEPT FROM names)
UNION ALL
SELECT batch_date, 'expected_missing', name, true FROM (FROM expected EXCEPT FROM names)
"""
