"""DuckDB SQL for the expected output of the `feed` job after all input is processed."""

from quaywatch.plans.feed_sql import PARSED_LINES_CTE
from quaywatch.plans.shared_sql import validation_reasons_sql

STREAM_FEED_VALIDATION = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, batch_date, shipment_id,
       if(len(reasons) = 0, 'staged', 'quarantine') AS destination,
       array_to_string(reasons, '; ') AS reason
FROM (SELECT *, {validation_reasons_sql("false")} AS reasons FROM lines)
"""
