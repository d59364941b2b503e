"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts timestamps
near a daylight-saving transition. These helpers avoid time zone conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, unix_date

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def timestamp_from_day_offset(day: Column, seconds: Column) -> Column:
    """Return the timestamp `seconds` after the start of `day`."""
    return day.cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the hour."""
    return timestamp_from_day_offset(ts.cast("date"), hour(ts) * SECONDS_PER_HOUR)


def epoch_hours(ts: Column) -> Column:
    """Return the number of whole hours from the Unix epoch to `ts`."""
    return unix_date(ts.cast("date")).cast("long") * 24 + hour(ts)


def count_hour_boundaries(start: Column, end: Column) -> Column:
    """Count hour boundaries between two timestamps: 10:59 to 11:01 is 1, 11:01 to 11:59 is 0."""
    return epoch_hours(end) - epoch_hours(start)


def hours_elapsed(start: Column, end: Column) -> Column:
    """Return the signed duration from `start` to `end` in fractional hours."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_HOUR
