"""Shipment table profiling and drift detection between consecutive periods.

Runs, feed batches and drills share the same checks. Each is first reduced to *measures*, rows of
(period, kind, subject, value) holding its row count, its null rates, and one row per distinct
status and per column.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    bround,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    desc,
    explode,
    explode_outer,
    format_string,
    from_json,
    grouping,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_divide,
    when,
    zeroifnull,
)

from quaywatch.functions.clock import timestamp_ntz_literal
from quaywatch.functions.text import format_quoted_list
from quaywatch.operators import feed
from quaywatch.operators.relational import union_all
from quaywatch.schemas import SHIPMENTS
from quaywatch.scratch import materialize

MONITORED_COLUMNS = ("part_name", "carrier_name", "warehouse_id")
MAX_ROW_CHANGE_PCT = 20
MAX_NULL_RATE_INCREASE = 0.02

# Finding messages: two numeric format strings, and four prefixes followed by a list of names.
ROW_COUNT_MESSAGE = "Row count changed %+.1f%% vs previous run (%d -> %d)"
NULL_RATE_MESSAGE = "Null rate for '%s' rose from %.1f%% to %.1f%%"
LIST_MESSAGES = {
    "new_status": "New status value(s) seen: ",
    "columns_gone": "Column(s) disappeared since last run: ",
    "columns_added": "New column(s) appeared since last run: ",
    "expected_missing": "Expected column(s) missing from schema: ",
}


def profile_table(
    df: DataFrame,
    run_ts: datetime,
    monitored_columns: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Compute a one-row profile for the quality history in a single scan.

    Missing monitored columns are skipped so that they can be reported instead of causing an error.
    """
    column_names = sorted(name.lower() for name in df.columns)
    map_args = [
        expr
        for name in monitored_columns
        if name in column_names
        for expr in (lit(name), try_divide(count_if(isnull(name)), count("*")))
    ]
    null_rates = transform_values(
        create_map(*map_args).cast("map<string,double>"),
        lambda _, rate: zeroifnull(rate),
    )
    status = col("status") if "status" in column_names else lit(None).cast("string")
    return df.agg(
        timestamp_ntz_literal(run_ts).alias("run_ts"),
        count("*").alias("row_count"),
        to_json(null_rates).alias("null_rates"),
        to_json(sort_array(collect_set(status))).alias("distinct_statuses"),
        to_json(lit(column_names)).alias("column_names"),
    )


def decode_profiles(profiles: DataFrame) -> DataFrame:
    """Parse the JSON columns of the quality history into a map and two arrays."""
    return profiles.withColumns(
        {
            "null_rates": from_json("null_rates", "map<string,double>"),
            "distinct_statuses": from_json("distinct_statuses", "array<string>"),
            "column_names": from_json("column_names", "array<string>"),
        }
    )


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Flatten profiles to one column per null rate, with arrays as comma-separated strings."""
    rates = (
        col("null_rates")[name].alias(f"{name}_null_rate") for name in MONITORED_COLUMNS
    )
    lists = (
        array_join(name, ",").alias(name)
        for name in ("distinct_statuses", "column_names")
    )
    return decode_profiles(profiles).select("run_ts", "row_count", *rates, *lists)


def get_previous_profile(history: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the latest profile strictly before `run_ts`, if any."""
    earlier = history.filter(col("run_ts") < timestamp_ntz_literal(run_ts))
    return earlier.orderBy(desc("run_ts")).limit(1)


def _measure_struct(kind: str, subject: Column, value: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        subject.alias("subject"),
        value.cast("double").alias("value"),
    )


def _presence_measures(kind: str, subjects: Column | str) -> Column:
    return transform(subjects, lambda subject: _measure_struct(kind, subject, lit(1)))


def extract_profile_measures(
    profiles: DataFrame, period_column: str = "run_ts"
) -> DataFrame:
    """Unpivot stored profiles into measures keyed by `period_column`. Missing null rates are 0."""
    rates = {name: zeroifnull(col("null_rates")[name]) for name in MONITORED_COLUMNS}
    numeric_measures = array(
        _measure_struct("rows", lit("rows"), col("row_count")),
        *(_measure_struct("nulls", lit(name), rate) for name, rate in rates.items()),
    )
    measures = concat(
        numeric_measures,
        _presence_measures("status", "distinct_statuses"),
        _presence_measures("column", "column_names"),
    )
    return decode_profiles(profiles).select(
        col(period_column).alias("period"), inline(measures)
    )


def pair_with_previous_period(
    df: DataFrame, period_column: str = "period"
) -> DataFrame:
    """Return one row per period (run or day), with the preceding period as its `baseline`."""
    periods = df.select(col(period_column).alias("period")).distinct()
    return periods.withColumn("baseline", lag("period").over(Window.orderBy("period")))


def _join_baseline_measures(
    measures: DataFrame, period_pairs: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Return the current value, baseline value and `required` flag per period and measure."""
    current = period_pairs.join(
        measures.withColumnRenamed("value", "current_value"), "period"
    )
    previous = measures.withColumnsRenamed(
        {"period": "baseline", "value": "previous_value"}
    )
    required = period_pairs.select(
        "*",
        lit("column").alias("kind"),
        explode(lit(list(expected_columns)).cast("array<string>")).alias("subject"),
        lit(True).alias("required"),
    )
    combined = union_all(
        [current, period_pairs.join(previous, "baseline"), required], fill_missing=True
    )
    return combined.groupBy("period", "baseline", "kind", "subject").agg(
        *(
            F.max(name).alias(name)
            for name in ("previous_value", "current_value", "required")
        )
    )


def detect_drift(
    measures: DataFrame,
    period_pairs: DataFrame,
    expected_columns: Sequence[str] = tuple(SHIPMENTS.names),
    max_row_change_pct: float = MAX_ROW_CHANGE_PCT,
    max_null_rate_increase: float = MAX_NULL_RATE_INCREASE,
) -> DataFrame:
    """Compare each period with its baseline, returning one row per failed check and subject.

    A period without a baseline is only checked for its `expected_columns`.
    """
    previous = col("previous_value")
    current = col("current_value")
    kind = col("kind")
    exceeds_row_limit = (previous != 0) & (
        F.abs(current - previous) * 100 > F.abs(previous) * max_row_change_pct
    )
    exceeds_null_limit = current - previous > max_null_rate_increase
    is_new = previous.isNull() & current.isNotNull()
    baseline_checks = {
        "row_count": (kind == "rows") & exceeds_row_limit,
        "null_rate": (kind == "nulls") & exceeds_null_limit,
        "new_status": (kind == "status") & is_new,
        "columns_added": (kind == "column") & is_new,
        "columns_gone": (kind == "column") & previous.isNotNull() & current.isNull(),
    }
    failed_checks = array(
        *(
            when(isnotnull("baseline") & condition, name)
            for name, condition in baseline_checks.items()
        ),
        when(col("required") & current.isNull(), "expected_missing"),
    )
    return _join_baseline_measures(measures, period_pairs, expected_columns).select(
        "period",
        explode(array_compact(failed_checks)).alias("check_name"),
        "subject",
        previous,
        current,
    )


def detect_historical_drift(history: DataFrame) -> DataFrame:
    """Detect drift between consecutive runs in the quality history."""
    drift = detect_drift(
        extract_profile_measures(history), pair_with_previous_period(history, "run_ts")
    )
    is_numeric = ~col("check_name").isin(*LIST_MESSAGES)
    values = (
        when(is_numeric, col(n)).alias(n) for n in ("previous_value", "current_value")
    )
    return drift.select(col("period").alias("run_ts"), "check_name", "subject", *values)


def describe_drift(drift: DataFrame) -> DataFrame:
    """Format a single period's drift as rows of `check_name` and `message`."""
    check = col("check_name")
    previous = col("previous_value")
    current = col("current_value")
    null_rate_column = when(check == "null_rate", col("subject")).alias("column")
    grouped = drift.groupBy(check, null_rate_column).agg(
        collect_list("subject").alias("subjects"),
        F.max(previous).alias("previous_value"),
        F.max(current).alias("current_value"),
    )
    change_pct = bround(try_divide((current - previous) * 100, previous), 1)
    message = when(
        check == "row_count",
        format_string(
            ROW_COUNT_MESSAGE, change_pct, previous.cast("long"), current.cast("long")
        ),
    ).when(
        check == "null_rate",
        format_string(
            NULL_RATE_MESSAGE,
            "column",
            bround(previous, 3) * 100,
            bround(current, 3) * 100,
        ),
    )
    for name, prefix in LIST_MESSAGES.items():
        message = message.when(
            check == name, concat(lit(prefix), format_quoted_list(col("subjects")))
        )
    return grouped.select(check, message.alias("message"))


def get_quality_findings(
    profile: DataFrame, history: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return findings for the profile at `run_ts`. A rerun is never compared with itself."""
    drift = detect_historical_drift(
        get_previous_profile(history, run_ts).unionByName(profile)
    )
    return describe_drift(drift.filter(col("run_ts") == timestamp_ntz_literal(run_ts)))


def _detect_batch_drift(
    measures: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    # Materialize the measures: they are small and read three times, and parsing dominates the cost.
    measures = materialize(measures)
    drift = detect_drift(
        measures.dropna(), pair_with_previous_period(measures), expected_columns
    )
    return drift.withColumnRenamed("period", "batch_date")


def detect_feed_drift(lines: DataFrame) -> DataFrame:
    """Detect row count, null rate and status drift between consecutive feed batches."""
    fields = feed.with_payload_fields(lines).select(
        col("batch_date").alias("period"),
        *feed.field_texts(["status", *MONITORED_COLUMNS]),
    )
    # Grouping sets compute the per-batch and per-status statistics in a single pass.
    stats = fields.groupingSets(
        [["period"], ["period", "status"]], "period", "status"
    ).agg(
        (grouping("status") == 1).alias("whole_batch"),
        count("*").alias("lines"),
        *(avg(isnull(name).cast("int")).alias(name) for name in MONITORED_COLUMNS),
    )
    batch_measures = array(
        _measure_struct("rows", lit("rows"), col("lines")),
        *(_measure_struct("nulls", lit(name), col(name)) for name in MONITORED_COLUMNS),
    )
    status_measures = array(_measure_struct("status", col("status"), col("lines")))
    measures = when(col("whole_batch"), batch_measures).otherwise(status_measures)
    drift = _detect_batch_drift(
        stats.select("period", inline(measures)), expected_columns=()
    )
    return drift.fillna({"previous_value": 0})


def feed_schema_drift(lines: DataFrame) -> DataFrame:
    """Detect added, removed and missing expected fields in each feed batch."""
    # The outer explode preserves batches in which no line has any fields.
    field_names = feed.with_payload_fields(lines).select(
        col("batch_date").alias("period"), explode_outer("field_names").alias("subject")
    )
    measures = field_names.distinct().withColumns(
        {"kind": lit("column"), "value": lit(1.0)}
    )
    return _detect_batch_drift(measures, SHIPMENTS.names).select(
        "batch_date",
        "check_name",
        col("subject").alias("column_name"),
        (col("check_name") != "columns_added").alias("destructive"),
    )
