"""Shipment lifecycle: planned milestones, transition durations and scan log audits.

Throughout this module, `scans` is the scan log with parsed timestamps.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quaywatch.domain import DELAYED, DELIVERED, SEED, STAGES
from quaywatch.functions import clock
from quaywatch.functions.hashing import uniform_integer
from quaywatch.functions.numeric import rounded_ratio
from quaywatch.operators.ordered_groups import Groups, nulls_last, apply_per_group
from quaywatch.operators.star import delivery_day

EVENT_ORDER = ("event_sequence", "event_ts", "event_status")
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
TRANSITION_SEPARATOR = " -> "

# The transitions of a shipment with a complete, correctly ordered scan history.
EXPECTED_TRANSITIONS = [TRANSITION_SEPARATOR.join(pair) for pair in pairwise(STAGES)]


def expected_stage() -> Column:
    """Return the latest stage implied by a shipment's status."""
    status = col("status")
    return (
        when(status == DELIVERED, "delivered")
        .when(status == DELAYED, "shipped")
        .otherwise("out_for_delivery")
    )


def expand_lifecycle(
    shipments: DataFrame, jitter_hours: int = 2, seed: int = SEED
) -> DataFrame:
    """Generate one milestone per shipment and stage reached, evenly spaced from order to delivery.

    An undelivered shipment's milestones end on its promised date. `event_ts` is `planned_ts` plus
    deterministic jitter. Jitter of up to 2 hours cannot reorder the stages.
    """
    end_date = coalesce(delivery_day(), "promised_delivery_date")
    timelines = shipments.select(
        "shipment_id",
        "order_date",
        greatest(datediff(end_date, "order_date"), lit(1)).cast("long").alias("days"),
        (array_position(lit(list(STAGES)), expected_stage()).cast("int") - 1).alias(
            "legs"
        ),
    )
    stages_reached = F.slice(lit(list(STAGES)), 1, col("legs") + 1)
    events = timelines.select(
        "*", posexplode(stages_reached).alias("event_sequence", "event_status")
    )

    leg_seconds = call_function("div", col("days") * clock.SECONDS_PER_DAY, col("legs"))
    planned_offset = col("event_sequence") * leg_seconds
    max_jitter = jitter_hours * clock.SECONDS_PER_HOUR
    jitter = uniform_integer(
        seed, "jitter", struct("shipment_id", "event_sequence"), -max_jitter, max_jitter
    )
    return events.select(
        "shipment_id",
        "event_sequence",
        "event_status",
        clock.timestamp_from_day_offset(col("order_date"), planned_offset).alias(
            "planned_ts"
        ),
        clock.timestamp_from_day_offset(
            col("order_date"), planned_offset + jitter
        ).alias("event_ts"),
    )


def next_event(scans: DataFrame) -> DataFrame:
    """Add the status and timestamp of the next scan within each shipment, by sequence number."""
    sort_keys = nulls_last(*EVENT_ORDER)
    scan = struct("event_status", "event_ts")
    with_next_scan = apply_per_group(
        scans.select("shipment_id", *EVENT_ORDER),
        ["shipment_id"],
        lambda df, groups: groups.with_next(groups.gather(df), sort_keys, "next", scan),
    )
    return with_next_scan.select(
        "shipment_id",
        "event_sequence",
        "event_status",
        "event_ts",
        col("next.event_status").alias("next_status"),
        col("next.event_ts").alias("next_ts"),
    )


def _build_transitions(scans: DataFrame) -> DataFrame:
    label = concat("event_status", lit(TRANSITION_SEPARATOR), "next_status")
    return (
        next_event(scans).filter(isnotnull("next_ts")).withColumn("transition", label)
    )


def compute_transition_hours(scans: DataFrame) -> DataFrame:
    """Compute the mean duration of each status transition, in hour boundaries crossed."""
    hours = clock.count_hour_boundaries(col("event_ts"), col("next_ts"))
    transitions = _build_transitions(scans).withColumn("hours", hours)
    return transitions.groupBy("transition").agg(
        F.count("*").alias("pairs"),
        rounded_ratio(F.sum("hours"), F.count("hours")).alias("avg_hours"),
    )


def compute_transition_percentiles(
    scans: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of elapsed hours per transition, with rank error up to 1 / accuracy."""
    hours = clock.hours_elapsed(col("event_ts"), col("next_ts"))
    transitions = _build_transitions(scans).dropna(subset=["transition", "event_ts"])
    stats = transitions.groupBy("transition").agg(
        F.count("*").alias("pairs"),
        percentile_approx(hours, list(QUANTILES.values()), accuracy).alias("quantiles"),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return stats.select("transition", "pairs", *quantiles)


def stage_bottlenecks(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rank transitions between adjacent stages by mean hours per warehouse, slowest first."""
    scan_hours = scans.filter(col("event_status").isin(*STAGES)).select(
        "shipment_id", "event_status", clock.epoch_hours(col("event_ts")).alias("hour")
    )
    first_scan_hours = scan_hours.groupBy("shipment_id").agg(
        *(F.min(when(col("event_status") == s, col("hour"))).alias(s) for s in STAGES)
    )
    shipment_warehouses = shipments.select("shipment_id", "warehouse_id").dropna()
    durations = array(*(col(end) - col(start) for start, end in pairwise(STAGES)))
    transitions = first_scan_hours.join(shipment_warehouses, "shipment_id").select(
        "warehouse_id", posexplode(durations).alias("leg", "hours")
    )
    avg_durations = (
        transitions.filter(isnotnull("hours"))
        .groupBy("warehouse_id", "leg")
        .agg(F.count("*").alias("shipment_count"), avg("hours").alias("avg_hours"))
    )
    rank_window = Window.partitionBy("warehouse_id").orderBy(desc("avg_hours"), "leg")
    return avg_durations.select(
        "warehouse_id",
        lit(EXPECTED_TRANSITIONS)[col("leg")].alias("transition"),
        "shipment_count",
        "avg_hours",
        row_number().over(rank_window).alias("position"),
    )


def _audit_events(scans: DataFrame, groups: Groups) -> DataFrame:
    step = when(col("event_sequence") >= 0, col("event_sequence").cast("long"))
    steps = (
        groups.gather(scans)
        .groupBy("shipment_id", step.alias("step"))
        .agg(
            F.count("*").alias("scans"),
            count_if(isnull("event_ts")).alias("untimed"),
            F.min(when(step.isNotNull(), col("event_ts"))).alias("step_ts"),
        )
    )
    sort_keys = [isnull("step_ts"), "step"]
    with_previous_ts = groups.with_previous(
        steps, sort_keys, "lower_ts", col("step_ts")
    )

    anomaly_counts = {
        "missing_steps": zeroifnull(F.max("step") + 1 - F.count("step")),
        "repeated_steps": count_if(isnotnull("step") & (col("scans") > 1)),
        "backward_steps": count_if(col("step_ts") < col("lower_ts")),
        "untimed_events": F.sum("untimed"),
    }
    audited = with_previous_ts.groupBy("shipment_id").agg(
        F.sum("scans").alias("event_count"),
        *(count.alias(name) for name, count in anomaly_counts.items()),
    )
    return audited.filter(greatest(*anomaly_counts) > 0)


def audit_scans(scans: DataFrame) -> DataFrame:
    """Find shipments with sequence gaps or duplicates, or with out-of-order or null timestamps."""
    return apply_per_group(
        scans.filter(isnotnull("shipment_id")), ["shipment_id"], _audit_events
    )


def reconcile_status(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Find shipments whose highest-sequence scan is missing or inconsistent with their status."""
    valid_scans = scans.select("shipment_id", "event_sequence", "event_status").dropna()
    last_stages = valid_scans.groupBy("shipment_id").agg(
        F.max(struct("event_sequence", "event_status"))["event_status"].alias(
            "last_stage"
        )
    )
    expected = shipments.select(
        "shipment_id", "status", expected_stage().alias("expected_stage")
    )
    joined = expected.join(last_stages, "shipment_id", "left")
    return joined.filter(~col("last_stage").eqNullSafe(col("expected_stage")))
