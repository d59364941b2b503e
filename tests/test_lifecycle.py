"""Tests for shipment milestones and status transition durations."""

from datetime import datetime, timedelta
from math import ceil, floor

import pytest

from quaywatch import schemas
from quaywatch.domain import STAGES
from quaywatch.operators import lifecycle
from quaywatch.plans import lifecycle as jobs
from quaywatch.plans.lifecycle_sql import PLANNED_MILESTONES, SORTED_TRANSITION_HOURS
from quaywatch.sources.inputs import read_input
from tests.builders import day, create_df, shipment
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb

MIDNIGHT = datetime(2024, 1, 1)


@pytest.mark.parametrize(
    ("status", "promised", "actual", "hours"),
    [
        ("delivered", day(5), day(6), [0, 24, 48, 72, 96, 120]),
        ("delivered", day(6), None, [0, 24, 48, 72, 96, 120]),
        ("delivered", day(3), day(1), [0, 4.8, 9.6, 14.4, 19.2, 24]),
        ("in_transit", day(5), day(9), [0, 24, 48, 72, 96]),
        ("delayed", day(4), None, [0, 24, 48, 72]),
        (None, day(3), None, [0, 12, 24, 36, 48]),
    ],
)
def test_milestones_are_evenly_spaced(spark, status, promised, actual, hours):
    row = shipment(
        "s", status=status, promised_delivery_date=promised, actual_delivery_date=actual
    )
    events_df = lifecycle.expand_lifecycle(
        create_df(spark, schemas.SHIPMENTS, [row]), jitter_hours=0
    )
    expected = [
        (stage, MIDNIGHT + timedelta(hours=offset))
        for stage, offset in zip(STAGES, hours)
    ]
    assert_rows_equal(events_df.select("event_status", "event_ts"), expected)


def test_planned_milestones_match_reference_sql(spark, awkward_dir):
    events_df = jobs.expand_lifecycle(spark, awkward_dir)
    assert_matches_sql(events_df.drop("event_ts"), PLANNED_MILESTONES, awkward_dir)


def test_staging_overwrites_history_and_returns_row_count(spark, warehouse):
    for status, expected_count in [("delivered", 6), ("delayed", 4)]:
        shipments_df = create_df(
            spark, schemas.SHIPMENTS, [shipment("s", status=status)]
        )
        assert jobs.stage_milestones(warehouse, shipments_df) == expected_count


def test_jitter_is_bounded_and_deterministic(spark, small_dir, configure):
    shipments_df = read_input(spark, small_dir, "shipments")
    events = lifecycle.expand_lifecycle(shipments_df).collect()
    jitter_hours = [
        (event.event_ts - event.planned_ts) / timedelta(hours=1) for event in events
    ]
    assert -2 <= min(jitter_hours) < -1.9 and 1.9 < max(jitter_hours) <= 2

    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_rows_equal(lifecycle.expand_lifecycle(shipments_df.repartition(5)), events)


def test_transitions_follow_sequence_despite_out_of_order_timestamps(spark):
    def make_event(shipment_id: str, stage_index: int, hour: int, minute: int) -> tuple:
        return (
            shipment_id,
            STAGES[stage_index],
            MIDNIGHT.replace(hour=hour, minute=minute),
            stage_index,
        )

    rows = [
        make_event("x", 0, 10, 59),
        make_event("x", 1, 11, 1),
        make_event("x", 2, 11, 59),
    ]
    rows += [make_event("y", 0, 10, 0), make_event("y", 1, 8, 0)]
    hours_df = lifecycle.compute_transition_hours(
        create_df(spark, schemas.STATUS_HISTORY, rows)
    )
    assert_rows_equal(
        hours_df, [("created -> picked", 2, -0.5), ("picked -> packed", 1, 0.0)]
    )


@pytest.mark.parametrize("inputs", ["medium_dir", "awkward_dir"])
def test_approx_percentile_rank_error_is_within_half_a_percent(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    exact_hours = dict(
        connect_duckdb(data_dir).execute(SORTED_TRANSITION_HOURS).fetchall()
    )
    estimates = jobs.approx_transition_percentiles(spark, data_dir).collect()
    assert {row.transition: row.pairs for row in estimates} == {
        k: len(v) for k, v in exact_hours.items()
    }
    for row in estimates:
        for name, quantile in lifecycle.QUANTILES.items():
            min_rank = max(1, floor((quantile - 0.005) * row.pairs))
            max_rank = min(row.pairs, ceil((quantile + 0.005) * row.pairs + 1))
            hours = exact_hours[row.transition]
            assert hours[min_rank - 1] - 1e-9 <= row[name] <= hours[max_rank - 1] + 1e-9
