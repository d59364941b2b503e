"""Small examples with hand-computed results that check both the jobs and their reference SQL."""

import json
from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from quaywatch.registry import all_jobs
from tests.builders import day, shipment, write_inputs
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_inputs(tmp_path, **tables)
    )


def count(
    day_number: int, on_hand: int, part: str = "P1", warehouse: str = "W1"
) -> tuple:
    return day(day_number).isoformat(), part, warehouse, on_hand


def test_backlog_closes_on_delivery_and_is_overdue_after_promised_date(run):
    due_soon = {"order_date": day(2), "promised_delivery_date": day(3)}
    shipments = [
        shipment("closes", actual_delivery_date=day(3)),
        shipment("open", status="delayed", quantity=5, **due_soon),
        shipment("same day", warehouse_id=None, order_date=day(4)),
    ]
    assert_rows_equal(
        run("open_backlog_daily", shipments=shipments),
        [
            ("W1", day(1), 1, 10, 0),
            ("W1", day(2), 2, 15, 0),
            ("W1", day(3), 1, 5, 0),
            ("W1", day(4), 1, 5, 1),
        ],
    )


def test_cube_distinguishes_totals_from_null_carrier(run):
    undelivered = {"status": "delayed", "actual_delivery_date": None}
    null_carrier_row = shipment("b", carrier_name=None, cost=2.0, **undelivered)
    cube_df = run("kpi_cube", shipments=[shipment("a"), null_carrier_row])
    assert cube_df.count() == 12
    assert_rows_equal(
        cube_df.filter("rollup_level IN (0, 3, 5, 7)"),
        [
            (0, "C1", "W1", day(1), 1, 5.0, 100.0, 0.0, 3.0),
            (0, None, "W1", day(1), 1, 2.0, None, 100.0, None),
            (3, "C1", None, None, 1, 5.0, 100.0, 0.0, 3.0),
            (3, None, None, None, 1, 2.0, None, 100.0, None),
            (5, None, "W1", None, 2, 7.0, 100.0, 50.0, 3.0),
            (7, None, None, None, 2, 7.0, 100.0, 50.0, 3.0),
        ],
    )


def test_missing_daily_snapshot_ends_stockout_period(run):
    snapshots = [
        count(1, 0),
        count(2, 7),
        count(2, 0),
        count(4, 0),
        count(5, 0),
        count(5, -1),
    ]
    orders = [
        shipment("a"),
        shipment("b", order_date=day(2)),
        shipment("c", order_date=day(3)),
    ]
    assert_rows_equal(
        run("stockout_spells", inventory_snapshots=snapshots, shipments=orders),
        [("P1", "W1", day(1), day(2), 2, 2, 20), ("P1", "W1", day(4), day(4), 1, 0, 0)],
    )


def test_stockout_risk_flags_under_seven_days_of_cover(run):
    snapshots = [
        count(30, 4),
        count(30, -9, "P1", "W2"),
        count(30, 3, "idle"),
        count(29, 1, "old"),
    ]
    orders = [shipment(f"s{n}", order_date=day(n)) for n in (2, 3, 30, 31)]
    assert_rows_equal(
        run("stockout_risk", inventory_snapshots=snapshots, shipments=orders),
        [("P1", 4, 20, 5.6, True), ("idle", 3, 0, None, False)],
    )


def test_dense_grid_forward_fills_daily_minimum_inventory(run):
    snapshots = [count(1, 9), count(1, 6), count(3, 2, "P2")]
    assert_rows_equal(
        run("inventory_dense_grid", inventory_snapshots=snapshots),
        [
            (day(1), "P1", "W1", 6, 0),
            (day(2), "P1", "W1", 6, 1),
            (day(3), "P1", "W1", 6, 2),
            (day(3), "P2", "W1", 2, 0),
        ],
    )


def test_bottlenecks_count_hour_boundaries_from_earliest_scans(run):
    scans = [
        ("a", "created", "2024-01-01T10:59:00"),
        ("a", "picked", "2024-01-01T11:01:00"),
        ("a", "picked", "2024-01-01T20:00:00"),
        ("a", "packed", "2024-01-01T16:30:00"),
        ("b", "created", "2024-01-01T08:00:00"),
        ("b", "picked", "2024-01-01T10:00:00"),
        ("b", "shipped", "2024-01-09T10:00:00"),
    ]
    assert_rows_equal(
        run(
            "stage_bottlenecks",
            shipment_status_history=scans,
            shipments=map(shipment, "ab"),
        ),
        [("W1", "picked -> packed", 1, 5.0, 1), ("W1", "created -> picked", 2, 1.5, 2)],
    )


def test_recurring_status_starts_new_period(run):
    first_ts, second_ts, third_ts = (datetime(2024, 5, n) for n in (1, 2, 3))
    statuses = ["in_transit", "delivered", "delayed", "in_transit"]
    changes = zip([first_ts, second_ts, second_ts, third_ts], statuses)
    updates = [
        shipment("a", status=status, update_id=n, changed_at=ts, load_date=day(130))
        for n, (ts, status) in enumerate(changes)
    ]
    initial_rows = [shipment("a", status="in_transit")]
    assert_rows_equal(
        run(
            "shipment_status_periods", shipments=initial_rows, shipment_updates=updates
        ),
        [
            ("a", 1, "in_transit", None, second_ts, False),
            ("a", 2, "delayed", second_ts, third_ts, False),
            ("a", 3, "in_transit", third_ts, None, True),
        ],
    )


def test_fill_rates_use_only_deliveries_with_inventory_snapshots(run):
    shipments = [
        shipment("both"),
        shipment("late", actual_delivery_date=day(9)),
        shipment("short", quantity=11),
        shipment("short too", quantity=12),
        shipment("uncounted", part_name="P2"),
        shipment("undelivered", status="in_transit"),
    ]
    assert_rows_equal(
        run(
            "warehouse_fill_rates",
            shipments=shipments,
            inventory_snapshots=[count(1, 10)],
        ),
        [("W1", 5, 4, 75.0, 50.0, 25.0, 100.0)],
    )


def test_shipment_counts_as_resent_only_if_in_multiple_batches(run):
    records = [(1, "a"), (1, "a"), (3, "a"), (2, "b"), (2, "b"), (1, " "), (2, " ")]
    feed_rows = [
        (n, day(batch_day), json.dumps({"shipment_id": id_}))
        for n, (batch_day, id_) in enumerate(records)
    ]
    assert_rows_equal(
        run("feed_resent_shipments", shipment_feed=feed_rows),
        [("a", 2, 3, day(1), day(3))],
    )


def test_demand_pattern_thresholds_are_inclusive(run):
    demand_by_part = {
        "steady": [5, 5, 5, 5],
        "uneven": [3, 17, 3, 17],
        "rare": [4],
        "both": [1, 9],
    }
    orders = [
        shipment(f"{part}{n}", part_name=part, order_date=day(n), quantity=quantity)
        for part, quantities in demand_by_part.items()
        for n, quantity in enumerate(quantities, 1)
    ]
    assert_rows_equal(
        run("demand_patterns", shipments=orders),
        [
            ("steady", 4, 1.0, 0.0, "smooth"),
            ("uneven", 4, 1.0, 0.49, "erratic"),
            ("rare", 1, 4.0, 0.0, "intermittent"),
            ("both", 2, 2.0, 0.64, "lumpy"),
        ],
    )


def test_demand_variability_increases_reorder_point_at_same_mean(run):
    steady_orders = [shipment(f"a{n}", order_date=day(n)) for n in range(1, 70)]
    overrides = {"warehouse_id": "W2", "quantity": 20}
    variable_orders = [
        shipment(f"b{n}", order_date=day(n), **overrides) for n in range(1, 70, 2)
    ]
    snapshots = [
        count(60, 75),
        count(60, -3, "P1", "W2"),
        count(60, 3, "idle"),
        count(59, 0, "old"),
    ]
    reorder_df = run(
        "reorder_points",
        inventory_snapshots=snapshots,
        shipments=[*steady_orders, *variable_orders],
    )
    # A daily standard deviation of 10 requires 1.645 * 10 * sqrt(7) = 43.5 units of safety stock.
    assert_rows_equal(
        reorder_df.drop("safety_stock"),
        [
            ("P1", "W1", 75, 10.0, 70, 0),
            ("P1", "W2", 0, 10.0, 114, 114),
            ("idle", "W1", 3, 0.0, 0, 0),
        ],
    )


def test_distribution_shift_is_drift_only_if_statistically_significant(run):
    batches = {
        1: ["A"] * 50 + ["B"] * 50,
        3: ["A"] * 40 + ["B"] * 140 + [None] * 20,
        4: ["A", "B"],
    }
    records = [
        (batch_day, carrier)
        for batch_day, carriers in batches.items()
        for carrier in carriers
    ]
    feed_rows = [
        (n, day(batch_day), json.dumps({"carrier_name": name}))
        for n, (batch_day, name) in enumerate(records)
    ]
    assert_rows_equal(
        run("feed_mix_drift", shipment_feed=feed_rows).filter(
            "moved_share > 0 OR drifted"
        ),
        [
            (day(3), "carrier_name", 0.3, True, "A", -0.3),
            (day(4), "carrier_name", 0.3, False, "A", 0.3),
        ],
    )
