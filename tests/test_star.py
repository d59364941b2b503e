"""Tests for the star schema, its data tests and the metrics, using hand-computed results."""

import pytest

from quaywatch import schemas
from quaywatch.operators import data_tests
from quaywatch.operators.data_tests import ColumnTests
from quaywatch.plans import metrics, star
from quaywatch.plans.star_sql import FACT_INVENTORY_SNAPSHOT
from quaywatch.sources.warehouse import PARTITION_FACTS_SETTING
from tests.builders import day, create_df, shipment, write_inputs
from tests.comparing import assert_matches_sql, assert_rows_equal

COLUMNS = ("carrier_name", "part_name", "status", "actual_delivery_date", "cost")
SHIPMENTS = {
    "s1": ("C1", "P1", "delivered", day(5), 10.0),
    "s2": ("C1", "P1", "delivered", day(6), 20.0),
    "s3": ("C1", "P2", "delivered", None, 30.0),
    "s4": ("C2", "P2", "delayed", None, 40.0),
    "s5": ("C2", "P2", "in_transit", day(3), 50.0),
    "s6": (None, "P1", "delivered", day(4), 60.0),
}
INVENTORY_SNAPSHOTS = [
    ("2024-01-01", "P1", "W1", 0),
    ("2024-01-01", "P2", "W1", 0),
    ("2024-01-02", "P1", "W1", 5),
    ("2024-01-02", "P3", "W1", 0),
    ("2024-01-02", "P3", "W9", None),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_inputs(
        tmp_path,
        shipments=[
            shipment(id_, **dict(zip(COLUMNS, row))) for id_, row in SHIPMENTS.items()
        ],
        inventory_snapshots=INVENTORY_SNAPSHOTS,
        shipment_status_history=[("s1", "created", "2024-01-01T00:00:00", 0)],
    )


def test_headline_kpis(spark, data_dir):
    assert_rows_equal(metrics.headline_kpis(spark, data_dir), [(50.0, 3.5, 16.7, 33.3)])


def test_carrier_without_deliveries_ranks_last(spark, data_dir):
    expected = [("C1", 33.3, 20.0, 0.0, 1), ("C2", None, 45.0, 50.0, 2)]
    assert_rows_equal(metrics.carrier_scorecard(spark, data_dir), expected)


def test_rebuild_replaces_marts_and_views(spark, small_dir, data_dir, warehouse):
    star.build_star_schema(spark, small_dir, warehouse.root)
    assert_rows_equal(
        star.build_star_schema(spark, data_dir, warehouse.root),
        [
            ("dim_carrier", 3, 1),
            ("dim_warehouse", 1, 0),
            ("dim_part", 3, 0),
            ("dim_date", 1826, 0),
            ("fact_shipments", 6, 1),
            ("fact_inventory_snapshot", 5, 1),
            ("fact_shipment_status_history", 1, 0),
        ],
    )
    on_time_df = spark.sql("SELECT shipment_id FROM stg_shipments WHERE is_on_time")
    assert_rows_equal(on_time_df, [("s1",), ("s6",)])
    assert spark.table("stg_inventory_snapshots").schema == schemas.INVENTORY
    assert spark.table("stg_status_history").schema == schemas.STATUS_HISTORY


def test_fact_tables_can_be_partitioned_by_date(
    spark, awkward_dir, data_dir, tmp_path, configure
):
    configure({PARTITION_FACTS_SETTING: "true"})
    for input_dir in (awkward_dir, data_dir):
        fact_df = star.fact_inventory_snapshot(spark, input_dir, tmp_path)
        assert_matches_sql(fact_df, FACT_INVENTORY_SNAPSHOT, input_dir)
    partitions = sorted(
        path.name for path in tmp_path.glob("marts/fact_inventory_snapshot/*=*")
    )
    assert partitions == ["snapshot_date=2024-01-01", "snapshot_date=2024-01-02"]


def test_strict_build_fails_after_recording_all_test_results(
    spark, data_dir, warehouse
):
    with pytest.raises(star.BuildFailed, match="5 data test"):
        star.star_test_suite(spark, data_dir, warehouse.root, strict=True)
    results_df = warehouse.test_results.read()
    assert results_df.count() == 35
    assert_rows_equal(
        results_df.filter("NOT passed").drop("passed"),
        [
            ("dim_carrier", "carrier_key", "not_null", 1),
            ("fact_shipments", "carrier_key", "not_null", 1),
            ("fact_inventory_snapshot", "warehouse_key", "not_null", 1),
            ("fact_inventory_snapshot", "warehouse_inventory", "not_null", 1),
            ("stg_inventory_snapshots", "warehouse_inventory", "not_null", 1),
        ],
    )


def test_suite_failure_counts_match_individual_checks(spark):
    keys = {
        "top": ["a", "a", None],
        "middle": [*"aabbbcd", None, None],
        "bottom": [*"bdxx", None],
    }
    models = {
        name: create_df(spark, "key string", [(key,) for key in keys[name]])
        for name in keys
    }
    top_df, middle_df, bottom_df = models.values()
    suite = [
        ColumnTests(
            "middle", "key", not_null=True, unique=True, accepted=["a"], parent="top"
        ),
        ColumnTests("bottom", "key", parent="middle"),
    ]
    violations = {
        ("middle", "not_null", 2): data_tests.check_not_null(middle_df, ["key"]),
        ("middle", "unique", 2): data_tests.check_unique(middle_df, "key"),
        ("middle", "accepted_values", 3): data_tests.check_accepted_values(
            middle_df, "key", ["a"]
        ),
        ("middle", "relationships", 5): data_tests.check_relationships(
            middle_df, "key", top_df
        ),
        ("bottom", "relationships", 2): data_tests.check_relationships(
            bottom_df, "key", middle_df
        ),
    }
    results_df = data_tests.check_suite(models, suite)
    assert_rows_equal(
        results_df.select("model", "test_name", "failures"), list(violations)
    )
    assert [df.count() for df in violations.values()] == [
        count for *_, count in violations
    ]
