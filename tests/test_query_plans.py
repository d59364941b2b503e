"""Tests for physical plans: column and partition pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from quaywatch.operators import inventory, star
from quaywatch.operators.feed import parse_shipments
from quaywatch.registry import all_jobs
from quaywatch.sources.inputs import read_input
from tests.comparing import get_physical_plan

JOBS = all_jobs()


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stg_shipments", 0),
        ("approx_distinct_profile", 0),
        ("quarantine_gate", 0),
        ("carrier_scorecard", 1),
        ("next_status_event", 1),
        ("cost_outliers", 1),
        ("stock_at_order", 1),
        ("demand_smoothing", 2),
        ("forecast_recursive_linear", 2),
    ],
)
def test_shuffle_count(spark, small_dir, name, shuffles):
    assert (
        get_physical_plan(JOBS[name](spark, small_dir)).count(
            "Exchange hashpartitioning"
        )
        == shuffles
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("carrier_rolling_otif", "EqualTo(status,delivered)"),
        ("stockout_spells", "LessThanOrEqual(warehouse_inventory,0)"),
        ("inventory_null_rows", "IsNull(warehouse_inventory)"),
        ("report_history", "EqualTo(report_type,quality)"),
    ],
)
def test_predicates_are_pushed_down(spark, small_dir, name, pushed):
    assert pushed in get_physical_plan(JOBS[name](spark, small_dir))


def test_demand_features_prunes_unused_columns(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_physical_plan(JOBS["demand_features"](spark, small_dir)),
    )
    assert read_schemas == ["struct<part_name:string,quantity:int,order_date:date>"]


def test_latest_snapshot_uses_distinct_dates_and_pushes_down_date_filter(
    spark, small_dir
):
    latest_df = JOBS["latest_inventory_snapshot"](spark, small_dir)
    latest_df.collect()
    assert "EqualTo(snapshot_date,ScalarSubquery" in get_physical_plan(latest_df)
    assert "HashAggregate(keys=[snapshot_date" in get_physical_plan(latest_df)


def test_fact_shipments_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        star.fact_shipments(JOBS["stg_shipments"](spark, small_dir))
    )


def test_json_payload_is_parsed_once(spark, small_dir):
    plan = get_physical_plan(
        parse_shipments(read_input(spark, small_dir, "shipment_feed"))
    )
    assert plan.count("from_json") == 1


def test_supply_chain_metrics_does_not_rescan_shipments(spark, small_dir):
    assert "/shipments.parquet" not in get_physical_plan(
        JOBS["supply_chain_metrics"](spark, small_dir)
    )


def test_stockout_rate_prunes_inventory_fact_to_one_date_partition(spark, awkward_dir):
    rate_df = inventory.stockout_rate_pct(
        JOBS["fact_inventory_snapshot"](spark, awkward_dir)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*\(snapshot_date#\d+ = Subquery",
        get_physical_plan(rate_df),
    )
