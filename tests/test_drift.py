"""Tests for table profiling, profile history and drift finding messages."""

import json
from datetime import datetime

import pytest

from quaywatch import schemas
from quaywatch.operators import drift
from quaywatch.plans import quality
from tests.builders import create_df, shipment, write_inputs
from tests.comparing import assert_rows_equal

YESTERDAY = datetime(2024, 1, 1, 6)
TODAY = datetime(2024, 1, 2, 6)
COLUMN_NAMES = schemas.SHIPMENTS.names
COLUMNS_WITHOUT_COST = [name for name in COLUMN_NAMES if name != "cost"]


def profile(
    run_ts, rows=100, nulls=None, statuses=("delivered",), columns=COLUMN_NAMES
) -> tuple:
    null_rates = {} if nulls is None else {"carrier_name": nulls}
    return (
        run_ts,
        rows,
        json.dumps(null_rates),
        json.dumps(statuses),
        json.dumps(columns),
    )


@pytest.mark.parametrize(
    ("before", "now", "messages"),
    [
        ({"nulls": 0.5}, {"rows": 120, "statuses": []}, []),
        ({"rows": 0}, {"nulls": 0.02}, []),
        ({}, {"rows": 121}, ["Row count changed +21.0% vs previous run (100 -> 121)"]),
        (
            {"rows": 16},
            {"rows": 11},
            ["Row count changed -31.2% vs previous run (16 -> 11)"],
        ),
        (
            {},
            {"nulls": 0.0625},
            ["Null rate for 'carrier_name' rose from 0.0% to 6.2%"],
        ),
        (
            {},
            {"statuses": ["lost", "Held"]},
            ["New status value(s) seen: ['Held', 'lost']"],
        ),
        (
            {},
            {"columns": [*COLUMNS_WITHOUT_COST, "pin"]},
            [
                "Column(s) disappeared since last run: ['cost']",
                "Expected column(s) missing from schema: ['cost']",
                "New column(s) appeared since last run: ['pin']",
            ],
        ),
        (
            None,
            {"columns": COLUMNS_WITHOUT_COST},
            ["Expected column(s) missing from schema: ['cost']"],
        ),
    ],
)
def test_drift_findings_have_expected_messages(spark, before, now, messages):
    previous_profiles = [] if before is None else [profile(YESTERDAY, **before)]
    history_df = create_df(spark, schemas.QUALITY_HISTORY, previous_profiles)
    current_df = create_df(spark, schemas.QUALITY_HISTORY, [profile(TODAY, **now)])
    findings_df = drift.get_quality_findings(current_df, history_df, TODAY)
    assert sorted(row.message for row in findings_df.collect()) == messages


def test_profile_skips_missing_columns(spark):
    df = create_df(spark, "Part_Name string, cost double", [("", 1.0), (None, 1.0)])
    flattened_df = drift.flatten_profiles(drift.profile_table(df, TODAY))
    assert_rows_equal(flattened_df, [(TODAY, 2, 0.5, None, None, "", "cost,part_name")])
    assert drift.profile_table(df.select("cost"), TODAY).first().null_rates == "{}"


def test_rerun_does_not_compare_against_or_duplicate_its_own_profile(
    spark, tmp_path, warehouse
):
    previous_profile = profile(YESTERDAY)
    data_dir = write_inputs(
        tmp_path, shipments=[shipment("a")], quality_history=[previous_profile]
    )
    for _ in range(2):
        findings_df = quality.quality_check_run(spark, data_dir, warehouse.root, TODAY)
        assert [row.check_name for row in findings_df.collect()] == ["row_count"]
    first, second = warehouse.quality_history.read().orderBy("run_ts").collect()
    assert (tuple(first), second.run_ts) == (previous_profile, TODAY)


def test_first_run_creates_baseline_for_second_run(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path, shipments=[shipment("a")])
    assert (
        quality.quality_check_run(spark, data_dir, warehouse.root, YESTERDAY).count()
        == 0
    )
    write_inputs(tmp_path, shipments=[shipment("b")])
    findings_df = quality.quality_check_run(spark, data_dir, warehouse.root, TODAY)
    assert_rows_equal(
        findings_df,
        [("row_count", "Row count changed +100.0% vs previous run (1 -> 2)")],
    )
