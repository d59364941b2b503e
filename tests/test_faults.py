"""Test that injected faults affect the expected row fraction, are detected and can be reverted."""

from collections import Counter
from math import sqrt

import pytest

from quaywatch import schemas
from quaywatch.operators import faults
from quaywatch.plans import faults as jobs
from quaywatch.plans.loads import reload_shipments, restore_shipments
from quaywatch.sources.inputs import read_input
from tests.builders import create_df, shipment
from tests.comparing import assert_rows_equal


def assert_fraction_per_group(
    sampled_rows: list, all_rows: list, fraction: float, per: str
) -> None:
    assert abs(len(sampled_rows) - fraction * len(all_rows)) <= 2 * sqrt(len(all_rows))
    sampled_counts = Counter(row[per] for row in sampled_rows)
    for group, group_size in Counter(row[per] for row in all_rows).items():
        assert abs(sampled_counts[group] - fraction * group_size) <= 5 + 2 * sqrt(
            group_size
        )


def test_row_loss_retains_20_percent_of_each_group(spark, medium_dir):
    source_rows = read_input(spark, medium_dir, "shipments").collect()
    retained_rows = jobs.inject_row_loss(spark, medium_dir).collect()
    assert set(retained_rows) <= set(source_rows)
    assert_fraction_per_group(retained_rows, source_rows, 0.2, per="carrier_name")
    assert_fraction_per_group(retained_rows, source_rows, 0.2, per="order_date")


def test_null_spike_changes_only_carrier_name(spark, medium_dir):
    source_df = read_input(spark, medium_dir, "shipments")
    corrupted_df = jobs.inject_null_spike(spark, medium_dir)
    assert_rows_equal(corrupted_df.drop("carrier_name"), source_df.drop("carrier_name"))
    assert (
        corrupted_df.exceptAll(source_df).filter("carrier_name IS NOT NULL").count()
        == 0
    )
    non_null_rows = source_df.filter("carrier_name IS NOT NULL").collect()
    assert_fraction_per_group(
        source_df.exceptAll(corrupted_df).collect(),
        non_null_rows,
        0.15,
        per="carrier_name",
    )


@pytest.mark.parametrize(
    "fault", [faults.drop_rows, faults.null_out, faults.replace_values]
)
def test_fault_is_idempotent_and_independent_of_partitioning(spark, small_dir, fault):
    source_df = read_input(spark, small_dir, "shipments")
    assert_rows_equal(fault(fault(source_df.repartition(7))), fault(source_df))


def test_invalid_schema_changes_raise_value_error(spark):
    df = create_df(spark, schemas.SHIPMENTS, [])
    with pytest.raises(ValueError, match="no column"):
        faults.drop_column(df, "pin")
    with pytest.raises(ValueError, match="already"):
        faults.add_column(df, "COST")


def test_fault_drill_detects_and_reverts_every_fault(spark, small_dir):
    null_count = (
        read_input(spark, small_dir, "shipments").filter("carrier_name IS NULL").count()
    )
    results = {
        row.scenario: row for row in jobs.fault_drill(spark, small_dir).collect()
    }
    assert results.keys() == jobs.SCENARIOS.keys()
    for row in results.values():
        assert row.detected and row.findings_after_restore == 0
        assert row.null_carriers_before == null_count
    assert (
        results["row_count_drop"].rows_after < results["row_count_drop"].rows_before / 3
    )
    assert results["null_spike"].null_carriers_after > 3 * null_count
    assert results["schema_drop_column"].null_carriers_after is None


def test_fault_drill_reports_undetected_faults(spark, empty_dir):
    detected_df = (
        jobs.fault_drill(spark, empty_dir).filter("detected").select("scenario")
    )
    assert_rows_equal(detected_df, [("schema_add_column",), ("schema_drop_column",)])


def test_dropped_column_is_recovered_by_restore_but_not_reload(spark, warehouse):
    staged_df = warehouse.staged_shipments.replace(
        create_df(spark, schemas.SHIPMENTS, [shipment("a")])
    )
    reload_shipments(warehouse)
    jobs.corrupt_loaded_shipments(warehouse, faults.drop_column)
    assert "carrier_name" not in reload_shipments(warehouse).columns
    for _ in range(2):
        restore_shipments(warehouse)
        assert_rows_equal(warehouse.shipments.read_as_stored(), staged_df)
