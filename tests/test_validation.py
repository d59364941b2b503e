"""Tests for validation rules, quarantine, the quality gate and downstream loads."""

from datetime import datetime

import pytest

from quaywatch import schemas
from quaywatch.operators import validation
from quaywatch.plans import ingest, loads
from tests.builders import create_df, raw_shipment, shipment, write_inputs
from tests.comparing import assert_rows_equal

ALL_STRING_SCHEMA = schemas.build_schema(
    **dict.fromkeys(schemas.SHIPMENTS.names, schemas.TEXT)
)

# Synthetic cases: (shipment ID, overrides to a valid row, expected rejection reason).
CASES = [
    ("a", {}, ""),
    (None, {}, "shipment_id is null"),
    (None, {}, "shipment_id is null"),
    (" ", {}, "shipment_id is null; shipment_id is duplicate"),
    (" ", {}, "shipment_id is null; shipment_id is duplicate"),
    ("\t", {}, ""),
    ("twice", {}, "shipment_id is duplicate"),
    (
        "twice",
        {"quantity": "0"},
        "shipment_id is duplicate; quantity is not a positive integer",
    ),
    ("twice ", {}, ""),
    ("b", {"quantity": "x"}, "quantity cannot be coerced to int"),
    ("c", {"cost": "-0.01"}, "cost is negative"),
    ("d", {"cost": "0"}, ""),
    ("e", {"cost": None}, "cost cannot be coerced to float"),
    (
        "f",
        {"status": "Delivered"},
        "status not in ['delayed', 'delivered', 'in_transit']",
    ),
    (
        "g",
        {"status": None, "part_name": None, "carrier_name": None, "warehouse_id": None},
        "",
    ),
    ("h", {"actual_delivery_date": "soon"}, ""),
    (
        "i",
        {"order_date": None, "shipment_date": "2024-02-30"},
        "shipment_date cannot be parsed as a date; order_date cannot be parsed as a date",
    ),
]


def write_extract(tmp_path, name: str, valid_count: int, invalid_count: int) -> str:
    rows = [
        raw_shipment(f"{name}{n}", quantity=int(n < valid_count))
        for n in range(valid_count + invalid_count)
    ]
    return write_inputs(tmp_path / name, raw_shipments=rows)


def test_rejection_reason_lists_all_failed_rules_in_order(spark):
    numeric_defaults = {"quantity": "10", "cost": "5.0"}
    rows = [
        raw_shipment(id_, **(numeric_defaults | overrides))
        for id_, overrides, _ in CASES
    ]
    validated_df = validation.apply_validation_rules(
        create_df(spark, ALL_STRING_SCHEMA, rows)
    )
    assert_rows_equal(
        validated_df, [(*row.values(), case[2]) for row, case in zip(rows, CASES)]
    )
    valid_df = validation.valid_rows(validated_df)
    assert_rows_equal(valid_df.filter("shipment_id = 'a'"), [shipment("a").values()])


@pytest.mark.parametrize(
    ("good", "bad", "passed"), [(9, 1, True), (8, 1, False), (0, 0, False)]
)
def test_quality_gate_allows_up_to_ten_percent_invalid_rows(
    spark, tmp_path, good, bad, passed
):
    assert (
        ingest.quarantine_gate(spark, write_extract(tmp_path, "x", good, bad))
        .first()
        .passed
        is passed
    )


def test_quality_gate_error_includes_gate_result(spark, tmp_path):
    with pytest.raises(ingest.GateFailed, match=r"1 of 4 rows .*25\.0%") as exc_info:
        ingest.quarantine_gate(spark, write_extract(tmp_path, "x", 3, 1), strict=True)
    assert exc_info.value.gate == ingest.QualityGateResult(4, 3, 1, 0.25, False)


def test_failed_quality_gate_quarantines_invalid_rows_and_skips_staging(
    spark, tmp_path, warehouse
):
    ingest.validate_shipments(
        spark, write_extract(tmp_path, "clean", 9, 1), warehouse.root
    )
    validated_df = ingest.validate_shipments(
        spark, write_extract(tmp_path, "dirty", 2, 3), warehouse.root
    )
    assert (
        sorted(row.is_valid for row in validated_df.collect())
        == [False] * 3 + [True] * 2
    )
    assert warehouse.staged_shipments.read().count() == 9
    assert warehouse.quarantine.read().count() == 3


def test_rerun_overwrites_quarantine_only_for_its_run_date(spark, tmp_path, warehouse):
    monday = datetime(2024, 1, 1, 6)
    tuesday = datetime(2024, 1, 2, 6)
    for name, invalid_count, run_ts in [
        ("a", 1, monday),
        ("b", 2, tuesday),
        ("c", 0, tuesday),
    ]:
        ingest.quarantine_shipments(
            spark,
            write_extract(tmp_path, name, 0, invalid_count),
            warehouse.root,
            run_ts,
        )
    assert_rows_equal(warehouse.quarantine.read().select("shipment_id"), [("a0",)])


def test_load_overwrites_all_existing_rows(spark, tmp_path, warehouse):
    new_data_dir = write_extract(tmp_path, "new", 1, 1)
    for data_dir in (write_extract(tmp_path, "old", 3, 0), new_data_dir, new_data_dir):
        loaded_df = loads.load_shipments(spark, data_dir, warehouse.root)
    assert_rows_equal(loaded_df, [shipment("new0", quantity=1).values()])
