"""Test that marts are published only after their data tests pass."""

import pytest

from quaywatch import schemas
from quaywatch.plans import star
from quaywatch.plans.releases import Releases, publish_tested_marts
from tests.builders import create_df, shipment, write_inputs
from tests.comparing import assert_rows_equal


def test_last_passing_build_remains_published(spark, tmp_path, warehouse, monkeypatch):
    data_dir = write_inputs(
        tmp_path,
        shipments=[shipment("a"), shipment("b", carrier_name=None, warehouse_id="W2")],
        inventory_snapshots=[
            ("2024-01-01", "P1", "W1", 3),
            ("2024-01-01", None, "W2", 3),
        ],
        shipment_status_history=[("a", "created"), ("a", "lost"), ("b", "created")],
    )
    result_df = publish_tested_marts(spark, data_dir, warehouse.root)
    assert_rows_equal(
        result_df.filter("model = 'fact_shipments'").drop("model"),
        [("screened", 0, True, 1, 1), ("unscreened", 6, False, 2, 1)],
    )
    quarantined_row = spark.read.parquet(
        warehouse.path("quarantine/screened_stock_counts")
    ).first()
    assert (
        quarantined_row.reason
        == "part_name is null; warehouse_id is on no kept shipment"
    )
    releases = Releases(warehouse)
    (failed_build,) = releases.verdicts.read().filter("NOT published").collect()
    assert (
        "accepted_values of stg_status_history.event_status"
        in failed_build.failed_test_names
    )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(star, "run_star_tests", raise_interrupted)
    source_schemas = (
        schemas.SHIPMENTS,
        schemas.RAW_INVENTORY,
        schemas.RAW_STATUS_HISTORY,
    )
    with pytest.raises(InterruptedError):
        releases.offer(
            "stopped", *(create_df(spark, schema, []) for schema in source_schemas)
        )
    assert_rows_equal(
        releases.published_marts()["fact_shipments"].select("shipment_id"), [("a",)]
    )
