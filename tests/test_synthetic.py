"""Tests for the synthetic data generators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from quaywatch import schemas
from quaywatch.operators import metrics, star, validation
from quaywatch.sources.synthetic import (
    Catalog,
    generate_shipments,
    generate_inventory_snapshots,
)
from tests.builders import day
from tests.comparing import assert_rows_equal


def test_synthetic_data_is_valid_and_yields_expected_kpis(spark):
    raw_df = generate_shipments(spark, 30_000, day(100))
    assert raw_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.RAW_SHIPMENTS
    ]
    shipments_df = validation.valid_rows(validation.apply_validation_rules(raw_df))
    dispatched_in_time = "shipment_date BETWEEN order_date AND promised_delivery_date"
    assert shipments_df.filter(dispatched_in_time).count() == 30_000

    snapshots_df = generate_inventory_snapshots(
        Catalog().shelves(spark), day(100), days=2
    )
    kpis = metrics.headline_kpis(star.stg_shipments(shipments_df), snapshots_df).first()
    assert tuple(kpis) == pytest.approx((37.5, 9.5, 33.3, 5.0), abs=1.5)


def test_snapshots_cover_every_part_warehouse_and_date_with_one_cost_per_part(spark):
    snapshots_df = generate_inventory_snapshots(
        Catalog(parts=4, warehouses=3).shelves(spark), day(10), days=10
    )
    stats_df = snapshots_df.agg(
        count("*"),
        count_distinct("snapshot_date", "part_name", "warehouse_id"),
        count_distinct("part_name", "inventory_cost_per_unit"),
        F.min("snapshot_date"),
    )
    assert_rows_equal(stats_df, [(120, 120, 4, "2024-01-01")])
