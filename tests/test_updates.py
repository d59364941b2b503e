"""Tests for merging shipment updates and incrementally refreshing the star schema."""

import pytest

from quaywatch.plans import updates, updates_sql
from quaywatch.plans.updates import IncrementalStar, LoadWindow
from quaywatch.sources.inputs import read_input
from quaywatch.sources.upsert_table import UpsertTable
from tests.builders import day, get_file_mtimes
from tests.comparing import assert_matches_sql


def test_merge_is_independent_of_load_order_and_window_boundaries(
    spark, awkward_dir, warehouse
):
    for load_window in [
        LoadWindow(after=day(129)),
        LoadWindow(until=day(125)),
        LoadWindow(day(123), day(130)),
    ]:
        merged_df = updates.merge_shipment_updates(
            spark, awkward_dir, warehouse.root, [load_window]
        )
    assert_matches_sql(merged_df, updates_sql.MERGE_SHIPMENT_UPDATES, awkward_dir)


def test_refresh_without_new_loads_writes_nothing(spark, awkward_dir, warehouse):
    updates.incremental_fact_refresh(spark, awkward_dir, warehouse.root, [day(126)])
    assert IncrementalStar(warehouse).last_load_date() == day(126)
    mtimes_before = get_file_mtimes(warehouse.root)
    updates.incremental_fact_refresh(
        spark, awkward_dir, warehouse.root, [day(124), day(126)]
    )
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_interrupted_refresh_recovers_without_duplicate_dimension_keys(
    spark, small_dir, warehouse, monkeypatch
):
    star = IncrementalStar(warehouse)
    star.create(read_input(spark, small_dir, "shipments"))
    initial_carrier_count = star.dimensions["dim_carrier"].read().count()
    original_upsert = UpsertTable.upsert

    def fail_on_fact_upsert(table, df, **kwargs):
        if table.path == star.fact.path:
            raise InterruptedError
        original_upsert(table, df, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_fact_upsert)
        star.refresh(read_input(spark, small_dir, "shipment_updates"))
    assert star.last_load_date() is None

    fact_df = updates.incremental_fact_refresh(spark, small_dir, warehouse.root)
    assert_matches_sql(fact_df, updates_sql.INCREMENTAL_FACT_REFRESH, small_dir)
    assert star.dimensions["dim_carrier"].read().count() > initial_carrier_count
    for dimension in star.dimensions.values():
        keys = [key for key, _ in dimension.read().collect()]
        assert len(keys) == len(set(keys))
        assert {
            key for (key,) in fact_df.select(dimension.schema.names[0]).collect()
        } <= set(keys)
