"""Tests that every job with a DuckDB reference query returns the same result as that query."""

import pytest
from pyspark.sql import DataFrame

from quaywatch.plans import (
    audits_sql,
    demand_sql,
    faults_sql,
    feed_sql,
    ingest_sql,
    inventory_sql,
    learning_sql,
    lifecycle_sql,
    loads_sql,
    metrics_sql,
    quality_sql,
    releases_sql,
    reports_sql,
    star_sql,
    updates_sql,
)
from quaywatch.registry import all_jobs
from quaywatch.streaming import carriers_sql, scans_sql, stock_sql
from quaywatch.streaming import feed_sql as feed_stream_sql
from tests.comparing import assert_matches_sql, get_physical_plan

JOBS = all_jobs()

REFERENCE_QUERIES = {
    "inventory_grain_conflicts": audits_sql.INVENTORY_GRAIN_CONFLICTS,
    "inventory_null_rows": audits_sql.INVENTORY_NULL_ROWS,
    "lifecycle_audit": audits_sql.LIFECYCLE_AUDIT,
    "orphan_status_events": audits_sql.ORPHAN_STATUS_EVENTS,
    "part_coverage_gaps": audits_sql.PART_COVERAGE_GAPS,
    "status_reconciliation": audits_sql.STATUS_RECONCILIATION,
    "unaccepted_status_values": audits_sql.UNACCEPTED_STATUS_VALUES,
    "daily_demand": demand_sql.DAILY_DEMAND,
    "demand_features": demand_sql.DEMAND_FEATURES,
    "demand_holdout_split": demand_sql.DEMAND_HOLDOUT_SPLIT,
    "demand_patterns": demand_sql.DEMAND_PATTERNS,
    "demand_smoothing": demand_sql.DEMAND_SMOOTHING,
    "forecast_accuracy": demand_sql.FORECAST_ACCURACY,
    "forecast_recursive_linear": demand_sql.FORECAST_RECURSIVE_LINEAR,
    "forecast_state": demand_sql.FORECAST_STATE,
    "forecast_totals": demand_sql.FORECAST_TOTALS,
    "top_forecast_parts": demand_sql.TOP_FORECAST_PARTS,
    "inject_new_status": faults_sql.INJECT_NEW_STATUS,
    "inject_schema_change": faults_sql.INJECT_SCHEMA_CHANGE,
    "backfill_feed_batches": feed_sql.BACKFILL_FEED_BATCHES,
    "evolve_feed_schema": feed_sql.EVOLVE_FEED_SCHEMA,
    "feed_drift_findings": feed_sql.FEED_DRIFT_FINDINGS,
    "feed_mix_drift": feed_sql.FEED_MIX_DRIFT,
    "feed_resent_shipments": feed_sql.FEED_RESENT_SHIPMENTS,
    "feed_schema_drift": feed_sql.FEED_SCHEMA_DRIFT,
    "load_feed_by_name": feed_sql.LOAD_FEED_BY_NAME,
    "duplicate_shipment_ids": ingest_sql.DUPLICATE_SHIPMENT_IDS,
    "extract_vs_loaded_diff": ingest_sql.EXTRACT_VS_LOADED_DIFF,
    "quarantine_gate": ingest_sql.QUARANTINE_GATE,
    "quarantine_reasons_by_carrier": ingest_sql.QUARANTINE_REASONS_BY_CARRIER,
    "quarantine_shipments": ingest_sql.QUARANTINE_SHIPMENTS,
    "validate_shipments": ingest_sql.VALIDATE_SHIPMENTS,
    "inventory_daily_position": inventory_sql.INVENTORY_DAILY_POSITION,
    "inventory_dense_grid": inventory_sql.INVENTORY_DENSE_GRID,
    "latest_inventory_snapshot": inventory_sql.LATEST_INVENTORY_SNAPSHOT,
    "reorder_points": inventory_sql.REORDER_POINTS,
    "stock_at_order": inventory_sql.STOCK_AT_ORDER,
    "stockout_risk": inventory_sql.STOCKOUT_RISK,
    "stockout_spells": inventory_sql.STOCKOUT_SPELLS,
    "demand_part_encoding": learning_sql.DEMAND_PART_ENCODING,
    "next_status_event": lifecycle_sql.NEXT_STATUS_EVENT,
    "stage_bottlenecks": lifecycle_sql.STAGE_BOTTLENECKS,
    "status_transition_hours": lifecycle_sql.STATUS_TRANSITION_HOURS,
    "load_inventory": loads_sql.LOAD_INVENTORY,
    "load_shipments": loads_sql.LOAD_SHIPMENTS,
    "load_status_history": loads_sql.LOAD_STATUS_HISTORY,
    "carrier_rolling_otif": metrics_sql.CARRIER_ROLLING_OTIF,
    "carrier_scorecard": metrics_sql.CARRIER_SCORECARD,
    "cost_outliers": metrics_sql.COST_OUTLIERS,
    "headline_kpis": metrics_sql.HEADLINE_KPIS,
    "kpi_cube": metrics_sql.KPI_CUBE,
    "open_backlog_daily": metrics_sql.OPEN_BACKLOG_DAILY,
    "supply_chain_metrics": metrics_sql.SUPPLY_CHAIN_METRICS,
    "warehouse_fill_rates": metrics_sql.WAREHOUSE_FILL_RATES,
    "drift_history_replay": quality_sql.DRIFT_HISTORY_REPLAY,
    "profile_shipments": quality_sql.PROFILE_SHIPMENTS,
    "quality_check_run": quality_sql.QUALITY_CHECK_RUN,
    "publish_tested_marts": releases_sql.PUBLISH_TESTED_MARTS,
    "latest_reports": reports_sql.LATEST_REPORTS,
    "publish_digest": reports_sql.PUBLISH_DIGEST,
    "report_history": reports_sql.REPORT_HISTORY,
    "build_star_schema": star_sql.BUILD_STAR_SCHEMA,
    "dim_carrier": star_sql.DIM_CARRIER,
    "dim_date_order_counts": star_sql.DIM_DATE_ORDER_COUNTS,
    "dim_part": star_sql.DIM_PART,
    "dim_warehouse": star_sql.DIM_WAREHOUSE,
    "fact_inventory_snapshot": star_sql.FACT_INVENTORY_SNAPSHOT,
    "fact_shipment_status_history": star_sql.FACT_SHIPMENT_STATUS_HISTORY,
    "fact_shipments": star_sql.FACT_SHIPMENTS,
    "star_test_suite": star_sql.STAR_TEST_SUITE,
    "stg_shipments": star_sql.STG_SHIPMENTS,
    "incremental_fact_refresh": updates_sql.INCREMENTAL_FACT_REFRESH,
    "merge_shipment_updates": updates_sql.MERGE_SHIPMENT_UPDATES,
    "shipment_status_periods": updates_sql.SHIPMENT_STATUS_PERIODS,
    "stream_carrier_kpis": carriers_sql.STREAM_CARRIER_KPIS,
    "stream_feed_validation": feed_stream_sql.STREAM_FEED_VALIDATION,
    "stream_current_status": scans_sql.STREAM_CURRENT_STATUS,
    "stream_hourly_event_counts": scans_sql.STREAM_HOURLY_EVENT_COUNTS,
    "stream_ship_to_delivery": scans_sql.STREAM_SHIP_TO_DELIVERY,
    "stream_stock_levels": stock_sql.STREAM_STOCK_LEVELS,
}

# Physical plan operators that indicate Python UDF execution or a Cartesian/nested-loop join.
SLOW_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

parametrize_jobs = pytest.mark.parametrize("name", REFERENCE_QUERIES)


def assert_no_slow_operator(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(autouse=True)
def plans_checked_before_storing(spark, monkeypatch):
    """Check plans before each write or checkpoint, since materialised data shows only a scan."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def with_plan_check(method):
        return lambda df: assert_no_slow_operator(df) or method(df)

    monkeypatch.setattr(df_class, "write", property(with_plan_check(write)))
    monkeypatch.setattr(df_class, "checkpoint", with_plan_check(checkpoint))


def check(spark, job_name: str, data_dir: str) -> None:
    result = JOBS[job_name](spark, data_dir)
    assert_no_slow_operator(result)
    assert_matches_sql(result, REFERENCE_QUERIES[job_name], data_dir)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, name, small_dir):
    check(spark, name, small_dir)


@parametrize_jobs
def test_matches_sql_on_edge_case_rows_with_skewed_keys(
    spark, name, awkward_dir, at_scale
):
    check(spark, name, awkward_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    check(spark, name, empty_dir)
