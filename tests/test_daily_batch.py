"""Tests for the daily batch: outputs, failure handling and resuming."""

from datetime import timedelta
from pathlib import Path

import pytest

from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.models.demand_model import DemandModel, DemandSettings
from quaywatch.plans import daily_batch
from quaywatch.plans.daily_batch import BatchOptions, DailyBatch, RunSuperseded
from quaywatch.plans.daily_batch_sql import DAILY_BATCH_SUMMARY, DAILY_BATCH_TABLE_SIZES
from quaywatch.plans.star import BuildFailed
from quaywatch.sources.tables import TableNotReady
from tests.builders import day, get_file_mtimes, raw_shipment, write_inputs
from tests.comparing import assert_matches_sql, assert_rows_equal

# The counts under test do not depend on the number of trees.
SMALL_MODEL_SETTINGS = DemandSettings(trees=3)


@pytest.fixture
def first_day(tmp_path) -> str:
    """Write inputs with no history and one valid shipment whose null carrier fails two data tests."""
    extract = [raw_shipment("a", carrier_name=None)]
    return write_inputs(tmp_path, raw_shipments=extract, inventory_snapshots=[])


def test_run_writes_all_outputs_and_is_idempotent(spark, small_dir, warehouse):
    sent_digests = []
    options = BatchOptions(model=SMALL_MODEL_SETTINGS, send=sent_digests.append)
    summary_df = daily_batch.daily_batch_run(
        spark, small_dir, warehouse.root, options=options
    )
    assert_matches_sql(summary_df, DAILY_BATCH_SUMMARY, small_dir)
    assert warehouse.test_results.read().count() == 35
    assert DemandModel.load(spark, warehouse.demand_model_path).layout.part_count > 0
    (digest,) = sent_digests
    assert (
        f"OTIF: {summary_df.first().otif_pct}%" in digest
        and "The shipment table holds" in digest
    )

    mtimes_before = get_file_mtimes(warehouse.root)
    daily_batch.daily_batch_run(spark, small_dir, warehouse.root, options=options)
    assert get_file_mtimes(warehouse.root) == mtimes_before and len(sent_digests) == 1


def test_resume_runs_only_unfinished_steps(spark, small_dir, warehouse, caplog):
    caplog.set_level("INFO", daily_batch.__name__)
    options = BatchOptions(model=SMALL_MODEL_SETTINGS)
    table_sizes_df = daily_batch.daily_batch_resume(
        spark, small_dir, warehouse.root, options=options
    )
    assert_matches_sql(table_sizes_df, DAILY_BATCH_TABLE_SIZES, small_dir)
    finished_steps = [
        record.args[1]
        for record in caplog.records
        if record.name == daily_batch.__name__
    ]
    assert finished_steps == list(daily_batch.STEPS)


def test_failed_quality_gate_writes_only_quarantine(spark, awkward_dir, warehouse):
    summary_df = daily_batch.daily_batch_run(spark, awkward_dir, warehouse.root)
    assert not summary_df.first().gate_passed
    assert_matches_sql(summary_df, DAILY_BATCH_SUMMARY, awkward_dir)
    table_sizes_df = daily_batch.daily_batch_resume(spark, awkward_dir, warehouse.root)
    assert_matches_sql(table_sizes_df, DAILY_BATCH_TABLE_SIZES, awkward_dir)
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["quarantine"]


def test_run_stopped_by_failed_data_test_resumes_in_non_strict_mode(
    spark, first_day, warehouse
):
    strict_options = BatchOptions(stop_on_failed_test=True)
    with pytest.raises(BuildFailed):
        daily_batch.daily_batch_run(
            spark, first_day, warehouse.root, options=strict_options
        )
    assert not warehouse.forecast.exists()

    summary = daily_batch.daily_batch_run(spark, first_day, warehouse.root).first()
    assert (summary.failed_tests, summary.findings, summary.forecast_rows) == (2, 0, 7)
    assert {row.predicted_quantity for row in warehouse.forecast.read().collect()} == {
        10.0
    }
    digest = warehouse.digests.read().first().digest
    assert (
        "failed 2 data test(s): not_null of dim_carrier.carrier_key, not_null of fact_"
        in digest
    )
    assert "healthy" not in digest


def test_step_failure_preserves_independent_steps_and_blocks_publish(
    first_day, warehouse, monkeypatch
):
    def failing_step(_: DailyBatch) -> None:
        raise OSError("the store is full")

    batch = DailyBatch(warehouse, first_day, DEFAULT_RUN_TS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DailyBatch, "build_star", failing_step)
        batch.run()
    pending_steps = [
        step for step in daily_batch.STEPS if step not in batch.run_log.finished_steps()
    ]
    assert pending_steps == [
        "build_star",
        "test_star",
        "compute_metrics",
        "narrate",
        "publish",
        "summarize",
    ]

    monkeypatch.setattr(DailyBatch, "forecast", failing_step)
    batch.run()
    assert batch.summary.read().first().forecast_rows == 7
    assert warehouse.quality_history.read().count() == 1


def test_stale_model_is_not_reused_when_training_is_skipped(tmp_path, warehouse):
    def run_batch(day_offset: int, extract: list[dict]) -> None:
        input_path = tmp_path / str(day_offset)
        data_dir = write_inputs(
            input_path, raw_shipments=extract, inventory_snapshots=[]
        )
        run_ts = DEFAULT_RUN_TS + timedelta(days=day_offset)
        DailyBatch(
            warehouse, data_dir, run_ts, BatchOptions(model=SMALL_MODEL_SETTINGS)
        ).run(until="narrate")

    run_batch(0, [raw_shipment(f"s{n}", order_date=day(n)) for n in range(1, 21)])
    assert (
        DemandModel.load(warehouse.spark, warehouse.demand_model_path).layout.part_count
        == 1
    )
    run_batch(1, [raw_shipment("a", quantity=4)])
    with pytest.raises(TableNotReady):
        DemandModel.load(warehouse.spark, warehouse.demand_model_path)

    expected_methods = [
        (DEFAULT_RUN_TS, "boosted_trees"),
        (DEFAULT_RUN_TS + timedelta(1), "linear_rule"),
    ]
    assert_rows_equal(warehouse.forecast_methods.read(), expected_methods)
    latest_report = max(
        warehouse.run_reports.read().filter("report_type = 'metrics'").collect()
    )
    assert 'moved most for "P1", by -42.0 units' in latest_report.content


def test_superseded_run_cannot_resume(first_day, warehouse):
    earlier_batch = DailyBatch(warehouse, first_day, DEFAULT_RUN_TS)
    earlier_batch.run(until="validate")
    DailyBatch(warehouse, first_day, DEFAULT_RUN_TS + timedelta(days=1)).run(
        until="validate"
    )
    with pytest.raises(RunSuperseded):
        earlier_batch.run()
