"""Data profiling and run-over-run drift detection for the loaded shipments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.operators import drift
from quaywatch.sources.inputs import read_history, read_input_as_stored
from quaywatch.sources.warehouse import Warehouse, import_history, format_run_name


def append_profile(
    warehouse: Warehouse, shipments: DataFrame, run_ts: datetime
) -> DataFrame:
    """Append a run's profile to the quality history. A rerun overwrites only its own profile."""
    profile = drift.profile_table(shipments, run_ts)
    return warehouse.quality_history.append(profile, format_run_name(run_ts))


def check_quality(
    warehouse: Warehouse, shipments: DataFrame, run_ts: datetime
) -> DataFrame:
    """Append the run's profile and findings. Findings are informational and never fail a run."""
    profile = append_profile(warehouse, shipments, run_ts)
    findings = drift.get_quality_findings(
        profile, warehouse.quality_history.read(), run_ts
    )
    return warehouse.findings.append(findings, format_run_name(run_ts))


def _open_warehouse_and_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, out_dir)
    import_history(
        warehouse.quality_history, read_history(spark, data_dir, "quality_history")
    )
    return warehouse, read_input_as_stored(spark, data_dir, "shipments")


def profile_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Append a profile of the loaded shipments to the quality history and return it flattened."""
    return drift.flatten_profiles(
        append_profile(*_open_warehouse_and_shipments(spark, data_dir, out_dir), run_ts)
    )


def quality_check_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Profile the loaded shipments and return messages describing drift since the previous run."""
    return check_quality(
        *_open_warehouse_and_shipments(spark, data_dir, out_dir), run_ts
    )


def drift_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the drift checks over the history, comparing each run with the previous one."""
    return drift.detect_historical_drift(
        read_history(spark, data_dir, "quality_history")
    )
