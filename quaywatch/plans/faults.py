"""Fault injection jobs that corrupt copies of the loaded shipments to test the drift checks."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    equal_null,
    from_json,
    isnotnull,
    lit,
    when,
)

from quaywatch import schemas
from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.operators import drift, faults
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse

Fault = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FaultScenario:
    """A fault and the drift check expected to detect it."""

    fault: Fault
    expected_check: str


SCENARIOS = {
    "row_count_drop": FaultScenario(faults.drop_rows, "row_count"),
    "null_spike": FaultScenario(faults.null_out, "null_rate"),
    # Real updates can set the status to "returned", so it may already exist in the table.
    "new_status": FaultScenario(
        partial(faults.replace_values, value="recalled"), "new_status"
    ),
    "schema_drop_column": FaultScenario(faults.drop_column, "columns_gone"),
    "schema_add_column": FaultScenario(faults.add_column, "columns_added"),
}

DRILL_PROFILES = schemas.build_schema(
    schemas.QUALITY_HISTORY,
    scenario=schemas.TEXT,
    phase=schemas.TEXT,
    expected_check=schemas.TEXT,
)


def write_corrupted_copy(
    warehouse: Warehouse, name: str, corrupted_df: DataFrame
) -> DataFrame:
    """Write corrupted data to a separate table using its own schema, and read it back."""
    return warehouse.table(f"drills/{name}", corrupted_df.schema).replace(corrupted_df)


def corrupt_loaded_shipments(warehouse: Warehouse, fault: Fault) -> DataFrame:
    """Inject a fault into the live shipments table. Use `restore_shipments` to undo it."""
    corrupted_df = write_corrupted_copy(
        warehouse, "injected", fault(warehouse.shipments.read_as_stored())
    )
    return warehouse.shipments.replace(corrupted_df, corrupted_df.schema)


def inject_row_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the shipments with a random 80% of rows dropped."""
    corrupted_df = faults.drop_rows(read_input(spark, data_dir, "shipments"))
    return write_corrupted_copy(Warehouse(spark, out_dir), "row_loss", corrupted_df)


def inject_null_spike(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the shipments with the carrier set to null in a random 15% of rows."""
    corrupted_df = faults.null_out(read_input(spark, data_dir, "shipments"))
    return write_corrupted_copy(Warehouse(spark, out_dir), "null_spike", corrupted_df)


def inject_new_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the shipments with 100 rows set to the unknown status "returned"."""
    corrupted_df = faults.replace_values(read_input(spark, data_dir, "shipments"))
    return write_corrupted_copy(Warehouse(spark, out_dir), "new_status", corrupted_df)


def inject_schema_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the shipments with the carrier column dropped and a null column added."""
    corrupted_df = faults.add_column(
        faults.drop_column(read_input(spark, data_dir, "shipments"))
    )
    return write_corrupted_copy(
        Warehouse(spark, out_dir), "schema_change", corrupted_df
    )


def _evaluate_drill_outcomes(profiles: DataFrame) -> DataFrame:
    """Compare each scenario's corrupted and restored profiles against the baseline."""
    phase = col("phase")
    null_rate = from_json("null_rates", "map<string,double>")["carrier_name"]
    profiles = profiles.withColumns(
        {
            "period": concat_ws(" ", "scenario", "phase"),
            "null_carriers": F.round(null_rate * col("row_count")).cast("long"),
        }
    )
    baseline = profiles.filter(phase == "undamaged")
    trials = profiles.filter(phase != "undamaged")
    pairs = trials.select("period", lit("undamaged").alias("baseline"))
    findings = drift.detect_drift(
        drift.extract_profile_measures(profiles, "period"), pairs
    )

    is_corrupted = phase == "damaged"
    outcomes = (
        trials.join(findings, "period", "left")
        .groupBy("scenario", "expected_check")
        .agg(
            F.max(when(is_corrupted, col("row_count"))).alias("rows_after"),
            F.max(when(is_corrupted, col("null_carriers"))).alias(
                "null_carriers_after"
            ),
            bool_or(is_corrupted & equal_null("check_name", "expected_check")).alias(
                "detected"
            ),
            count_if(~is_corrupted & isnotnull("check_name")).alias(
                "findings_after_restore"
            ),
        )
    )
    return outcomes.select(
        *outcomes.columns[:2],
        baseline.select("row_count").scalar().alias("rows_before"),
        baseline.select("null_carriers").scalar().alias("null_carriers_before"),
        *outcomes.columns[2:],
    )


def fault_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Check that each fault triggers its expected drift check and that a restore clears it.

    Scenarios run sequentially and reuse one table, so only one copy of the shipments is stored.
    """
    warehouse = Warehouse(spark, out_dir)
    shipments = read_input(spark, data_dir, "shipments")
    drill_table = warehouse.table("drills/shipments", schemas.SHIPMENTS)
    profiles = warehouse.append_table("drills/profiles", DRILL_PROFILES, "trial")

    def record_profile(df: DataFrame, **labels: str) -> None:
        profile = drift.profile_table(df, run_ts)
        labeled_df = profile.withColumns(
            {name: lit(label) for name, label in labels.items()}
        )
        profiles.append(labeled_df, "-".join(labels.values()))

    record_profile(shipments, phase="undamaged")
    for name, scenario in SCENARIOS.items():
        labels = {"scenario": name, "expected_check": scenario.expected_check}
        corrupted_df = scenario.fault(shipments)
        record_profile(
            drill_table.replace(corrupted_df, corrupted_df.schema),
            **labels,
            phase="damaged",
        )
        record_profile(drill_table.replace(shipments), **labels, phase="restored")
    return _evaluate_drill_outcomes(profiles.read())
