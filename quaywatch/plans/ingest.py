"""Raw extract validation: quarantine, quality gate, staging and reports on rejected rows."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaywatch import schemas
from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.operators import validation
from quaywatch.operators.changes import table_diff
from quaywatch.operators.relational import union_all
from quaywatch.scratch import cached
from quaywatch.sources.extract import read_tagged_extract, read_valid_extract
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VALIDATED_SHIPMENTS = schemas.build_schema(schemas.SHIPMENTS, is_valid=schemas.BOOLEAN)


@dataclass(frozen=True)
class QualityGateResult:
    """Quality gate metrics and pass/fail status for one extract."""

    total_rows: int
    valid_rows: int
    quarantined_rows: int
    quarantine_ratio: float | None
    passed: bool


class GateFailed(RuntimeError):
    """Raised when an extract is empty or has too many invalid rows. `gate` holds its metrics."""

    def __init__(self, result: QualityGateResult):
        self.gate = result
        detail = (
            f"{result.quarantine_ratio:.1%}"
            if result.total_rows
            else "an empty extract"
        )
        super().__init__(
            f"The gate failed: {result.quarantined_rows} of {result.total_rows} rows "
            f"were rejected ({detail})"
        )


def enforce_quality_gate(gate_metrics: DataFrame) -> QualityGateResult:
    """Collect the single row of gate metrics, raising `GateFailed` if the gate failed."""
    result = QualityGateResult(**gate_metrics.first().asDict())
    if not result.passed:
        raise GateFailed(result)
    return result


def stage_extract(
    warehouse: Warehouse, tagged: DataFrame, run_date: date
) -> QualityGateResult:
    """Quarantine invalid rows, enforce the quality gate, then stage the valid rows.

    The gate runs before staging so that a bad extract never overwrites a good one.
    """
    with cached(tagged):
        warehouse.quarantine.append(validation.quarantined_rows(tagged), run_date)
        result = enforce_quality_gate(validation.compute_gate_metrics(tagged))
        warehouse.staged_shipments.replace(validation.valid_rows(tagged))
    log.info(
        "Staged %d shipments and quarantined %d",
        result.valid_rows,
        result.quarantined_rows,
    )
    return result


def validate_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Stage the valid rows of the extract and quarantine the rest.

    Returns every row, typed and with `is_valid`, even if the gate failed and nothing was staged.
    """
    warehouse = Warehouse(spark, out_dir)
    tagged = read_tagged_extract(spark, data_dir)
    try:
        stage_extract(warehouse, tagged, run_ts.date())
    except GateFailed as exc:
        log.error("%s; the staged shipments were left as they were", exc)
        outputs = [tagged]
    else:
        staged = warehouse.staged_shipments.read().withColumn("reason", lit(""))
        outputs = [staged, warehouse.quarantine.entry(run_ts.date()).read()]
    flagged_dfs = (df.withColumn("is_valid", validation.is_valid()) for df in outputs)
    return union_all(
        schemas.conform_to_schema(df, VALIDATED_SHIPMENTS) for df in flagged_dfs
    )


def quarantine_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Overwrite the run date's quarantine with the raw invalid rows and their rejection reasons."""
    quarantined = validation.quarantined_rows(read_tagged_extract(spark, data_dir))
    return Warehouse(spark, out_dir).quarantine.append(quarantined, run_ts.date())


def quarantine_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check whether the extract passes the quality gate.

    Returns one row with the counts, quarantine ratio and pass/fail status. With `strict`, a
    failure raises `GateFailed`.
    """
    gate_metrics = validation.compute_gate_metrics(read_tagged_extract(spark, data_dir))
    if strict:
        enforce_quality_gate(gate_metrics)
    return gate_metrics


def quarantine_reasons_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures by carrier and rule, so carriers can be told what to fix."""
    shares = validation.compute_reason_shares(
        read_tagged_extract(spark, data_dir), "carrier_name"
    )
    return shares.withColumnRenamed("all_rows", "carrier_rows")


def duplicate_shipment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extract's duplicate IDs, distinguishing exact duplicates from conflicting rows."""
    return validation.find_duplicate_keys(
        read_input(spark, data_dir, "raw_shipments"), "shipment_id"
    )


def extract_vs_loaded_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full refresh: the shipments it would add, remove or change."""
    loaded = read_input(spark, data_dir, "shipments")
    return table_diff(read_valid_extract(spark, data_dir), loaded, "shipment_id")
