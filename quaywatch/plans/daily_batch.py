"""Daily batch pipeline: raw extract to tested star schema, forecast, drift findings and digest."""

import logging
import time
from collections import ChainMap
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from quaywatch import schemas
from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.functions.clock import timestamp_ntz_literal
from quaywatch.models.demand_model import DemandSettings
from quaywatch.models.training import NoTrainingRows
from quaywatch.operators import demand, metrics
from quaywatch.operators.lifecycle import compute_transition_hours
from quaywatch.operators.relational import union_all
from quaywatch.operators.star import attach_dimension
from quaywatch.plans import ingest, learning, lifecycle, loads, quality, reports, star
from quaywatch.schemas import BOOLEAN, DATE, LONG
from quaywatch.scratch import materialize
from quaywatch.session import run_concurrently
from quaywatch.sources import files
from quaywatch.sources.extract import read_tagged_extract
from quaywatch.sources.inputs import read_history, read_input
from quaywatch.sources.run_log import RunLog
from quaywatch.sources.tables import Table, empty
from quaywatch.sources.warehouse import Warehouse, import_history, format_run_name

log = logging.getLogger(__name__)

_RUN_COUNTS = schemas.build_schema(
    run_date=DATE,
    gate_passed=BOOLEAN,
    raw_rows=LONG,
    staged_rows=LONG,
    quarantined_rows=LONG,
    event_rows=LONG,
    inventory_rows=LONG,
    failed_tests=LONG,
    forecast_rows=LONG,
    findings=LONG,
)
RUN_SUMMARY = schemas.build_schema(_RUN_COUNTS, schemas.HEADLINE_KPIS)

# The steps in order. Each is a method of `DailyBatch`.
STEPS = (
    "validate",
    "stage_events",
    "load_shipments",
    "load_status_history",
    "load_inventory",
    "build_star",
    "test_star",
    "forecast",
    "check_quality",
    "compute_metrics",
    "narrate",
    "publish",
    "summarize",
)


def _plan_phases(stop_on_failed_test: bool) -> list[list[tuple[str, ...]]]:
    """Group the steps into sequential phases of parallel branches.

    No branch reads the output of another in the same phase. Model training is a long sequence of
    small jobs, so the star schema is built concurrently, unless a failed data test must block
    publishing the forecast.
    """
    loading = [
        ("stage_events", "load_status_history"),
        ("load_shipments",),
        ("load_inventory",),
    ]
    marts = [("build_star", "test_star")]
    analyses = [("forecast",), ("check_quality",)]
    build_phases = [marts, analyses] if stop_on_failed_test else [marts + analyses]
    reporting = [("compute_metrics", "narrate", "publish", "summarize")]
    return [[("validate",)], loading, *build_phases, reporting]


class RunSuperseded(RuntimeError):
    """Raised when a later run has overwritten the tables this run needs to resume."""


@dataclass(frozen=True)
class BatchOptions:
    """Configuration options for a batch run."""

    stop_on_failed_test: bool = False
    model: DemandSettings = DemandSettings()
    send: reports.Sender | None = None


class DailyBatch:
    """A single batch run against a warehouse.

    Steps share data only through persisted tables, and each overwrites its own output. An
    interrupted step can therefore be retried in a new session, and completed steps can be skipped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_ts: datetime,
        options: BatchOptions = BatchOptions(),
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.run_ts = run_ts
        self.options = options
        self.name = format_run_name(run_ts)
        self.run_log = RunLog(self.spark, warehouse.path("runs/steps"), self.name)
        self.summary = warehouse.append_table("runs/summaries", RUN_SUMMARY).entry(
            self.name
        )

    def run(self, until: str = STEPS[-1]) -> None:
        """Run pending steps up to and including `until`, with independent steps in parallel.

        Raises `GateFailed` if the extract fails the quality gate, in which case only the
        quarantine table is written.
        """
        finished = self.run_log.finished_steps()
        pending = [
            step for step in STEPS[: STEPS.index(until) + 1] if step not in finished
        ]
        if pending and (later_runs := self.run_log.later_runs()):
            raise RunSuperseded(
                f"Run {self.name} cannot go on, as run {later_runs[-1]} has started"
            )

        def run_branch(branch: tuple[str, ...]) -> dict[str, float]:
            return {step: self._do(step) for step in branch if step in pending}

        for branches in _plan_phases(self.options.stop_on_failed_test):
            jobs = [partial(run_branch, branch) for branch in branches]
            durations = ChainMap(*run_concurrently(self.spark, jobs))
            for step in sorted(durations, key=STEPS.index):
                log.info(
                    "Run %s finished %s in %.1f s", self.name, step, durations[step]
                )

    def validate(self) -> None:
        """Quarantine invalid rows, apply the quality gate and stage the extract."""
        tagged_df = read_tagged_extract(self.spark, self.data_dir)
        ingest.stage_extract(self.warehouse, tagged_df, self.run_ts.date())

    def stage_events(self) -> None:
        """Stage milestone events for the staged shipments."""
        lifecycle.stage_milestones(
            self.warehouse, self.warehouse.staged_shipments.read()
        )

    def load_shipments(self) -> None:
        """Overwrite the shipments table."""
        loads.reload_shipments(self.warehouse)

    def load_status_history(self) -> None:
        """Overwrite the status history table."""
        self.warehouse.status_history.load(self.warehouse.staged_status_history.read())

    def load_inventory(self) -> None:
        """Overwrite the inventory snapshots table."""
        self.warehouse.inventory.load(
            read_input(self.spark, self.data_dir, "inventory_snapshots")
        )

    def build_star(self) -> None:
        """Rebuild the seven marts."""
        star.write_marts(self.warehouse, star.register_warehouse_views(self.warehouse))

    def test_star(self) -> None:
        """Run the data tests and record the results."""
        views = star.register_warehouse_views(self.warehouse)
        star.run_star_tests(self.warehouse, views, self.options.stop_on_failed_test)

    def forecast(self) -> None:
        """Overwrite the forecast and record the method used.

        If there is too little history to train on, fall back to the linear rule and archive any
        existing model.
        """
        warehouse = self.warehouse
        method = "boosted_trees"
        features = learning.materialize_features(warehouse.shipments.read())
        try:
            learning.publish_forecast(warehouse, features, self.options.model)
        except NoTrainingRows as exc:
            log.warning("%s; forecasting by the linear rule instead", exc)
            method, state = "linear_rule", demand.forecast_state(features)
            files.archive_folder(self.spark, warehouse.demand_model_path)
            warehouse.forecast.replace(
                demand.forecast_recursive(state, demand.linear_rule)
            )
            warehouse.forecast_errors.replace(
                empty(self.spark, schemas.FORECAST_ERRORS)
            )
        record = {"run_ts": timestamp_ntz_literal(self.run_ts), "method": lit(method)}
        method_df = self.spark.range(1, numPartitions=1).withColumns(record)
        warehouse.forecast_methods.append(method_df, self.name)

    def check_quality(self) -> None:
        """Append the profile of the loaded shipments and store the drift findings."""
        import_history(self.warehouse.quality_history, self._earlier("quality_history"))
        shipments = self.warehouse.shipments.read_as_stored()
        quality.check_quality(self.warehouse, shipments, self.run_ts)

    def compute_metrics(self) -> None:
        """Compute and store all metrics from the marts and the new forecast."""
        carrier_totals = metrics.carrier_tallies(
            self._mart("fact_shipments"), "carrier_key"
        )
        enriched_df = attach_dimension(
            carrier_totals, self._mart("dim_carrier"), "carrier_key", "left"
        )
        metrics_df = metrics.build_metric_table(
            materialize(enriched_df),
            self._mart("fact_inventory_snapshot"),
            compute_transition_hours(self._mart("fact_shipment_status_history")),
            demand.forecast_totals(self.warehouse.forecast.read()),
        )
        self.warehouse.metrics.append(metrics_df, self.name)

    def narrate(self) -> None:
        """Append the quality report, including any failed data tests, and the metrics report."""
        warehouse = self.warehouse
        import_history(warehouse.run_reports, self._earlier("run_reports"))
        current_metrics = warehouse.metrics.entry(self.name).read()
        previous_metrics = warehouse.metrics.read_previous(self.name)
        previous_totals = metrics.extract_forecast_totals(
            previous_metrics, "previous_total"
        )
        totals = metrics.extract_forecast_totals(current_metrics).join(
            previous_totals, "part_name"
        )
        failed_tests = star.failed_test_names(warehouse.test_results.read())
        reports.append_reports(warehouse, self.run_ts, totals, failed_tests)

    def publish(self) -> None:
        """Write the digest and send it if a sender is configured. A restart may resend it."""
        history = self.warehouse.run_reports.read()
        reports.write_digest(
            self.warehouse, self._kpis(), history, self.run_ts, self.options.send
        )

    def summarize(self) -> None:
        """Write a one-row summary, counting table rows before a later run overwrites them."""
        warehouse = self.warehouse
        outputs = {
            "staged_rows": warehouse.staged_shipments.read(),
            "event_rows": self._mart("fact_shipment_status_history"),
            "inventory_rows": self._mart("fact_inventory_snapshot"),
            "failed_tests": warehouse.test_results.read().filter(~col("passed")),
            "forecast_rows": warehouse.forecast.read(),
            "findings": warehouse.findings.entry(self.name).read(),
        }
        counts = {name: _row_count(df) for name, df in outputs.items()}
        self.summary.replace(
            self._with_gate(self._kpis().withColumns(counts), passed=True)
        )

    def rejection_summary(self) -> DataFrame:
        """Summarize a run that failed the quality gate, with nulls for the skipped steps."""
        return self._with_gate(self.spark.range(1, numPartitions=1), passed=False)

    def _do(self, step: str) -> float:
        start_time = time.monotonic()
        getattr(self, step)()
        elapsed_seconds = time.monotonic() - start_time
        self.run_log.mark_finished(step, elapsed_seconds)
        return elapsed_seconds

    def _with_gate(self, summary_df: DataFrame, passed: bool) -> DataFrame:
        run_date = self.run_ts.date()
        gate_columns = {
            "run_date": lit(run_date),
            "gate_passed": lit(passed),
            "raw_rows": _row_count(
                read_input(self.spark, self.data_dir, "raw_shipments")
            ),
            "quarantined_rows": _row_count(
                self.warehouse.quarantine.entry(run_date).read()
            ),
        }
        return schemas.conform_to_schema(
            summary_df.withColumns(gate_columns), RUN_SUMMARY
        )

    def _mart(self, name: str) -> DataFrame:
        return self.warehouse.marts[name].read()

    def _kpis(self) -> DataFrame:
        return metrics.extract_headline_kpis(
            self.warehouse.metrics.entry(self.name).read()
        )

    def _earlier(self, table_name: str) -> DataFrame:
        return read_history(self.spark, self.data_dir, table_name)


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def daily_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    options: BatchOptions = BatchOptions(),
) -> DataFrame:
    """Run or resume the daily batch and return a one-row summary."""
    batch = DailyBatch(Warehouse(spark, out_dir), data_dir, run_ts, options)
    try:
        batch.run()
    except ingest.GateFailed as exc:
        log.error("%s; nothing was loaded", exc)
        return batch.rejection_summary()
    return batch.summary.read()


def count_table_rows(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Count the rows in each main table. History tables not yet imported use the input data."""
    spark = warehouse.spark

    def read_or_empty(table: Table) -> DataFrame:
        return table.read() if table.exists() else empty(spark, table.schema)

    tables = {
        "quarantine": warehouse.quarantine.read(),
        "shipments": read_or_empty(warehouse.shipments),
        "fact_shipments": read_or_empty(warehouse.marts["fact_shipments"]),
        "shipment_status_history": read_or_empty(warehouse.status_history),
        "inventory_snapshots": read_or_empty(warehouse.inventory),
        "demand_forecast": read_or_empty(warehouse.forecast),
    }
    histories = {
        "quality_history": warehouse.quality_history,
        "run_reports": warehouse.run_reports,
    }
    for name, history in histories.items():
        tables[name] = (
            history.read() if history.exists() else read_history(spark, data_dir, name)
        )
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def daily_batch_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    options: BatchOptions = BatchOptions(),
) -> DataFrame:
    """Test recovery by interrupting and resuming the batch twice, then return table row counts.

    The counts match those of an uninterrupted run. Use this to verify a new file system or cluster.
    """
    warehouse = Warehouse(spark, out_dir)

    def create_batch() -> DailyBatch:
        return DailyBatch(warehouse, data_dir, run_ts, options)

    with suppress(ingest.GateFailed):
        create_batch().run(until="load_inventory")
        interrupted_batch = create_batch()
        interrupted_batch.run(until="forecast")
        # Worst-case interruption: the profile is appended, but the step is not marked finished.
        interrupted_batch.check_quality()
        create_batch().run()
        create_batch().run()
    return count_table_rows(warehouse, data_dir)
