"""Jobs that generate, fetch and publish the text reports for pipeline runs."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaywatch.domain import DEFAULT_RUN_TS, QUALITY_REPORT
from quaywatch.operators import reports
from quaywatch.operators.metrics import compute_forecast_changes
from quaywatch.plans.demand import forecast_totals
from quaywatch.plans.metrics import headline_kpis, supply_chain_metrics
from quaywatch.plans.quality import quality_check_run
from quaywatch.scratch import materialize
from quaywatch.sources.inputs import read_history
from quaywatch.sources.warehouse import Warehouse, import_history, format_run_name

# Callback that sends the digest text, for example to a chat channel.
Sender = Callable[[str], None]


def append_reports(
    warehouse: Warehouse,
    run_ts: datetime,
    forecasts: DataFrame,
    failed_tests: Sequence[str] = (),
) -> DataFrame:
    """Render a run's quality and metrics reports and append them idempotently.

    The reports use the run's stored profile, findings and metrics. `forecasts` holds each part's
    forecast total and its `previous_total`.
    """
    run_name = format_run_name(run_ts)
    history_tables = (warehouse.quality_history, warehouse.findings, warehouse.metrics)
    profile, findings, metrics = (
        table.entry(run_name).read() for table in history_tables
    )
    quality_report = reports.render_quality_report(
        profile, findings, run_ts, failed_tests
    )
    metrics_report = reports.render_metrics_report(
        metrics.unionByName(compute_forecast_changes(forecasts)), run_ts
    )
    return warehouse.run_reports.append(
        quality_report.unionByName(metrics_report), run_name
    )


def write_digest(
    warehouse: Warehouse,
    kpis: DataFrame,
    history: DataFrame,
    run_ts: datetime,
    send: Sender | None,
) -> DataFrame:
    """Write the run's digest, and send its text if a `send` callback is provided."""
    digest = warehouse.digests.append(
        reports.build_run_digest(kpis, history), format_run_name(run_ts)
    )
    if send:
        send(digest.first().digest)
    return digest


def narrate_run_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Summarize the run's drift findings and metrics in two reports and append them."""
    warehouse = Warehouse(spark, out_dir)
    import_history(warehouse.run_reports, read_history(spark, data_dir, "run_reports"))
    quality_check_run(spark, data_dir, warehouse.root, run_ts)
    warehouse.metrics.append(
        supply_chain_metrics(spark, data_dir), format_run_name(run_ts)
    )
    return append_reports(warehouse, run_ts, forecast_totals(spark, data_dir))


def metrics_report_highlights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Select the run's most notable metrics and append a metrics report summarizing them.

    Returns one row per highlight, with the stored report text in the `report` column.
    """
    history = Warehouse(spark, out_dir).run_reports
    import_history(history, read_history(spark, data_dir, "run_reports"))
    forecast_changes = compute_forecast_changes(forecast_totals(spark, data_dir))
    metrics = supply_chain_metrics(spark, data_dir).unionByName(forecast_changes)
    highlights = materialize(reports.select_highlights(metrics))
    report = reports.render_highlights_report(highlights, run_ts)
    stored_report = history.append(report, f"{format_run_name(run_ts)}-highlights")
    return highlights.withColumn("report", stored_report.select("content").scalar())


def publish_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    send: Sender | None = None,
) -> DataFrame:
    """Combine the headline KPIs and the latest reports into the run's digest."""
    kpis = headline_kpis(spark, data_dir)
    history = read_history(spark, data_dir, "run_reports")
    return write_digest(Warehouse(spark, out_dir), kpis, history, run_ts, send)


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report of each type."""
    return reports.latest_reports(read_history(spark, data_dir, "run_reports"))


def report_history(
    spark: SparkSession,
    data_dir: str,
    report_type: str = QUALITY_REPORT,
    limit: int = 10,
) -> DataFrame:
    """Return the latest `limit` reports of the given type."""
    return reports.report_history(
        read_history(spark, data_dir, "run_reports"), report_type, limit
    )
