"""Text reports and the run digest.

Templates are rendered from precomputed results. They make no decisions, and every number in them
comes from the checks and metrics.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    desc_nulls_last,
    format_string,
    isnotnull,
    lit,
    negative,
    nullif,
    positive,
    size,
    sort_array,
    struct,
    when,
)

from quaywatch.domain import METRICS_REPORT, QUALITY_REPORT
from quaywatch.functions.clock import timestamp_ntz_literal
from quaywatch.functions.numeric import is_finite
from quaywatch.functions.text import format_one_decimal
from quaywatch.operators.lifecycle import EXPECTED_TRANSITIONS
from quaywatch.operators.relational import get_max_row_per_key, get_top_rows
from quaywatch.schemas import HEADLINE_KPIS

DIGEST_TITLE = "Daily shipment digest"
DIGEST_HEADINGS = {"quality_report": "Data quality", "metrics_report": "Supply chain"}

# One-line run summary, with a placeholder for each headline KPI.
HEADLINE_FORMAT = (
    "OTIF: %s%% | Avg lead time: %sd | Delay rate: %s%% | Stockout rate: %s%%"
)


class HighlightTemplate(NamedTuple):
    """A metric name, a sort key that ranks its most notable value first, and a format string.

    In `wording`, %1$ is the metric value and %2$ is its subject.
    """

    metric: str
    order: Callable[[Column], Column]
    wording: str


def _largest_magnitude(value: Column) -> Column:
    return -F.abs(value)


_highest, _lowest = negative, positive

OVERVIEW_TEMPLATES = {
    "otif": HighlightTemplate(
        "otif_pct", _lowest, "Of the delivered shipments, %1$.1f%% arrived on time."
    ),
    "lead_time": HighlightTemplate(
        "avg_lead_time_days", _highest, "An order took %1$.1f days on average."
    ),
    "delays": HighlightTemplate(
        "delay_rate_pct", _highest, "Delays hold up %1$.1f%% of all shipments."
    ),
}
HIGHLIGHT_TEMPLATES = {
    "worst_carrier_otif": HighlightTemplate(
        "carrier_otif_pct",
        _lowest,
        'The least punctual carrier is "%2$s", with %1$.1f%% on time.',
    ),
    "highest_carrier_cost": HighlightTemplate(
        "carrier_avg_cost",
        _highest,
        'The dearest carrier is "%2$s", at %1$.2f per shipment.',
    ),
    "highest_carrier_delay": HighlightTemplate(
        "carrier_delay_rate_pct",
        _highest,
        'Delays are most common with "%2$s", at %1$.1f%%.',
    ),
    "slowest_transition": HighlightTemplate(
        "transition_avg_hours", _highest, 'The slowest step is "%2$s", at %1$.1f hours.'
    ),
    "stockout_rate": HighlightTemplate(
        "stockout_rate_pct",
        _highest,
        "In the latest stock count, %1$.1f%% of shelves were empty.",
    ),
    "sharpest_forecast_change": HighlightTemplate(
        "forecast_change",
        _largest_magnitude,
        'The weekly forecast moved most for "%2$s", by %1$+.1f units.',
    ),
}
OUTLOOK_TEMPLATES = {
    "highest_forecast": HighlightTemplate(
        "next_7_day_total",
        _highest,
        'Forecast demand is highest for "%2$s", at %1$,.0f units.',
    ),
}


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report of each type, breaking ties by the greatest `content`."""
    projected = reports.select("report_type", "run_ts", "content")
    return get_max_row_per_key(projected, ["report_type"], ["run_ts", "content"])


def report_history(reports: DataFrame, report_type: str, limit: int = 10) -> DataFrame:
    """Return the latest `limit` reports of the given type, with their `position`."""
    filtered = reports.filter(col("report_type") == report_type).select(
        "run_ts", "content"
    )
    return get_top_rows(filtered, [desc("run_ts"), desc_nulls_last("content")], limit)


def _build_report_row(
    summary: DataFrame, run_ts: datetime, report_type: str, content: Column
) -> DataFrame:
    return summary.select(
        timestamp_ntz_literal(run_ts).alias("run_ts"),
        lit(report_type).alias("report_type"),
        content.alias("content"),
    )


def render_quality_report(
    profile: DataFrame,
    findings: DataFrame,
    run_ts: datetime,
    failed_tests: Sequence[str] = (),
) -> DataFrame:
    """Render a run's quality report from its profile, findings and failed data tests.

    `findings` is expected to be small.
    """
    summary = findings.agg(sort_array(collect_list("message")).alias("messages"))
    row_count = profile.select("row_count").scalar()
    row_count_text = format_string("The shipment table holds %,d rows.", row_count)
    no_findings_text = "No check fired, so the batch looks healthy."
    failures_text = None
    if failed_tests:
        no_findings_text = "No drift was found."
        failures_text = f"The build failed {len(failed_tests)} data test(s): {', '.join(failed_tests)}."
    drift_text = when(size("messages") == 0, no_findings_text).otherwise(
        format_string(
            "The checks raised %d finding(s). %s.",
            size("messages"),
            array_join("messages", ". "),
        )
    )
    return _build_report_row(
        summary,
        run_ts,
        QUALITY_REPORT,
        concat_ws(" ", row_count_text, lit(failures_text), drift_text),
    )


def select_highlights(
    metrics: DataFrame, templates: Mapping[str, HighlightTemplate] = HIGHLIGHT_TEMPLATES
) -> DataFrame:
    """Select the top `subject` and `metric_value` per `highlight`, by its template's sort order.

    Null subjects and non-finite values are excluded. Ties go to the subject that sorts first.
    """
    value = col("metric_value")
    cases = (
        when(col("metric") == metric, struct(lit(name), sort_key(value)))
        for name, (metric, sort_key, _) in templates.items()
    )
    ranking = coalesce(*cases).cast("struct<highlight: string, rank: double>")
    candidates = metrics.filter(
        is_finite(value) & isnotnull("subject") & ranking.isNotNull()
    )
    best = F.min(struct(ranking["rank"], "subject", value)).alias("best")
    top_ranked = candidates.groupBy(ranking["highlight"].alias("highlight")).agg(best)
    return top_ranked.select("highlight", "best.subject", "best.metric_value")


def render_highlights_report(
    highlights: DataFrame,
    run_ts: datetime,
    templates: Mapping[str, HighlightTemplate] = HIGHLIGHT_TEMPLATES,
) -> DataFrame:
    """Render a metrics report with one sentence per row returned by `select_highlights`."""

    def render_sentence(name: str, format_str: str) -> Column:
        sentence = format_string(format_str, "metric_value", "subject")
        return F.max(when(col("highlight") == name, sentence))

    report_text = concat_ws(
        " ",
        *(
            render_sentence(name, template.wording)
            for name, template in templates.items()
        ),
    )
    content = coalesce(nullif("prose", lit("")), lit("No metric could be computed."))
    return _build_report_row(
        highlights.agg(report_text.alias("prose")), run_ts, METRICS_REPORT, content
    )


def render_metrics_report(metrics: DataFrame, run_ts: datetime) -> DataFrame:
    """Render a run's full metrics report from its metric table, omitting undefined metrics."""
    # Missing and duplicate scans create long transitions that are not real process steps.
    is_unexpected_transition = (col("metric") == "transition_avg_hours") & ~col(
        "subject"
    ).isin(EXPECTED_TRANSITIONS)
    templates = {**OVERVIEW_TEMPLATES, **HIGHLIGHT_TEMPLATES, **OUTLOOK_TEMPLATES}
    return render_highlights_report(
        select_highlights(metrics.filter(~is_unexpected_transition), templates),
        run_ts,
        templates,
    )


def build_run_digest(kpis: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the headline KPIs, the latest report of each type and a combined `digest` text."""
    latest = latest_reports(reports)

    def get_report_content(report_type: str) -> Column:
        return (
            latest.filter(col("report_type") == report_type).select("content").scalar()
        )

    formatted_kpis = (format_one_decimal(col(name)) for name in HEADLINE_KPIS.names)
    summary = kpis.select(
        *HEADLINE_KPIS.names,
        format_string(HEADLINE_FORMAT, *formatted_kpis).alias("headline"),
        get_report_content(QUALITY_REPORT).alias("quality_report"),
        get_report_content(METRICS_REPORT).alias("metrics_report"),
    )
    header = concat(lit(f"{DIGEST_TITLE}\n"), "headline")
    sections = (
        concat(lit(f"{heading}\n"), name) for name, heading in DIGEST_HEADINGS.items()
    )
    return summary.withColumn("digest", concat_ws("\n\n", header, *sections))
