"""Tests for the text reports and the digest."""

import json
import re
from io import BytesIO

import pytest

from quaywatch import schemas
from quaywatch.domain import DEFAULT_RUN_TS
from quaywatch.operators.reports import render_metrics_report, render_quality_report
from quaywatch.plans import reports
from quaywatch.plans.metrics import headline_kpis
from quaywatch.plans.reports_sql import METRIC_HIGHLIGHTS
from quaywatch.sources import webhook
from quaywatch.sources.inputs import read_input
from tests.builders import create_df
from tests.comparing import assert_matches_sql


def test_metrics_report_highlights_extremes_and_skips_undefined_values(spark):
    metrics = [
        ("otif_pct", "all", 37.0),
        ("stockout_rate_pct", "all", None),
        ("carrier_otif_pct", "Slow", 12.5),
        ("carrier_otif_pct", "Fast", 90.0),
        ("carrier_otif_pct", "Idle", None),
        ("carrier_avg_cost", "Slow", 9.5),
        ("carrier_avg_cost", "Fast", 120.25),
        ("carrier_avg_cost", "Idle", float("nan")),
        ("carrier_delay_rate_pct", "Slow", 40.0),
        ("carrier_delay_rate_pct", "Idle", 40.0),
        ("forecast_change", "bolt", 30.0),
        ("forecast_change", "nut", -75.25),
        ("transition_avg_hours", "picked -> packed", 30.0),
        ("transition_avg_hours", "created -> picked", 2.0),
        ("transition_avg_hours", "delivered -> created", 900.0),
        ("transition_avg_hours", None, 999.0),
        ("next_7_day_total", "bolt", 1234.4),
    ]
    report = render_metrics_report(
        create_df(spark, schemas.METRICS, metrics), DEFAULT_RUN_TS
    ).first()
    assert report.content == (
        "Of the delivered shipments, 37.0% arrived on time. "
        'The least punctual carrier is "Slow", with 12.5% on time. '
        'The dearest carrier is "Fast", at 120.25 per shipment. '
        'Delays are most common with "Idle", at 40.0%. '
        'The slowest step is "picked -> packed", at 30.0 hours. '
        'The weekly forecast moved most for "nut", by -75.3 units. '
        'Forecast demand is highest for "bolt", at 1,234 units.'
    )


def test_reports_handle_empty_findings_and_metrics(spark):
    profile_df = create_df(spark, "row_count long", [(1200,)])
    findings_df = create_df(spark, schemas.FINDINGS, [])
    assert render_quality_report(
        profile_df, findings_df, DEFAULT_RUN_TS
    ).first().content == (
        "The shipment table holds 1,200 rows. No check fired, so the batch looks healthy."
    )
    report_df = render_metrics_report(
        create_df(spark, schemas.METRICS, []), DEFAULT_RUN_TS
    )
    assert report_df.first().content == "No metric could be computed."


def test_narrate_run_reports_appends_quality_and_metrics_reports(
    spark, small_dir, warehouse
):
    reports_df = reports.narrate_run_reports(spark, small_dir, warehouse.root)
    content = dict(reports_df.select("report_type", "content").collect())
    assert all(
        row.message in content["quality"] for row in warehouse.findings.read().collect()
    )
    for kpi in headline_kpis(spark, small_dir).first():
        assert f"{kpi:.1f}" in content["metrics"]
    existing_count = read_input(spark, small_dir, "run_reports").count()
    assert warehouse.run_reports.read().count() == existing_count + 2


@pytest.mark.parametrize("inputs", ["small_dir", "awkward_dir", "empty_dir"])
def test_appended_report_includes_every_highlight(spark, request, warehouse, inputs):
    data_dir = request.getfixturevalue(inputs)
    highlights_df = reports.metrics_report_highlights(spark, data_dir, warehouse.root)
    assert_matches_sql(highlights_df.drop("report"), METRIC_HIGHLIGHTS, data_dir)
    for row in highlights_df.collect():
        numbers = map(float, re.findall(r"-?\d+\.\d+", row.report))
        assert any(abs(number - row.metric_value) < 0.051 for number in numbers)
        assert row.subject == "all" or f'"{row.subject}"' in row.report
    existing_df = read_input(spark, data_dir, "run_reports")
    assert warehouse.run_reports.read().exceptAll(existing_df).count() == 1
    assert warehouse.run_reports.read().count() == existing_df.count() + 1


def test_digest_is_stored_and_sent(spark, empty_dir, warehouse):
    sent_messages = []
    reports.publish_digest(spark, empty_dir, warehouse.root, send=sent_messages.append)
    assert sent_messages == [warehouse.digests.read().first().digest]
    assert sent_messages[0].splitlines()[1:] == [
        "OTIF: None% | Avg lead time: Noned | Delay rate: None% | Stockout rate: None%"
    ]


def test_webhook_posts_text_as_json(monkeypatch):
    captured_requests = []

    def fake_urlopen(request, timeout):
        captured_requests.append(request)
        return BytesIO()

    monkeypatch.setattr(webhook, "urlopen", fake_urlopen)
    # Dummy URL; no network request is made.
    webhook.post_text("https://chat.invalid/hook", "all is well")
    (request,) = captured_requests
    assert (request.get_method(), json.loads(request.data)) == (
        "POST",
        {"text": "all is well"},
    )
