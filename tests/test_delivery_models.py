"""Tests for late-delivery and lead-time models: holdout accuracy, leakage and degenerate inputs."""

import math
from random import Random

import pytest

from quaywatch.plans.learning import late_delivery_risk, lead_time_estimate
from tests.builders import day, shipment, write_inputs
from tests.comparing import assert_rows_equal

parametrize_models = pytest.mark.parametrize(
    "job", [late_delivery_risk, lead_time_estimate]
)


def make_order(
    shipment_id: str,
    order_day: int,
    delay_days: int,
    promised_days: int = 4,
    **overrides: object,
) -> dict:
    dates = {
        "order_date": day(order_day),
        "promised_delivery_date": day(order_day + promised_days),
        "actual_delivery_date": day(order_day + promised_days + delay_days),
    }
    return shipment(shipment_id, **dates, **overrides)


def compute_auc(spark, data_dir: str) -> float:
    scored_pdf = late_delivery_risk(spark, data_dir).dropna().toPandas()
    late_count = scored_pdf.is_late.sum()
    on_time_count = (~scored_pdf.is_late).sum()
    late_rank_sum = scored_pdf.late_probability.rank()[scored_pdf.is_late].sum()
    return (late_rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * on_time_count
    )


def compute_error_ratio_to_promised(spark, data_dir: str) -> float:
    scored_pdf = lead_time_estimate(spark, data_dir).dropna().toPandas()
    errors = (
        scored_pdf[["predicted_days", "promised_days"]]
        .sub(scored_pdf.lead_time_days, axis=0)
        .abs()
    )
    return errors.predicted_days.mean() / errors.promised_days.mean()


def test_late_delivery_auc_exceeds_threshold(spark, medium_dir):
    assert compute_auc(spark, medium_dir) > 0.78


def test_lead_time_model_beats_promised_days_baseline(spark, medium_dir):
    assert compute_error_ratio_to_promised(spark, medium_dir) < 0.85


def test_lead_time_model_beats_baseline_on_long_lead_times(spark, tmp_path):
    rng = Random(4)
    orders = [
        make_order(
            f"s{n}", n % 100 + 1, rng.randint(1, 3), rng.choice([5, 30, 90, 120])
        )
        for n in range(800)
    ]
    assert (
        compute_error_ratio_to_promised(spark, write_inputs(tmp_path, shipments=orders))
        < 0.5
    )


def test_late_delivery_model_learns_part_specific_delays(spark, tmp_path):
    rng = Random(5)
    delay_by_part = {
        part: rng.choice([0, 3]) for part in [None, *(f"P{n}" for n in range(300))]
    }
    parts = enumerate(rng.choices(list(delay_by_part), k=3_000))
    orders = [
        make_order(f"s{n}", n % 100 + 1, delay_by_part[part], part_name=part)
        for n, part in parts
    ]
    assert compute_auc(spark, write_inputs(tmp_path, shipments=orders)) > 0.9


@pytest.mark.parametrize(
    ("job", "most"), [(late_delivery_risk, 1), (lead_time_estimate, 30)]
)
def test_edge_case_shipments_score_within_range(spark, awkward_dir, job, most):
    scores = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert len(scores) > 100 and all(0 <= score <= most for score in scores)


@parametrize_models
def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path, job):
    train_orders = [
        make_order(f"p{n}", n, n % 3 - 1, carrier_name=f"C{n % 3}")
        for n in range(1, 73)
    ]

    def score_holdout(delay_days: int) -> list[tuple]:
        holdout_orders = [
            make_order("a", 73, delay_days, carrier_name="new"),
            make_order("b", 100, delay_days, warehouse_id=None),
        ]
        data_dir = write_inputs(
            tmp_path / str(delay_days), shipments=train_orders + holdout_orders
        )
        return [(row.shipment_id, row[-1]) for row in job(spark, data_dir).collect()]

    on_time_scores = score_holdout(0)
    assert {shipment_id for shipment_id, _ in on_time_scores} == {"a", "b"}
    assert_rows_equal(score_holdout(9), on_time_scores)


@parametrize_models
@pytest.mark.parametrize("slips", [[0], [2, 2, 2]])
def test_constant_labels_produce_finite_score(spark, tmp_path, job, slips):
    train_orders = [
        make_order(f"p{n}", 1, delay_days) for n, delay_days in enumerate(slips)
    ]
    data_dir = write_inputs(
        tmp_path, shipments=[*train_orders, make_order("recent", 90, 0)]
    )
    (row,) = job(spark, data_dir).collect()
    assert math.isfinite(row[-1])


@parametrize_models
def test_score_is_null_without_training_data(spark, tmp_path, job):
    (row,) = job(
        spark, write_inputs(tmp_path, shipments=[make_order("only", 1, 0)])
    ).collect()
    assert row[-1] is None
