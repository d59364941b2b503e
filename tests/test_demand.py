"""Test demand features, recursive forecasts and smoothing against manual or pure Python results."""

from itertools import accumulate
from random import Random

import pytest

from quaywatch.operators import demand
from tests.builders import day, create_df
from tests.comparing import assert_rows_equal

SERIES_COLUMNS = "part_name string, order_date date, total_quantity long"


@pytest.fixture
def two_parts(spark):
    """Return demand for part A (one-week gap before its last day) and part B (two days only)."""
    rows = [("A", day(n), n) for n in range(1, 10)] + [("A", day(16), 10)]
    return create_df(spark, SERIES_COLUMNS, [*rows, ("B", day(1), 4), ("B", day(2), 8)])


def test_lags_are_row_based_and_train_split_includes_cutoff(two_parts):
    split_df = demand.add_holdout_split(
        demand.filter_complete_features(demand.demand_features(two_parts))
    )
    assert_rows_equal(
        split_df,
        [
            ("A", day(8), 8, 0, 8, 7, 1, 4.0, "train"),
            ("A", day(9), 9, 1, 9, 8, 2, 5.0, "train"),
            ("A", day(16), 10, 1, 16, 9, 3, 6.0, "holdout"),
        ],
    )


def test_recursive_forecast_uses_previous_predictions(two_parts):
    forecast_df = demand.forecast_recursive(
        demand.forecast_state(two_parts), demand.linear_rule
    )
    rows = forecast_df.orderBy("part_name", "step").collect()
    assert [row.order_date for row in rows] == [
        day(n) for n in (*range(17, 24), *range(3, 10))
    ]
    expected_a = [7.75, 7.0089, 6.9601, 7.22, 7.6078, 8.0377, 8.4683]
    expected_b = [6.5, 5.7917, 5.4141, 5.1923, 5.0502, 4.9518, 5.9366]
    assert [row.predicted_quantity for row in rows] == pytest.approx(
        expected_a + expected_b, abs=1e-4
    )


@pytest.mark.parametrize("alpha", [0.01, 0.3, 0.99])
def test_exponential_smoothing_is_numerically_stable_over_ten_years(spark, alpha):
    rng = Random(1)
    quantities = [rng.choice([1, 40, 10**12]) for _ in range(3_650)]
    expected_levels = list(
        accumulate(map(float, quantities), lambda acc, x: alpha * x + (1 - alpha) * acc)
    )
    series_df = create_df(
        spark, SERIES_COLUMNS, [("A", day(n), qty) for n, qty in enumerate(quantities)]
    )
    rows = demand.smooth_demand(series_df, alpha).orderBy("order_date").collect()
    assert [row.smoothed_level for row in rows] == pytest.approx(
        expected_levels, rel=1e-12
    )
    lagged_levels = [None] + [row.smoothed_level for row in rows[:-1]]
    assert [row.predicted_quantity for row in rows] == lagged_levels


def test_forecast_errors_are_reported_only_when_predictions_exist(spark):
    scored_df = create_df(
        spark, "total_quantity long, predicted_quantity double", [(5, 6.0), (9, 2.0)]
    )
    assert_rows_equal(demand.forecast_errors(scored_df), [(2, 4.0, 5.0)])
    assert_rows_equal(demand.forecast_errors(scored_df.limit(0)), [])
