"""Per-part demand time series, features, recursive forecasts and error metrics.

Shipments are first aggregated by part and day. This removes skew from high-volume parts and bounds
each window partition by the number of days. Days without orders have no row, so lags are measured
in rows, not days.
"""

from collections.abc import Callable
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    dayofmonth,
    desc,
    element_at,
    floor,
    isnotnull,
    lag,
    last,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    weekday,
    when,
    zeroifnull,
)

from quaywatch.domain import FORECAST_DAYS
from quaywatch.operators.ordered_groups import with_global_position
from quaywatch.operators.relational import max_subquery

LOOKBACK = 7
HOLDOUT_DAYS = 7
FEATURES = ("day_of_week", "day_of_month", "lag_1", "lag_7", "rolling_mean_7")
DEMAND = "total_quantity"
PREDICTION = "predicted_quantity"

# Demand classification thresholds from Syntetos, Boylan and Croston (2005), scaled by 100: average
# demand interval in days (ADI) and squared coefficient of variation (CV2).
ADI_THRESHOLD_PERCENT = 132
CV2_THRESHOLD_PERCENT = 49

# A weight that is negligible at double precision, but whose reciprocal does not overflow.
_EPSILON = 1e-100

# Adds a `predicted_quantity` column to a DataFrame of features.
Predictor = Callable[[DataFrame], DataFrame]


def _series_window() -> WindowSpec:
    return Window.partitionBy("part_name").orderBy("order_date")


def _calendar_features(day: Column) -> dict[str, Column]:
    return {"day_of_week": weekday(day), "day_of_month": dayofmonth(day)}


def daily_demand(shipments: DataFrame) -> DataFrame:
    """Sum the ordered quantity by day and non-null part, regardless of status."""
    valid_shipments = shipments.filter(isnotnull("part_name"))
    return valid_shipments.groupBy("order_date", "part_name").agg(
        F.sum("quantity").alias(DEMAND)
    )


def demand_moment_aggregates() -> list[Column]:
    """Return aggregates for the sum (`units`) and sum of squares (`squares`) of daily demand."""
    return [F.sum(DEMAND).alias("units"), F.sum(F.pow(DEMAND, 2)).alias("squares")]


def demand_patterns(shipments: DataFrame) -> DataFrame:
    """Classify each part's demand as smooth, erratic, intermittent or lumpy.

    Uses the ADI, measured from the part's first order to the table's latest order, and the CV2 of
    its daily quantities. A value equal to a threshold falls in the higher class.
    """
    part_stats = (
        daily_demand(shipments)
        .groupBy("part_name")
        .agg(
            F.min("order_date").alias("first_date"),
            count("*").alias("order_days"),
            *demand_moment_aggregates(),
        )
    )
    days = datediff(max_subquery(shipments, "order_date"), "first_date") + 1
    order_days = col("order_days")
    scaled_squares = order_days * col("squares")
    squared_total = F.pow("units", 2)
    is_high_adi = 100 * days >= ADI_THRESHOLD_PERCENT * order_days
    is_high_cv2 = (
        100 * (scaled_squares - squared_total) >= CV2_THRESHOLD_PERCENT * squared_total
    )
    pattern = (
        when(is_high_adi & is_high_cv2, "lumpy")
        .when(is_high_adi, "intermittent")
        .when(is_high_cv2, "erratic")
        .otherwise("smooth")
    )
    return part_stats.select(
        "part_name",
        order_days,
        (days / order_days).alias("mean_interval_days"),
        ((scaled_squares - squared_total) / squared_total).alias("squared_variation"),
        pattern.alias("pattern"),
    )


def demand_features(demand: DataFrame) -> DataFrame:
    """Add calendar features, two lags and the rolling mean of the previous seven rows."""
    lookback_window = _series_window().rowsBetween(-LOOKBACK, -1)
    lag_7 = lag(DEMAND, LOOKBACK).over(_series_window())
    features = {
        **_calendar_features(col("order_date")),
        "lag_1": lag(DEMAND).over(_series_window()),
        "lag_7": lag_7,
        "rolling_mean_7": when(lag_7.isNotNull(), avg(DEMAND).over(lookback_window)),
    }
    return demand.select("part_name", "order_date", DEMAND).withColumns(features)


def filter_complete_features(features: DataFrame) -> DataFrame:
    """Keep rows with all features populated, which requires seven preceding rows."""
    return features.filter(isnotnull("lag_7"))


def add_holdout_split(features: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add `split_name`: holdout for the last `days` days across all parts, otherwise train."""
    age_days = datediff(max_subquery(features, "order_date"), "order_date")
    return features.withColumn(
        "split_name", when(age_days < days, "holdout").otherwise("train")
    )


def build_part_index(rows: DataFrame) -> DataFrame:
    """Assign a zero-based index to each distinct non-null part name, in code point order."""
    parts = rows.select("part_name").dropna().distinct()
    ranked = with_global_position(parts, ["part_name"], "position")
    return ranked.select(
        "part_name", (col("position") - 1).cast("int").alias("part_index")
    )


def smooth_demand(demand: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Apply simple exponential smoothing to each part's demand with smoothing factor `alpha`.

    The level is an exponentially weighted sum of demand. Dividing each term by the cumulative decay
    turns it into a running sum that a window can compute. The quotient would overflow on a long
    series, so the sum is computed in blocks, each seeded with the previous block's final level.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    block_size = ceil(log(_EPSILON) / log(1 - alpha))
    row_index = col("row")
    offset = col("row") % block_size
    decay = F.pow(1 - alpha, offset + 1)
    weighted = when(row_index == 0, 1.0).otherwise(alpha) * col(DEMAND)

    block_window = Window.partitionBy(
        "part_name", floor(row_index / block_size)
    ).orderBy("order_date")
    preceding_in_block = block_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_in_series = _series_window().rowsBetween(Window.unboundedPreceding, -1)
    block_level = weighted + decay * zeroifnull(
        F.sum(weighted / decay).over(preceding_in_block)
    )
    block_end_level = when(offset == block_size - 1, col("from_block"))
    carryover = zeroifnull(
        last(block_end_level, ignorenulls=True).over(preceding_in_series)
    )

    levels = (
        demand.withColumn("row", row_number().over(_series_window()) - 1)
        .withColumn("from_block", block_level)
        .withColumn("smoothed_level", col("from_block") + decay * carryover)
    )
    predicted = lag("smoothed_level").over(_series_window()).alias(PREDICTION)
    return levels.select("part_name", "order_date", DEMAND, predicted, "smoothed_level")


def forecast_state(demand: DataFrame) -> DataFrame:
    """Return each part's `last_date` and last seven demand values (`recent`, oldest first)."""
    recency_rank = row_number().over(
        Window.partitionBy("part_name").orderBy(desc("order_date"))
    )
    latest = demand.withColumn("age", recency_rank).filter(col("age") <= LOOKBACK)
    sorted_history = sort_array(collect_list(struct("order_date", DEMAND)))
    return latest.groupBy("part_name").agg(
        F.max("order_date").alias("last_date"), sorted_history[DEMAND].alias("recent")
    )


def lag_features(recent: Column) -> dict[str, Column]:
    """Build lag features from up to seven recent values. With fewer, `lag_7` uses the oldest."""
    total = aggregate(recent, lit(0.0), lambda acc, x: acc + x)
    return {
        "lag_1": element_at(recent, -1),
        "lag_7": element_at(recent, 1),
        "rolling_mean_7": total / size(recent),
    }


def add_next_day_features(state: DataFrame, step: int = 1) -> DataFrame:
    """Add the `order_date` and features for `step` days after each part's `last_date`."""
    day = date_add("last_date", step)
    return state.withColumns(
        {"order_date": day, **_calendar_features(day), **lag_features(col("recent"))}
    )


def forecast_recursive(
    state: DataFrame, predict: Predictor, horizon: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast all parts one day at a time, feeding each prediction into the next step.

    Predictions accumulate in an array column, so all steps run in one stage without a shuffle.
    """
    current_state = state.withColumns(
        {
            "recent": col("recent").cast("array<double>"),
            "ahead": array().cast("array<double>"),
        }
    )
    state_columns = current_state.columns
    drop_count = (size("recent") >= LOOKBACK).cast("int")
    updates = {
        "recent": F.slice(
            array_append("recent", col(PREDICTION)), drop_count + 1, LOOKBACK
        ),
        "ahead": array_append("ahead", col(PREDICTION)),
    }
    for step in range(1, horizon + 1):
        current_state = (
            predict(add_next_day_features(current_state, step))
            .withColumns(updates)
            .select(*state_columns)
        )

    # With a non-outer explode, Spark adds an empty-array filter that evaluates predictions twice.
    exploded = current_state.select(
        "*", posexplode_outer("ahead").alias("place", PREDICTION)
    )
    step = col("place") + 1
    order_date = date_add("last_date", step).alias("order_date")
    return exploded.select("part_name", step.alias("step"), order_date, PREDICTION)


def linear_rule(rows: DataFrame) -> DataFrame:
    """Predict demand as a fixed weighted average of the three lag features, without training."""
    weighted_avg = (
        0.5 * col("lag_1") + 0.25 * col("lag_7") + 0.25 * col("rolling_mean_7")
    )
    return rows.withColumn(PREDICTION, weighted_avg)


def mean_absolute_error(predicted: Column) -> Column:
    """Return an aggregate expression for the MAE of `predicted` against actual demand."""
    return avg(F.abs(predicted - col(DEMAND)))


def _error_metrics() -> list[Column]:
    error = col(PREDICTION) - col(DEMAND)
    mae = mean_absolute_error(col(PREDICTION))
    return [mae.alias("mae"), sqrt(avg(error * error)).alias("rmse")]


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the count, MAE and RMSE of holdout predictions. Empty input returns no rows."""
    metrics = predictions.agg(count("*").alias("holdout_rows"), *_error_metrics())
    return metrics.filter(col("holdout_rows") > 0)


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Sum a single forecast's predicted quantities by part."""
    return forecast.groupBy("part_name").agg(
        F.sum(PREDICTION).alias("next_7_day_total")
    )


def get_latest_forecast(forecasts: DataFrame) -> DataFrame:
    """Return the forecast rows with the latest `issued_date`."""
    return forecasts.filter(
        col("issued_date") == max_subquery(forecasts, "issued_date")
    )


def compare_forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Return each part's total in the latest forecast alongside its total in the previous one."""
    older = forecasts.filter(
        col("issued_date") < max_subquery(forecasts, "issued_date")
    )
    previous = forecast_totals(get_latest_forecast(older)).toDF(
        "part_name", "previous_total"
    )
    return forecast_totals(get_latest_forecast(forecasts)).join(
        previous, "part_name", "left"
    )


def forecast_accuracy(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute error metrics by issue date and forecast step. Days without orders count as 0."""
    step = row_number().over(
        Window.partitionBy("issued_date", "part_name").orderBy("order_date")
    )
    with_actuals = forecasts.withColumn("step", step).join(
        demand, ["order_date", "part_name"], "left"
    )
    return (
        with_actuals.fillna({DEMAND: 0})
        .groupBy("issued_date", "step")
        .agg(
            count("*").alias("forecast_rows"),
            F.sum(DEMAND).alias("actual_quantity"),
            *_error_metrics(),
        )
    )
