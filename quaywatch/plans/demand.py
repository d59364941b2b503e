"""Demand time series, baselines that need no training, and reports on published forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc, col, desc

from quaywatch.operators import demand
from quaywatch.operators.relational import get_top_rows
from quaywatch.scratch import materialize
from quaywatch.sources.inputs import read_input


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity ordered per part and day."""
    return demand.daily_demand(read_input(spark, data_dir, "shipments"))


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each part's demand pattern to show whether a daily forecast is reliable."""
    return demand.demand_patterns(read_input(spark, data_dir, "shipments"))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar and lag features for daily demand."""
    return demand.demand_features(daily_demand(spark, data_dir))


def demand_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the parts and split complete feature rows by date into train and holdout sets."""
    features = materialize(demand_features(spark, data_dir))
    split_df = demand.add_holdout_split(demand.filter_complete_features(features))
    return split_df.join(demand.build_part_index(features), "part_name").select(
        "part_name",
        "order_date",
        "part_index",
        demand.DEMAND,
        *demand.FEATURES,
        "split_name",
    )


def forecast_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal state needed for each part's next forecast step."""
    recent = col("recent")
    return demand.forecast_state(daily_demand(spark, data_dir)).select(
        "part_name",
        "last_date",
        array_join(recent.cast("array<string>"), ",").alias("recent_values"),
        *(feature.alias(name) for name, feature in demand.lag_features(recent).items()),
    )


def forecast_recursive_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week per part with the linear rule, the fallback when no model can be trained."""
    state = demand.forecast_state(daily_demand(spark, data_dir))
    return demand.forecast_recursive(state, demand.linear_rule)


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each part's demand as a baseline for the trained model."""
    return demand.smooth_demand(daily_demand(spark, data_dir))


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous forecast totals for each part."""
    return demand.compare_forecast_totals(read_input(spark, data_dir, "past_forecasts"))


def top_forecast_parts(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the parts with the highest demand in the latest forecast."""
    latest_forecast = demand.get_latest_forecast(
        read_input(spark, data_dir, "past_forecasts")
    )
    sort_order = [desc("next_7_day_total"), asc("part_name")]
    return get_top_rows(demand.forecast_totals(latest_forecast), sort_order, count)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each published forecast against actual demand, by forecast horizon."""
    forecasts = read_input(spark, data_dir, "past_forecasts")
    return demand.forecast_accuracy(forecasts, daily_demand(spark, data_dir))
