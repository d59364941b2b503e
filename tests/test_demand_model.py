"""Tests for the demand model: holdout accuracy, leakage, persistence, backtesting and tuning."""

import math
from datetime import timedelta
from random import Random
from statistics import fmean

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, date_add, expr, lit, pmod, when

from quaywatch import schemas
from quaywatch.models.demand_model import DemandModel, DemandSettings, trial_errors
from quaywatch.models.demand_selection import SearchGrid, grid_search
from quaywatch.models.part_layout import PartLayout
from quaywatch.models.training import NoTrainingRows
from quaywatch.operators import demand
from quaywatch.plans import learning
from quaywatch.plans.demand import demand_holdout_split, forecast_state
from tests.builders import day, create_df, raw_shipment, shipment, write_inputs
from tests.comparing import assert_rows_equal

# For tests of pipeline behavior, which do not depend on the number of trees.
SMALL_MODEL_SETTINGS = DemandSettings(trees=4)


def orders(days: int = 50, last_week_factor: int = 1) -> list[dict]:
    """Build daily orders for three parts, one order for a rare part and one with a null part."""
    rng = Random(2)
    rows = [
        shipment(
            f"{part}-{n}",
            part_name=part,
            order_date=day(n),
            quantity=(base_demand + rng.randint(0, 5))
            * (last_week_factor if n > days - 7 else 1),
        )
        for part, base_demand in {"": 5, "medium": 50, "large": 500}.items()
        for n in range(1, days + 1)
    ]
    return [
        *rows,
        shipment("once", part_name="rare"),
        shipment("unnamed", part_name=None),
    ]


def test_published_forecast_is_accurate_and_complete(spark, medium_dir, warehouse):
    forecast_pdf = learning.demand_forecast_run(
        spark, medium_dir, warehouse.root
    ).toPandas()

    demand_by_split = (
        demand_holdout_split(spark, medium_dir)
        .toPandas()
        .groupby("split_name")
        .total_quantity
    )
    train = demand_by_split.get_group("train")
    holdout = demand_by_split.get_group("holdout")
    errors = warehouse.forecast_errors.read().first()
    assert errors.holdout_rows == len(holdout)
    assert errors.mae < 0.9 * (holdout - train.mean()).abs().mean()

    state_pdf = (
        forecast_state(spark, medium_dir).toPandas().set_index("part_name").sort_index()
    )
    forecast_by_part = forecast_pdf.groupby("part_name")
    for part, last_date in state_pdf.last_date.items():
        expected_dates = [last_date + timedelta(days=step) for step in range(1, 8)]
        assert sorted(forecast_by_part.get_group(part).order_date) == expected_dates
    mean_predictions = forecast_by_part.predicted_quantity.mean()
    assert mean_predictions.rank().corr(state_pdf.rolling_mean_7.rank()) > 0.8
    assert 0.5 < mean_predictions.sum() / state_pdf.rolling_mean_7.sum() < 2
    saved_regressor = DemandModel.load(
        spark, warehouse.demand_model_path
    ).pipeline.stages[-1]
    assert (saved_regressor.getNumTrees, saved_regressor.getMaxDepth()) == (100, 3)


def test_holdout_demand_does_not_leak_into_training(spark, tmp_path):
    def predict_first_holdout_day(factor: int) -> list:
        data_dir = write_inputs(
            tmp_path / str(factor), shipments=orders(last_week_factor=factor)
        )
        predictions_df = learning.demand_model_holdout(
            spark, data_dir, settings=SMALL_MODEL_SETTINGS
        )
        assert predictions_df.count() == 21
        return (
            predictions_df.where(col("order_date") == day(44))
            .drop("total_quantity")
            .collect()
        )

    assert_rows_equal(predict_first_holdout_day(1), predict_first_holdout_day(100))


def test_saved_model_overwrites_previous_and_scores_unseen_parts(
    spark, tmp_path, warehouse
):
    extract = [raw_shipment(part, part_name=part) for part in ("large", "brand new")]
    invalid_row = raw_shipment(None)
    data_dir = write_inputs(
        tmp_path, shipments=orders(), raw_shipments=[*extract, invalid_row]
    )
    learning.saved_model_scoring(
        spark, data_dir, warehouse.root, DemandSettings(trees=1)
    )
    rows = learning.saved_model_scoring(
        spark, data_dir, warehouse.root, SMALL_MODEL_SETTINGS
    ).collect()
    expected_features = [(row["part_name"], day(2), 10, 10, 10.0) for row in extract]
    assert_rows_equal([row[:5] for row in rows], expected_features)
    for row in rows:
        assert math.isfinite(row.predicted_quantity)
        assert row.predicted_quantity == row.predicted_before_saving


def test_part_encodings_are_unique_and_survive_save_and_load(spark, tmp_path):
    part_names = [f"part {n}" for n in range(600)]
    parts_df = create_df(
        spark, "part_name string", [(name,) for name in [*part_names, "unseen"]]
    )
    layout = PartLayout.of(parts_df.where("part_name != 'unseen'"))
    layout.save(f"{tmp_path}/layout")
    encoded_rows = (
        PartLayout.load(spark, f"{tmp_path}/layout").describe(parts_df).collect()
    )
    assert_rows_equal(encoded_rows, layout.describe(parts_df))

    encodings = {row.part_name: row.indicators_set for row in encoded_rows}
    assert encodings.pop("unseen") == ""
    assert len(set(encodings.values()) - {""}) == len(part_names)
    assert {row.indicator_count for row in encoded_rows} == {10}


def test_model_distinguishes_parts_by_encoding_alone(spark):
    demand_by_part = {f"part {n}": 10 * n for n in range(1, 8)}
    demand_df = create_df(
        spark, f"part_name string, {demand.DEMAND} long", list(demand_by_part.items())
    )
    train_df = demand_df.withColumns(
        {"order_date": lit(day(1)), **dict.fromkeys(demand.FEATURES, lit(1))}
    )
    model = DemandModel.fit(train_df, PartLayout.of(train_df), DemandSettings(trees=1))
    predictions_df = model.predict(train_df).select("part_name", demand.PREDICTION)
    assert dict(predictions_df.collect()) == pytest.approx(demand_by_part)

    encoded_df = model.encode(train_df.replace("part 1", "unseen")).select(
        "part_name", "features"
    )
    encodings = {
        name: list(features[len(demand.FEATURES) :])
        for name, features in encoded_df.collect()
    }
    assert (encodings["part 6"], encodings["unseen"]) == ([0, 1, 1], [0, 0, 0])


def test_fit_is_independent_of_cluster_size(spark, configure, monkeypatch):
    # Use enough rows to run several tasks and make Spark sample its split points.
    train_df = spark.range(24_000).select(
        (col("id") % 200).cast("string").alias("part_name"),
        date_add(lit(day(1)), (col("id") / 200).cast("int")).alias("order_date"),
        *(
            pmod(F.hash("id", lit(name)), lit(5_000)).alias(name)
            for name in demand.FEATURES
        ),
    )
    train_df = train_df.withColumn(demand.DEMAND, col("lag_1") + col("lag_7"))

    def fit_and_predict(parallelism: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        configure({"spark.sql.shuffle.partitions": str(parallelism)})
        model = DemandModel.fit(
            train_df.repartition(parallelism),
            PartLayout.of(train_df),
            SMALL_MODEL_SETTINGS,
        )
        return model.predict(train_df.where("part_name = '7'")).collect()

    assert_rows_equal(fit_and_predict(2), fit_and_predict(16))


def test_insufficient_history_trains_no_model(spark, tmp_path):
    data_dir = write_inputs(tmp_path, shipments=orders(days=12))
    with pytest.raises(NoTrainingRows, match="No rows to train"):
        learning.demand_forecast_run(spark, data_dir)
    assert learning.demand_model_holdout(spark, data_dir).count() == 0
    assert learning.demand_model_tuning(spark, data_dir).count() == 0
    unscored_folds = [
        (n, day(12 - 7 * n), 0, 15 * (n == 1), None, None, None) for n in (1, 2, 3)
    ]
    assert_rows_equal(learning.demand_model_backtest(spark, data_dir), unscored_folds)


def test_backtest_on_empty_input_has_null_cutoffs(spark, empty_dir):
    unscored_folds = [(fold, None, 0, 0, None, None, None) for fold in (1, 2, 3)]
    assert_rows_equal(learning.demand_model_backtest(spark, empty_dir), unscored_folds)


def test_backtest_trains_each_fold_on_data_up_to_its_cutoff(spark, medium_dir):
    rows = demand_holdout_split(spark, medium_dir).collect()
    folds = learning.demand_model_backtest(
        spark, medium_dir, SMALL_MODEL_SETTINGS
    ).collect()
    assert [fold.fold for fold in folds] == [1, 2, 3]
    for fold in folds:
        cutoff = max(row.order_date for row in rows) - timedelta(weeks=fold.fold)
        train_labels = [row.total_quantity for row in rows if row.order_date <= cutoff]
        test_rows = [row for row in rows if 0 < (row.order_date - cutoff).days <= 7]
        last_value_mae = fmean(abs(row.total_quantity - row.lag_1) for row in test_rows)
        train_mean_mae = fmean(
            abs(row.total_quantity - fmean(train_labels)) for row in test_rows
        )
        assert_rows_equal(
            [fold[1:6]],
            [
                (
                    cutoff,
                    len(train_labels),
                    len(test_rows),
                    last_value_mae,
                    train_mean_mae,
                )
            ],
        )
        assert fold.model_mae < train_mean_mae


def test_tuning_saves_model_with_lowest_validation_mae(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path, shipments=orders())
    grid = SearchGrid(depths=(1, 2), rates=(0.1,), trees=(1, 3))
    trials = sorted(
        learning.demand_model_tuning(spark, data_dir, warehouse.root, grid).collect()
    )
    validation_maes = [trial.validation_mae for trial in trials]
    assert len(trials) == 4 and validation_maes == sorted(validation_maes)

    # A depth-1 tree has a single split, so it cannot separate three demand levels.
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert (best_trial.position, best_trial.depth) == (
        1,
        2,
    ) and best_trial.holdout_mae < 5
    saved_regressor = DemandModel.load(
        spark, warehouse.demand_model_path
    ).pipeline.stages[-1]
    assert (saved_regressor.getNumTrees, saved_regressor.getMaxDepth()) == (
        best_trial.trees,
        best_trial.depth,
    )


def test_spark_job_count_does_not_scale_with_grid_size(spark, tmp_path):
    features_df = learning.materialize_features(
        create_df(spark, schemas.SHIPMENTS, orders())
    )
    complete_df = demand.filter_complete_features(features_df)
    layout = PartLayout.of(features_df)
    sc = spark.sparkContext

    def count_search_jobs(*learning_rates: float) -> int:
        job_group = f"{tmp_path} {learning_rates}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            grid = SearchGrid(depths=(2,), rates=learning_rates, trees=(4,))
            assert len(grid_search(complete_df, layout, grid, folds=1)) == len(
                learning_rates
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_search_jobs(0.05, 0.1, 0.2, 0.3) < 1.2 * count_search_jobs(0.1)


@pytest.mark.parametrize("row_count", [300, 100_000])
def test_batched_trial_errors_match_individually_fitted_models(spark, row_count):
    # The larger dataset covers sampled split points, multiple tasks, multi-indicator encodings and a rare indicator.
    part_col = when(col("id") == 1, "rare").otherwise((col("id") % 31).cast("string"))
    cardinalities = zip(demand.FEATURES, (7, 31, 50, 5_000, 1_000_000))
    df = spark.range(row_count).select(
        part_col.alias("part_name"),
        date_add(lit(day(1)), (col("id") / 31).cast("int")).alias("order_date"),
        (col("id") % 10 == 0).alias("is_test"),
        *(
            pmod(F.hash("id", lit(name)), lit(count)).alias(name)
            for name, count in cardinalities
        ),
    )
    base_demand = when(col("part_name") == "rare", 10**6).otherwise(
        crc32("part_name") % 3_000
    )
    df = df.withColumn(
        demand.DEMAND, base_demand + expr("lag_7 + rolling_mean_7 div (lag_1 + 99)")
    )
    train_df = df.where("NOT is_test")
    test_df = df.where("is_test")
    layout = PartLayout.of(df)
    trials = [
        DemandSettings(7, depth, rate)
        for depth, rate in [(0, 0.1), (2, 0.05), (3, 0.3)]
    ]
    for trial, errors in zip(
        trials, trial_errors(train_df, test_df, layout, trials), strict=True
    ):
        expected_errors = DemandModel.fit(train_df, layout, trial).errors_by_tree(
            test_df
        )
        assert errors == pytest.approx(expected_errors, rel=1e-9)
