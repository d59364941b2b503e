"""Jobs that train, evaluate, save and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quaywatch import schemas
from quaywatch.models import delivery
from quaywatch.models.demand_model import DemandModel, DemandSettings
from quaywatch.models.demand_selection import SearchGrid, backtest, grid_search
from quaywatch.models.part_layout import PartLayout
from quaywatch.models.training import NoTrainingRows
from quaywatch.operators import demand
from quaywatch.operators.demand import DEMAND, PREDICTION
from quaywatch.operators.relational import create_literal_df
from quaywatch.plans.star import stg_shipments
from quaywatch.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT
from quaywatch.scratch import materialize
from quaywatch.sources.extract import read_valid_extract
from quaywatch.sources.inputs import read_input
from quaywatch.sources.tables import empty
from quaywatch.sources.warehouse import Warehouse

HOLDOUT_PREDICTIONS = schemas.build_schema(
    part_name=TEXT, order_date=DATE, total_quantity=LONG, predicted_quantity=DOUBLE
)
TRIALS = schemas.build_schema(
    position=INT,
    trees=INT,
    depth=INT,
    rate=DOUBLE,
    validation_mae=DOUBLE,
    is_best=BOOLEAN,
)


def materialize_features(shipments: DataFrame) -> DataFrame:
    """Materialize the demand features to avoid recomputing them on every training pass."""
    return materialize(demand.demand_features(demand.daily_demand(shipments)))


def _split_train_holdout(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = demand.add_holdout_split(demand.filter_complete_features(features))
    return split.filter("split_name = 'train'"), split.filter("split_name = 'holdout'")


def fit_and_score(
    warehouse: Warehouse, features: DataFrame, settings: DemandSettings
) -> tuple[DemandModel, DataFrame]:
    """Fit the model with the last week held out and write the holdout error metrics.

    Returns the model and its one-step-ahead predictions for the holdout rows.
    """
    train, holdout = _split_train_holdout(features)
    model = DemandModel.fit(train, PartLayout.of(features), settings)
    predictions = model.predict(holdout).select(
        "part_name", "order_date", DEMAND, PREDICTION
    )
    warehouse.forecast_errors.replace(demand.forecast_errors(predictions))
    return model, predictions


def publish_forecast(
    warehouse: Warehouse, features: DataFrame, settings: DemandSettings
) -> DataFrame:
    """Fit and save the model, then overwrite the forecast table with each part's 7-day forecast."""
    model, _ = fit_and_score(warehouse, features, settings)
    model.save(warehouse.demand_model_path)
    return warehouse.forecast.replace(model.forecast(demand.forecast_state(features)))


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_features(read_input(spark, data_dir, "shipments"))


def demand_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Train the demand model and publish a seven-day forecast for every part.

    Raises `NoTrainingRows` if no part has enough history.
    """
    return publish_forecast(
        Warehouse(spark, out_dir), _load_features(spark, data_dir), settings
    )


def demand_model_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Predict daily demand for the last week, which is held out from training."""
    try:
        return fit_and_score(
            Warehouse(spark, out_dir), _load_features(spark, data_dir), settings
        )[1]
    except NoTrainingRows:
        return empty(spark, HOLDOUT_PREDICTIONS)


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DemandSettings = DemandSettings(),
) -> DataFrame:
    """Save and reload the demand model, then predict next-day demand from the extract.

    Includes the in-memory model's prediction to verify that the round trip is lossless.
    """
    path = Warehouse(spark, out_dir).demand_model_path
    features = _load_features(spark, data_dir)
    train, _ = _split_train_holdout(features)
    model = DemandModel.fit(train, PartLayout.of(features), settings)
    model.save(path)

    state = demand.forecast_state(
        demand.daily_demand(read_valid_extract(spark, data_dir))
    )
    predictions = model.predict(demand.add_next_day_features(state))
    predictions = predictions.withColumnRenamed(PREDICTION, "predicted_before_saving")
    input_columns = ("part_name", "order_date", "lag_1", "lag_7", "rolling_mean_7")
    reloaded_predictions = DemandModel.load(spark, path).predict(predictions)
    return reloaded_predictions.select(
        *input_columns, PREDICTION, "predicted_before_saving"
    )


def demand_part_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the demand model's encoding of each loaded part and flag unseen parts in the extract.

    The layout is saved and reloaded, so the encoding depends only on the saved files.
    """
    path = Warehouse(spark, out_dir).path("forecast/part_layout")
    tables = ("shipments", "raw_shipments")
    loaded, extract = (
        read_input(spark, data_dir, name).select("part_name") for name in tables
    )
    PartLayout.of(loaded).save(path)
    return PartLayout.load(spark, path).describe(loaded.union(extract))


def demand_model_backtest(
    spark: SparkSession, data_dir: str, settings: DemandSettings = DemandSettings()
) -> DataFrame:
    """Backtest the demand model on each of the last three weeks against two naive baselines."""
    features = _load_features(spark, data_dir)
    return backtest(
        demand.filter_complete_features(features), PartLayout.of(features), settings
    )


def demand_model_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: SearchGrid = SearchGrid(),
) -> DataFrame:
    """Grid-search hyperparameters on the weeks before the holdout and save the best model.

    Returns the trials ranked from best to worst. The last week is excluded from model selection,
    so the best model's `holdout_mae` is free of selection bias. With insufficient history, no
    rows are returned and no model is saved.
    """
    warehouse = Warehouse(spark, out_dir)
    results = warehouse.table(
        "forecast/tuning", schemas.build_schema(TRIALS, holdout_mae=DOUBLE)
    )
    features = _load_features(spark, data_dir)
    try:
        maes = grid_search(
            _split_train_holdout(features)[0], PartLayout.of(features), grid
        )
    except NoTrainingRows:
        return results.replace(empty(spark, TRIALS))

    ranked = sorted(
        maes, key=lambda params: (maes[params], params.trees, params.depth, params.rate)
    )
    model, _ = fit_and_score(warehouse, features, ranked[0])
    model.save(warehouse.demand_model_path)

    trials = [
        (rank, params.trees, params.depth, params.rate, maes[params], rank == 1)
        for rank, params in enumerate(ranked, start=1)
    ]
    holdout_mae = when(
        col("is_best"), warehouse.forecast_errors.read().select("mae").scalar()
    )
    report = create_literal_df(spark, trials, TRIALS).withColumn(
        "holdout_mae", holdout_mae
    )
    return results.replace(report)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each shipment from the last four weeks."""
    return delivery.late_delivery_risk(stg_shipments(spark, data_dir))


def lead_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lead time in days for each shipment from the last four weeks."""
    return delivery.lead_time_estimate(stg_shipments(spark, data_dir))
