"""A single gradient-boosted model of next-day demand for all parts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from quaywatch.domain import FORECAST_DAYS, SEED
from quaywatch.models import boosting
from quaywatch.models.part_layout import PartLayout
from quaywatch.models.training import NoTrainingRows, checkpoint_training_data
from quaywatch.operators.demand import (
    DEMAND,
    FEATURES,
    LOOKBACK,
    PREDICTION,
    forecast_recursive,
)
from quaywatch.sources import files


@dataclass(frozen=True)
class DemandSettings:
    """Gradient boosting hyperparameters for the demand model."""

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    seed: int = SEED


def _feature_columns(layout: PartLayout) -> list[str]:
    return [*FEATURES, *layout.indicators]


def _prepare_training_data(train: DataFrame, layout: PartLayout) -> DataFrame:
    row_count = train.count()
    if row_count == 0:
        raise NoTrainingRows(
            "No rows to train the demand model on: a part needs more than "
            f"{LOOKBACK} days of demand before the held-out period"
        )
    return checkpoint_training_data(
        layout.encode(train), row_count, ["part_name", "order_date"]
    )


def _build_pipeline(layout: PartLayout, settings: DemandSettings) -> Pipeline:
    assembler = VectorAssembler(
        inputCols=_feature_columns(layout), outputCol="features"
    )
    regressor = GBTRegressor(
        labelCol=DEMAND,
        predictionCol=PREDICTION,
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.rate,
        seed=settings.seed,
    )
    return Pipeline(stages=[assembler, regressor])


@dataclass(frozen=True)
class DemandModel:
    """The fitted pipeline and the part layout that it was fitted with."""

    layout: PartLayout
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        layout: PartLayout,
        settings: DemandSettings = DemandSettings(),
    ) -> "DemandModel":
        """Fit the model on rows with no missing features."""
        return cls(
            layout,
            _build_pipeline(layout, settings).fit(
                _prepare_training_data(train, layout)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        """Load a model written by `save`. Raises `TableNotReady` if there is none."""
        return cls(
            PartLayout.load(spark, f"{path}/parts"),
            PipelineModel.load(f"{path}/pipeline"),
        )

    def save(self, path: str) -> None:
        """Save the pipeline and the layout, replacing any existing model as a unit."""
        with files.replacing(self.layout.parts.sparkSession, path) as staging_path:
            self.pipeline.save(f"{staging_path}/pipeline")
            self.layout.save(f"{staging_path}/parts")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted_quantity` column to feature rows."""
        return self.pipeline.transform(self.layout.encode(df)).select(
            *df.columns, PREDICTION
        )

    def forecast(self, state: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
        """Forecast demand for every part in `state`, including parts unseen in training."""
        return forecast_recursive(
            self.layout.encode(state), self.pipeline.transform, horizon
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the part indicator columns and the `features` vector used by the regressor."""
        return self.pipeline.stages[0].transform(self.layout.encode(df))

    def errors_by_tree(self, df: DataFrame) -> list[float]:
        """Return the mean absolute error on feature rows after each boosting iteration."""
        return list(
            self.pipeline.stages[-1].evaluateEachIteration(self.encode(df), "absolute")
        )


def trial_errors(
    train: DataFrame,
    test: DataFrame,
    layout: PartLayout,
    trials: Sequence[DemandSettings],
) -> list[list[float]]:
    """Fit all `trials` together on `train` and return each one's per-iteration MAE on `test`.

    The trials may differ only in depth and learning rate.
    """
    ((tree_count, seed),) = {(trial.trees, trial.seed) for trial in trials}
    params = [(trial.depth, trial.rate) for trial in trials]
    datasets = _prepare_training_data(train, layout), layout.encode(test)
    return boosting.errors_by_tree(
        *datasets, _feature_columns(layout), DEMAND, params, tree_count, seed
    )
