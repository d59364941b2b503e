"""Backtest and tune demand models with time series cross-validation.

Fold n tests on the n-th week back from the latest row and trains on all earlier data.
Input rows must have no missing features. They are read many times, so they should be materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, lit

from quaywatch import schemas
from quaywatch.models.demand_model import DemandSettings, trial_errors
from quaywatch.models.part_layout import PartLayout
from quaywatch.models.training import NoTrainingRows
from quaywatch.operators.demand import DEMAND, HOLDOUT_DAYS, mean_absolute_error
from quaywatch.operators.relational import create_literal_df
from quaywatch.schemas import DATE, DOUBLE, INT, LONG
from quaywatch.session import run_concurrently

BACKTEST_SCHEMA = schemas.build_schema(
    fold=INT,
    cutoff_date=DATE,
    train_rows=LONG,
    test_rows=LONG,
    last_value_mae=DOUBLE,
    train_mean_mae=DOUBLE,
    model_mae=DOUBLE,
)


@dataclass(frozen=True)
class Fold:
    """A time-based train/test split. `cutoff` is None if the input is empty."""

    number: int
    cutoff: date | None
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int

    def usable(self) -> bool:
        """Return whether both the training set and the test set are non-empty."""
        return self.train_rows > 0 and self.test_rows > 0


@dataclass(frozen=True)
class SearchGrid:
    """Hyperparameter values to evaluate in every combination."""

    depths: Sequence[int] = (2, 3)
    rates: Sequence[float] = (0.05, 0.1)
    trees: Sequence[int] = (10, 25, 50, 100)


def weekly_folds(df: DataFrame, count: int) -> list[Fold]:
    """Return one fold for each of the last `count` weeks, newest first."""
    (max_date,) = df.agg(F.max("order_date")).first()

    def build_fold(number: int) -> Fold:
        cutoff = max_date and max_date - timedelta(days=number * HOLDOUT_DAYS)
        days_after_cutoff = datediff("order_date", lit(cutoff))
        in_train = days_after_cutoff <= 0
        in_test = days_after_cutoff.between(1, HOLDOUT_DAYS)
        row_counts = df.agg(count_if(in_train), count_if(in_test)).first()
        return Fold(
            number, cutoff, df.filter(in_train), df.filter(in_test), *row_counts
        )

    return [build_fold(number) for number in range(1, count + 1)]


def _score_fold(fold: Fold, layout: PartLayout, settings: DemandSettings) -> tuple:
    errors = (None, None, None)
    if fold.usable():
        (train_mean,) = fold.train.agg(avg(DEMAND)).first()
        baselines = (col("lag_1"), lit(train_mean))
        (error_curve,) = trial_errors(fold.train, fold.test, layout, [settings])
        errors = (
            *fold.test.agg(*map(mean_absolute_error, baselines)).first(),
            error_curve[-1],
        )
    return fold.number, fold.cutoff, fold.train_rows, fold.test_rows, *errors


def backtest(
    df: DataFrame, layout: PartLayout, settings: DemandSettings, folds: int = 3
) -> DataFrame:
    """Return the per-fold MAE of the model and of the last-value and training-mean baselines."""
    spark = df.sparkSession
    jobs = [
        partial(_score_fold, fold, layout, settings) for fold in weekly_folds(df, folds)
    ]
    return create_literal_df(spark, run_concurrently(spark, jobs), BACKTEST_SCHEMA)


def grid_search(
    df: DataFrame, layout: PartLayout, grid: SearchGrid, folds: int = 2
) -> dict[DemandSettings, float]:
    """Return the MAE, averaged across folds, for every combination in the grid.

    Every prefix of a boosted ensemble is itself a model, so one fit evaluates all tree counts.
    Fits within a fold share their passes over the data.
    """
    usable_folds = [fold for fold in weekly_folds(df, folds) if fold.usable()]
    if not usable_folds:
        raise NoTrainingRows(
            "No fold has both rows to train on and rows to validate on"
        )
    trials = [
        DemandSettings(trees=max(grid.trees), depth=depth, rate=rate)
        for depth, rate in product(grid.depths, grid.rates)
    ]
    jobs = [
        partial(trial_errors, fold.train, fold.test, layout, trials)
        for fold in usable_folds
    ]
    error_curves = run_concurrently(df.sparkSession, jobs)

    errors = {}
    for settings, *fold_curves in zip(trials, *error_curves):
        for tree_count in grid.trees:
            errors[replace(settings, trees=tree_count)] = fmean(
                curve[tree_count - 1] for curve in fold_curves
            )
    return errors
