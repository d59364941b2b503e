"""Predict late-delivery risk and lead time at the time an order is placed.

Both models train on shipments ordered up to a cutoff and score those ordered after it. Carriers,
warehouses and parts, including nulls, are one-hot encoded, and unseen values have no weight. The
category indexes are DataFrames and are never collected. `shipments` is the staging view.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    col,
    date_sub,
    datediff,
    dayofweek,
    greatest,
    lit,
    log,
    struct,
    zeroifnull,
)

from quaywatch.models.training import checkpoint_training_data
from quaywatch.operators.ordered_groups import with_global_position
from quaywatch.operators.relational import max_subquery
from quaywatch.operators.skew import dimension_join
from quaywatch.scratch import materialize
from quaywatch.session import run_concurrently

RECENT_DAYS = 28

_CATEGORICAL_FEATURES = ("carrier_name", "warehouse_id", "part_name")
_WEEKDAY_FEATURES = ("order_weekday", "promised_weekday")
_NUMERIC_FEATURES = (
    "allowed_days",
    "log_allowed_days",
    "days_promised_too_early",
    "log_quantity",
)

# L2 regularization strength, relative to the weight of one row. It is the same for every
# coefficient, so a category needs several shipments before it moves the score.
_PRIOR_WEIGHT = 4.0


def _with_order_features(shipments: DataFrame, recent_days: int) -> DataFrame:
    promised_days = datediff("promised_delivery_date", "order_date")
    allowed_days = zeroifnull(promised_days)
    cutoff = max_subquery(shipments, date_sub("order_date", recent_days))
    return shipments.withColumns(
        {
            "promised_days": promised_days,
            "allowed_days": allowed_days,
            "log_allowed_days": asinh(allowed_days),
            # Promised dates before the order date get their own coefficient to avoid biasing others.
            "days_promised_too_early": greatest(-allowed_days, lit(0)),
            "log_quantity": log(greatest("quantity", lit(1))),
            "order_weekday": zeroifnull(dayofweek("order_date")),
            "promised_weekday": zeroifnull(dayofweek("promised_delivery_date")),
            "is_recent": col("order_date") > cutoff,
        }
    )


def _build_category_index(train: DataFrame, column: str) -> DataFrame:
    """Index a column's distinct values from 1, wrapped in a struct for a null-safe join key."""
    categories_df = train.select(struct(column).alias("_name")).distinct()
    return materialize(with_global_position(categories_df, ["_name"], f"{column}_slot"))


def _with_category_indices(df: DataFrame, index_dfs: list[DataFrame]) -> DataFrame:
    """Add category indices. Unseen values get 0, which is unused in training and has no weight."""
    for column, index_df in zip(_CATEGORICAL_FEATURES, index_dfs):
        keyed_df = df.withColumn("_name", struct(column))
        joined_df = dimension_join(keyed_df, index_df, "_name", "left")
        df = joined_df.drop("_name").fillna({f"{column}_slot": 0})
    return df


def _score_recent(
    orders: DataFrame,
    label: Column,
    make_estimator: Callable[..., Estimator],
    score: Column,
) -> DataFrame:
    """Fit on the earlier orders that have a label, and add a `score` to the recent ones."""
    labelled_df = orders.filter(~col("is_recent") & label.isNotNull())
    input_cols = [
        "shipment_id",
        *_CATEGORICAL_FEATURES,
        *_WEEKDAY_FEATURES,
        *_NUMERIC_FEATURES,
    ]
    train = materialize(
        labelled_df.select(*input_cols, label.cast("double").alias("label"))
    )
    recent_df = orders.filter("is_recent")
    row_count = train.count()
    if row_count == 0:
        return recent_df.withColumn("score", lit(None).cast("double"))

    index_dfs = run_concurrently(
        orders.sparkSession,
        [partial(_build_category_index, train, name) for name in _CATEGORICAL_FEATURES],
    )
    category_cols = [
        *(f"{name}_slot" for name in _CATEGORICAL_FEATURES),
        *_WEEKDAY_FEATURES,
    ]
    one_hot_cols = [f"{name}_indicators" for name in category_cols]
    stages = [
        OneHotEncoder(
            inputCols=category_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *one_hot_cols], outputCol="features"
        ),
        make_estimator(
            regParam=_PRIOR_WEIGHT / row_count,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        ),
    ]
    indexed_df = _with_category_indices(train, index_dfs).drop(*_CATEGORICAL_FEATURES)
    model = Pipeline(stages=stages).fit(
        checkpoint_training_data(indexed_df, row_count, ["shipment_id"])
    )
    return model.transform(_with_category_indices(recent_df, index_dfs)).withColumn(
        "score", score
    )


def late_delivery_risk(
    shipments: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Predict the probability that each recent shipment misses its promised date."""
    labelled_df = shipments.withColumn("is_late", ~col("is_on_time"))
    orders = _with_order_features(labelled_df, recent_days)
    make_estimator = partial(LogisticRegression, family="binomial")
    scored_df = _score_recent(
        orders, col("is_late"), make_estimator, vector_to_array("probability")[1]
    )
    return scored_df.select(
        "shipment_id", "is_late", col("score").alias("late_probability")
    )


def lead_time_estimate(
    shipments: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Predict the lead time in days for each recent shipment.

    The target is the delay relative to the promised date. Huber loss keeps outliers, such as very
    late or misdated deliveries, from biasing all estimates.
    """
    orders = _with_order_features(shipments, recent_days)
    delay_days = col("lead_time_days") - col("allowed_days")
    predicted_days = greatest(col("allowed_days") + col("prediction"), lit(0.0))
    return _score_recent(
        orders, delay_days, partial(LinearRegression, loss="huber"), predicted_days
    ).select(
        "shipment_id",
        "promised_days",
        "lead_time_days",
        col("score").alias("predicted_days"),
    )
