"""Document quality scoring with boosted trees over text statistics.

Spark computes the statistics, so only ten features per document are sent to Python.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, xxhash64

from quaywatch.llm.boosted_trees import (
    BoostedTrees,
    BoostingSettings,
    fit_boosted_trees,
)
from quaywatch.llm.corpus import get_labelled_texts, resolve_quality_labels
from quaywatch.llm.text_statistics import FEATURES, with_statistics
from quaywatch.llm.workers import with_computed_columns

MAX_TRAINING_ROWS = 50_000


def _feature_array() -> Column:
    return array(*(col(name).cast("double") for name in FEATURES))


def _as_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, len(FEATURES))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit the classifier on at most `max_rows` labelled documents, sampled by id hash.

    Duplicate rows count once. Null ids and labels are ignored, and an id with conflicting labels
    is treated as low quality.
    """
    sampled_labels = (
        resolve_quality_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    stats = with_statistics(get_labelled_texts(docs, sampled_labels))
    examples = stats.select(
        "doc_id", _feature_array().alias("features"), "quality"
    ).distinct()
    # One id can map to many texts, so apply the limit to the examples as well.
    sample = (
        examples.orderBy(xxhash64("doc_id", "features"), "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    features = _as_matrix(sample["features"].combine_chunks())
    return fit_boosted_trees(features, sample["quality"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the probability that a document is high quality, based only on its full `text`.

    No shuffle is needed. Null text is scored as empty, texts may be any length, and identical texts
    get the same score. All rows are preserved, including duplicates, and empty input returns an
    empty result. An existing `score` column is overwritten.
    """
    wrapped = docs.drop("score").select(struct("*").alias("row"), "text")
    features = with_statistics(wrapped).select(
        "row", _feature_array().alias("features")
    )
    scored = with_computed_columns(
        features,
        col("features"),
        "score double",
        lambda batch: [model.predict(_as_matrix(batch))],
    )
    return scored.select("row.*", "score")
