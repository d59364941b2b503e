"""Language identification for documents, with rejection of low-confidence predictions.

Training uses local SGD: in each round, a few tasks run SGD on their own shard of the examples and
the resulting models are averaged. The examples stay on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    row_number,
    xxhash64,
)

from quaywatch.domain import SEED
from quaywatch.llm.corpus import sanitise_text
from quaywatch.llm.subword_model import Bag, SubwordModel, subword_bag
from quaywatch.llm.workers import ship_library, with_computed_columns
from quaywatch.scratch import stored

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65

# Small shards run extra epochs to reach at least this many SGD steps per round.
_MIN_STEPS = 1_000


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    Up to `max_examples` full texts are sampled, with an equal quota per language, and split into
    `shares` training shards plus one calibration shard. More than `max_languages` distinct labels
    raises an error.
    """

    max_examples: int = 8_000
    max_languages: int = 256
    bucket_bits: int = 16
    width: int = 16
    shares: int = 4
    averagings: int = 2
    epochs_between: int = 2
    learning_rate: float = 0.3
    seed: int = SEED


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier and its language labels, in alphabetical order."""

    languages: list[str]
    bucket_bits: int
    classifier: SubwordModel

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count for each text."""
        logits = np.zeros((len(texts), len(self.languages)))
        n_subwords = np.zeros(len(texts), int)
        for i, text in enumerate(texts.to_pylist()):
            bag = subword_bag(text, self.bucket_bits)
            logits[i], n_subwords[i] = self.classifier.logits(bag), bag[1].sum()
        return logits, n_subwords


def _sample_examples(
    docs: DataFrame, settings: LanguageSettings
) -> tuple[list[str], DataFrame]:
    """Return the languages and a bounded sample of distinct texts, labelled and sharded."""
    labelled = docs.select(
        col("lang").cast("string"), sanitise_text().alias("text")
    ).filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hashed = labelled.withColumn(
        "draw", xxhash64("text", lit(settings.seed)) / 2.0**64 + 0.5
    )
    counts_df = hashed.groupBy("lang").agg(approx_count_distinct("draw"))
    lang_counts = dict(counts_df.orderBy("lang").take(settings.max_languages + 1))
    if len(lang_counts) > settings.max_languages:
        raise ValueError(
            f"lang has more than {settings.max_languages} different values"
        )
    quota = max(1, settings.max_examples // max(len(lang_counts), 1))

    # Pre-filter to slightly more than the quota, so the window sorts a bounded number of texts.
    position = array_position(lit(list(lang_counts)).cast("array<string>"), col("lang"))
    fractions = lit([1.25 * quota / n for n in lang_counts.values()]).cast(
        "array<double>"
    )
    indexed = hashed.withColumn("label", (position - 1).cast("int"))
    candidates = indexed.filter(col("draw") <= get(fractions, col("label")))
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "text")) - 1
    sample = candidates.distinct().withColumn("turn", rank).filter(col("turn") < quota)
    shard = col("turn") % (settings.shares + 1)
    return list(lang_counts), stored(
        sample.select("label", "turn", shard.alias("share"), "text")
    )


def _iter_sgd_steps(
    bags: list[Bag], labels: list[int], round_index: int, settings: LanguageSettings
) -> Iterator[tuple[Bag, int, float]]:
    """Yield a shard's shuffled SGD steps. The learning rate decays to 0 across all rounds."""
    rng = np.random.default_rng([settings.seed, round_index])
    epochs = max(settings.epochs_between, ceil(_MIN_STEPS / len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]).tolist()
    for step, example in enumerate(order):
        progress = (round_index + step / len(order)) / settings.averagings
        yield bags[example], labels[example], settings.learning_rate * (1 - progress)


def _train_and_average(
    examples: DataFrame,
    base_model: SubwordModel,
    round_index: int,
    settings: LanguageSettings,
) -> SubwordModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        bags = [
            subword_bag(text.as_py(), settings.bucket_bits) for text in shard["text"]
        ]
        model = base_model.descend(
            _iter_sgd_steps(bags, shard["label"].to_pylist(), round_index, settings)
        )
        return pa.table(
            {"weights": [model.embeddings.tobytes() + model.output.tobytes()]}
        )

    by_shard = examples.repartitionById(settings.shares, "share").groupBy("share")
    # Sort for determinism, because floating-point summation is order-dependent.
    shard_models = sorted(
        by_shard.applyInArrow(train_shard, "weights binary").collect()
    )
    mean_weights = np.mean(
        [np.frombuffer(row.weights, np.float32) for row in shard_models], axis=0
    )
    embeddings, output = np.split(mean_weights, [base_model.embeddings.size])
    return SubwordModel(
        embeddings.reshape(-1, settings.width), output.reshape(settings.width, -1)
    )


def _calibrate(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    def compute_logits(texts: pa.Array) -> tuple:
        logits, n_subwords = model.weigh(texts)
        return list(logits), n_subwords

    scored = with_computed_columns(
        examples, col("text"), "logits array<double>, subwords long", compute_logits
    )
    table = (
        scored.drop("text")
        .toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
    )
    logits = np.reshape(table["logits"].to_pylist(), (-1, len(model.languages)))
    n_subwords = table["subwords"].to_numpy()
    labels = table["label"].to_numpy()
    return replace(
        model, classifier=model.classifier.calibrated(logits, n_subwords, labels)
    )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on a sample bounded by `settings.max_examples`.

    Rows with a null `lang` or no letters are ignored, and duplicate texts count once. If no rows
    remain, the model has no languages. The result is independent of partitioning and the cluster.
    """
    ship_library(docs.sparkSession)
    languages, examples = _sample_examples(docs, settings)
    bits = settings.bucket_bits
    classifier = SubwordModel.untrained(
        bits, settings.width, len(languages), settings.seed
    )
    if not languages:
        return LanguageModel(languages, bits, classifier)
    is_training = col("share") < settings.shares
    training_examples = examples.filter(is_training)
    for round_index in range(settings.averagings):
        classifier = _train_and_average(
            training_examples, classifier, round_index, settings
        )
    return _calibrate(
        LanguageModel(languages, bits, classifier), examples.filter(~is_training)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a low-confidence flag `rejected`.

    Prediction uses only `text`, without truncation, and needs no shuffle. Texts that are null or
    have no letters are labelled `und`, scored 0 and rejected, as is every text if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    empty input returns an empty result. Existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> tuple:
        languages = broadcast_model.value.languages
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if languages:
            logits, n_subwords = broadcast_model.value.weigh(texts)
            valid = n_subwords > 0
            probs = broadcast_model.value.classifier.probabilities(
                logits[valid], n_subwords[valid]
            )
            predictions[valid] = np.array(languages, object)[probs.argmax(axis=1)]
            scores[valid] = probs.max(axis=1)
        return predictions, scores, (scores == 0) | (scores < min_confidence)

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(docs, sanitise_text(), schema, predict_batch)
