"""Quality rules learned from labels and expressed as readable, editable SQL predicates.

Rules are learned by sequential covering, as in IREP (Fürnkranz and Widmer, 1994): grow a
conjunction of thresholds on two thirds of the examples, prune it on the rest, remove the covered
examples, and repeat. Spark aggregates over all labelled rows, and only histograms are collected to
the driver. No Python runs on the executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from quaywatch.llm.corpus import get_labelled_texts
from quaywatch.llm.text_statistics import FEATURES, with_statistics
from quaywatch.scratch import stored

# Fixed rules, applied before the learned ones, that reject short or repetitive texts.
BASE_RULES = ("n_words < 10", "100 * n_repeat_words > 20 * n_words")


@dataclass(frozen=True)
class CoveringSettings:
    """Stopping criteria for sequential covering.

    A rule must cover at least `min_support` bad examples and reach `min_precision` on the pruning
    set. Learning stops at the first rule that fails either requirement.
    """

    max_rules: int = 16
    max_conditions: int = 4
    min_support: int = 3
    min_precision: float = 0.75


def _any_of(rules: Sequence[str]) -> Column:
    return expr(" OR ".join(f"({rule})" for rule in rules) or "false")


def _all_of(conditions: Sequence[str]) -> str:
    return " AND ".join(conditions) or "true"


def first_match(rules: Sequence[str]) -> Column:
    """Build a CASE expression that returns the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(expr(rule), rule)
    return case_expr


def _score_conditions(
    df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[float, str]]:
    """Yield (FOIL gain, condition) for each threshold covering a bad row, using one histogram."""
    binned_df = df.select("is_bad", posexplode("levels").alias("feature", "level"))
    histogram = binned_df.groupBy("feature", "level").agg(
        count_if("is_bad").alias("bad"), count("*").alias("rows")
    )
    for feature_idx, group in groupby(
        sorted(histogram.collect()), key=lambda b: b.feature
    ):
        buckets = list(group)
        total_bad = sum(b.bad for b in buckets)
        total_rows = sum(b.rows for b in buckets)
        bad_below = rows_below = 0
        for bucket, next_bucket in pairwise(buckets):
            bad_below = bad_below + bucket.bad
            rows_below = rows_below + bucket.rows
            threshold = (bucket.level + next_bucket.level) / 2
            below = (bad_below, rows_below)
            above = (total_bad - bad_below, total_rows - rows_below)
            for op, (num_bad, num_covered) in {"<": below, ">=": above}.items():
                if num_bad:
                    gain = num_bad * log(
                        num_bad * total_rows / (num_covered * total_bad)
                    )
                    yield gain, f"{features[feature_idx]} {op} {threshold:.6g}"


def _grow_rule(
    df: DataFrame, features: Sequence[str], max_conditions: int
) -> list[str]:
    conditions = []
    while len(conditions) < max_conditions:
        candidates = _score_conditions(df.filter(_all_of(conditions)), features)
        gain, best_condition = max(
            candidates, key=lambda pair: pair[0], default=(0, "")
        )
        if gain <= 0:
            break
        conditions.append(best_condition)
    return conditions


def _prune_rule(
    df: DataFrame, conditions: Sequence[str], settings: CoveringSettings
) -> str | None:
    """Return the shortest prefix with the best pruning-set score, or None if none qualifies."""
    prefixes = [_all_of(conditions[: i + 1]) for i in range(len(conditions))]
    if not prefixes:
        return None
    is_bad = col("is_bad")
    for_pruning = col("for_pruning")
    masks = (is_bad, for_pruning & is_bad, for_pruning & ~is_bad)
    counts_df = df.agg(
        *(array(*(count_if(expr(rule) & mask) for mask in masks)) for rule in prefixes)
    )
    scores = {
        rule: true_positives
        - settings.min_precision * (true_positives + false_positives)
        for rule, (support, true_positives, false_positives) in zip(
            prefixes, counts_df.first()
        )
        if true_positives and support >= settings.min_support
    }
    return max(
        (rule for rule in scores if scores[rule] >= 0), key=scores.get, default=None
    )


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    settings: CoveringSettings = CoveringSettings(),
) -> list[str]:
    """Learn ordered SQL predicates over numeric `features` that match rows with `quality` 0.

    Rows are assigned to the pruning set by a hash of `doc_id`. Thresholds are midpoints between
    observed values rounded to two significant digits. Ties in gain are broken by the earlier
    feature, then the lower threshold. Rows with a null label or feature are ignored. Returns an
    empty list if there are no bad examples.
    """
    values = (F.round(col(name).cast("double"), 6) for name in features)
    binned_values = array(
        *(format_string("%.1e", value).cast("double") for value in values)
    )
    training_df = stored(
        examples.dropna(subset=[*features, "quality"]).select(
            *features,
            binned_values.alias("levels"),
            (col("quality") == 0).alias("is_bad"),
            (xxhash64("doc_id") % 3 == 0).alias("for_pruning"),
        )
    )
    rules = []
    while len(rules) < settings.max_rules:
        uncovered = training_df.filter(~_any_of(rules))
        conditions = _grow_rule(
            uncovered.filter("NOT for_pruning"), features, settings.max_conditions
        )
        if not (rule := _prune_rule(uncovered, conditions, settings)):
            break
        rules.append(rule)
    return rules


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, settings: CoveringSettings = CoveringSettings()
) -> list[str]:
    """Learn additional rejection rules from all labelled documents that pass the base rules."""
    examples = with_statistics(get_labelled_texts(docs, labels)).filter(
        ~_any_of(BASE_RULES)
    )
    return learn_decision_list(examples, FEATURES, settings)


def apply_quality_rules(docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Add full-text statistics and the `base_failed`, `rejected_by` and `kept` columns.

    Requires no shuffle. Texts may have any length; null and empty texts have no words, so they
    fail the base rules. `rejected_by` holds the first matching rule. All rows are preserved,
    including duplicates, so empty input gives empty output. Existing columns with the same names
    are replaced.
    """
    flagged_df = with_statistics(docs).withColumns(
        {
            "base_failed": _any_of(BASE_RULES),
            "rejected_by": first_match([*BASE_RULES, *rules]),
        }
    )
    return flagged_df.withColumn("kept", isnull("rejected_by"))
