"""Train gradient-boosted trees for several hyperparameter settings in shared passes over the data.

Every `GBTRegressor` fit caches its own copy of the rows, as objects, and rewrites two more for each
tree. Here the rows are binned once, using one byte per feature. One pass per tree level then
aggregates the histograms for all settings, and tasks return only those aggregates.

Split thresholds, gains and step sizes match `GBTRegressor` with squared loss, so the trees do too.
As in Spark, floating-point rounding breaks ties between equally good splits.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice, pairwise
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, asinh, col, expr, posexplode, when

from quaywatch.scratch import cached
from quaywatch.session import run_concurrently

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 10
_TREES_PER_REFRESH = 5
_JOINT_CELLS = 4_096
_MIN_JOINT_ROWS = 10_000
_MIN_DERIVED_ROWS = 50_000

# Spark samples 10,000 rows to find thresholds, which almost surely includes a value this frequent.
_MIN_VALUE_FREQUENCY = 0.002
_MAX_BINS = 32


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


@dataclass(frozen=True)
class _Tree:
    """A regression tree over binned features.

    Split n is a (leaf, feature, bin) that moves the leaf's rows above that bin to new leaf n + 1.
    `moments` holds the count, the sum and the sum of squares of the targets in each leaf.
    """

    depth: int
    weight: float
    splits: tuple[tuple[int, int, int], ...] = ()
    moments: tuple[np.ndarray, ...] = ()

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(self.splits)))
        for new_leaf, (leaf, feature, split_bin) in enumerate(self.splits, start=1):
            leaves += (
                (leaves == leaf) & (bins[feature] > split_bin)
            ) * leaves.dtype.type(new_leaf - leaf)
        return leaves

    def predict(self, bins: np.ndarray) -> np.ndarray:
        leaf_values = np.array(
            [total / count * self.weight for count, total, _ in self.moments]
        )
        return leaf_values.take(self.leaves(bins))

    def derivable(self, prev_leaf_count: int) -> dict[int, tuple[int, int]]:
        """Map each leaf eligible for histogram subtraction to its (parent, sibling).

        These are the larger children of splits made since the tree had `prev_leaf_count` leaves,
        provided they have at least `_MIN_DERIVED_ROWS` rows. Their histograms equal the parent's
        minus the sibling's, so their rows need not be aggregated.
        """
        derived = {}
        for new_leaf, (parent, _, _) in enumerate(
            self.splits[prev_leaf_count - 1 :], start=prev_leaf_count
        ):
            smaller, larger = sorted(
                (parent, new_leaf), key=lambda leaf: self.moments[leaf][0]
            )
            if self.moments[larger][0] >= _MIN_DERIVED_ROWS:
                derived[larger] = parent, smaller
        return derived

    def deepened(self, histograms: np.ndarray, sizes: Sequence[int]) -> "_Tree":
        """Return the tree with each leaf's best split applied, if that split reduces variance."""
        cumulative = [
            hist.cumsum(2) for hist in np.split(histograms, np.cumsum(sizes)[:-1], 2)
        ]
        left = np.concatenate(cumulative, 2)
        right = np.concatenate([hist[..., -1:] - hist for hist in cumulative], 2)
        candidates = [
            (feature, split_bin)
            for feature, size in enumerate(sizes)
            for split_bin in range(size)
        ]
        splits = list(self.splits)
        moments = list(self.moments or [(left + right)[:, 0, 0]])
        for leaf, variance in enumerate(
            [_variance(leaf_moments) for leaf_moments in moments]
        ):
            valid = np.flatnonzero((left[0, leaf] > 0) & (right[0, leaf] > 0))
            low = left[:, leaf, valid]
            high = right[:, leaf, valid]
            count = moments[leaf][0]
            gains = (
                variance
                - low[0] / count * _variance(low)
                - high[0] / count * _variance(high)
            )
            if (
                self.depth
                and abs(variance) >= np.finfo(float).eps
                and gains.max(initial=0) > 0
            ):
                best = gains.argmax()
                splits.append((leaf, *candidates[valid[best]]))
                moments[leaf] = low[:, best]
                moments.append(high[:, best])
        return _Tree(self.depth, self.weight, tuple(splits), tuple(moments))


def _sample_split_thresholds(df: DataFrame, feature: str, seed: int) -> list[float]:
    """Return Spark's candidate split thresholds for a feature.

    They are read from a tree fitted to predict the feature itself, which uses every threshold.
    """
    labelled_df = df.select(feature, asinh(feature).alias("label"))
    train_df = VectorAssembler(inputCols=[feature], outputCol="features").transform(
        labelled_df
    )
    tree = DecisionTreeRegressor(maxDepth=30, maxBins=_MAX_BINS, seed=seed).fit(
        train_df
    )
    return sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))


def _find_split_thresholds(
    df: DataFrame, features: Sequence[str], seed: int
) -> list[list[float]]:
    """Return the split thresholds for each feature.

    A feature whose values are all small, frequent, non-negative integers gets one bin per value.
    """
    values_df = df.select(posexplode(array(*features)).alias("place", "value"))
    small_int = when(
        expr(f"value >= 0 AND value < {_MAX_BINS} AND value = rint(value)"),
        values_df[1],
    )
    value_counts = values_df.groupBy("place", small_int).count().collect()

    def find_thresholds(feature_index: int) -> list[float]:
        counts = {
            value: count
            for index, value, count in value_counts
            if index == feature_index
        }
        if None in counts or min(counts.values()) < _MIN_VALUE_FREQUENCY * sum(
            counts.values()
        ):
            return _sample_split_thresholds(df, features[feature_index], seed)
        return [(low + high) / 2 for low, high in pairwise(sorted(counts))]

    return run_concurrently(
        df.sparkSession, [partial(find_thresholds, i) for i in range(len(features))]
    )


def _to_binned_blocks(df: DataFrame, thresholds: Sequence[Sequence[float]]) -> RDD:
    """Convert feature and label rows to (bins, labels) blocks, with bins indexed [feature, row]."""

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels = (column.to_numpy() for column in batch.columns)
            bins = np.array(list(map(np.searchsorted, thresholds, features)), np.uint8)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def merge_batches(batches: Iterator[Row]) -> Iterator[tuple]:
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            bins = [
                np.frombuffer(batch.bins, np.uint8).reshape(len(thresholds), -1)
                for batch in chunk
            ]
            yield np.hstack(bins), np.hstack(
                [np.frombuffer(batch.labels) for batch in chunk]
            )

    return df.mapInArrow(bin_batches, "bins binary, labels binary").rdd.mapPartitions(
        merge_batches
    )


@contextmanager
def _persisted(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def _predict(
    trees: Iterable[_Tree], bins: np.ndarray, base_predictions: np.ndarray
) -> np.ndarray:
    return sum((tree.predict(bins) for tree in trees), base_predictions)


def _with_predictions(forests: Sequence[Sequence[_Tree]], block: tuple) -> tuple:
    bins, labels = block
    return (
        bins,
        labels,
        [_predict(trees, bins, np.zeros(len(labels))) for trees in forests],
    )


def _joint_codes(
    bins: np.ndarray, sizes: Sequence[int]
) -> list[tuple[list[int], np.ndarray]]:
    """Combine adjacent features into joint bin codes, if the row count justifies the overhead."""
    max_cells = _JOINT_CELLS if bins.shape[1] >= _MIN_JOINT_ROWS else 0
    joint_codes = []
    for size, codes in zip(sizes, bins.astype(np.uint16)):
        if joint_codes and prod(joint_codes[-1][0]) * size <= max_cells:
            shape, prev_codes = joint_codes.pop()
            joint_codes.append(([*shape, size], prev_codes * size + codes))
        else:
            joint_codes.append(([size], codes))
    return joint_codes


def _build_histograms(
    joint_codes: list, leaves: np.ndarray, targets: np.ndarray, leaf_mask: list
) -> np.ndarray:
    """Compute target moments by leaf and bin, concatenating the bins of all features.

    `leaf_mask` selects the leaves to aggregate. The others get zeros.
    """
    rows = slice(None)
    if not all(leaf_mask):
        rows = np.flatnonzero(
            np.any([leaves == i for i, selected in enumerate(leaf_mask) if selected], 0)
        )
    leaf_count = len(leaf_mask)
    stride = max(prod(shape) for shape, _ in joint_codes)
    offsets = leaves[rows].astype(np.intp) * stride
    targets = targets[rows]
    terms = (None, targets, targets * targets)
    histograms = []
    for shape, codes in joint_codes:
        cells = offsets + codes[rows]
        moments = np.array(
            [np.bincount(cells, term, leaf_count * stride) for term in terms], float
        )
        moments = moments.reshape(3, leaf_count, stride)[..., : prod(shape)]
        for size in shape:
            moments = moments.reshape(3, leaf_count, size, -1)
            histograms.append(moments.sum(3))
            moments = moments.sum(2)
    return np.concatenate(histograms, 2)


def _build_level_histograms(
    sizes: Sequence[int], recent: list, slope: int, growing: dict, block: tuple
) -> list[np.ndarray]:
    """Build one block's histograms for each growing tree.

    The block's cached predictions exclude the `recent` trees, so those are applied here.
    """
    bins, labels, predictions = block
    joint_codes = _joint_codes(bins, sizes)
    histograms = []
    for trial, (tree, derived) in growing.items():
        targets = slope * (labels - _predict(recent[trial], bins, predictions[trial]))
        leaf_mask = [leaf not in derived for leaf in range(len(tree.splits) + 1)]
        histograms.append(
            _build_histograms(joint_codes, tree.leaves(bins), targets, leaf_mask)
        )
    return histograms


def _merge_sums(sums: Sequence, more: Sequence) -> list:
    return list(map(np.add, sums, more))


def _grow_trees(
    scored_rdd: RDD,
    sizes: Sequence[int],
    recent: list,
    slope: int,
    roots: Sequence[_Tree],
) -> list[_Tree]:
    """Grow the next tree for every trial, using one shared pass per tree level."""
    trees, prev_histograms = list(roots), {}
    for level in range(max(1, *(tree.depth for tree in trees))):
        growing = {
            trial: (
                tree,
                tree.derivable(prev_histograms[trial].shape[1]) if level else {},
            )
            for trial, tree in enumerate(trees)
            if level < max(1, tree.depth)
        }
        sums = scored_rdd.map(
            partial(_build_level_histograms, sizes, recent, slope, growing)
        ).reduce(_merge_sums)
        for (trial, (tree, derived)), histograms in zip(growing.items(), sums):
            for leaf, (parent, sibling) in derived.items():
                histograms[:, leaf] = (
                    prev_histograms[trial][:, parent] - histograms[:, sibling]
                )
            trees[trial], prev_histograms[trial] = (
                tree.deepened(histograms, sizes),
                histograms,
            )
    return trees


def _boost(
    blocks: RDD,
    sizes: Sequence[int],
    trials: Sequence[tuple[int, float]],
    tree_count: int,
) -> list[tuple[_Tree, ...]]:
    """Train a boosted ensemble for each trial.

    The first tree fits the labels, and later trees fit the negative gradient of the squared loss.
    Every few trees, predictions are recomputed directly from the blocks and cached. This keeps
    their lineage one step long, so no checkpointing is needed.
    """
    forests = [() for _ in trials]
    for start in range(0, tree_count, _TREES_PER_REFRESH):
        with _persisted(blocks.map(partial(_with_predictions, forests))) as scored_rdd:
            for iteration in range(start, min(start + _TREES_PER_REFRESH, tree_count)):
                recent = [forest[start:] for forest in forests]
                roots = [
                    _Tree(depth, rate if iteration else 1.0) for depth, rate in trials
                ]
                trees = _grow_trees(
                    scored_rdd, sizes, recent, 2 if iteration else 1, roots
                )
                forests = [(*forest, tree) for forest, tree in zip(forests, trees)]
    return forests


def _sum_errors(
    forests: Sequence[Sequence[_Tree]], block: tuple
) -> tuple[np.ndarray, int]:
    bins, labels = block

    def sum_errors_by_iteration(trees: Sequence[_Tree]) -> list[float]:
        staged_predictions = accumulate(tree.predict(bins) for tree in trees)
        return [
            np.abs(labels - predictions).sum() for predictions in staged_predictions
        ]

    return np.array([sum_errors_by_iteration(trees) for trees in forests]), len(labels)


def errors_by_tree(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    trials: Sequence[tuple[int, float]],
    tree_count: int,
    seed: int,
) -> list[list[float]]:
    """Return the test MAE after each boosting iteration for every (depth, learning rate) trial.

    Neither DataFrame may be empty. Split thresholds depend on partitioning, so `train` must have
    deterministic partitions and row order (see `checkpoint_training_data`).
    """
    if tree_count < 1 or not all(
        depth >= 0 and 0 < rate <= 1 for depth, rate in trials
    ):
        raise ValueError(
            f"Cannot boost {tree_count} trees with the depths and rates {trials}"
        )
    columns = [col(name).cast("double") for name in (*features, label)]
    with cached(train.select(*columns)) as cached_df:
        thresholds = _find_split_thresholds(cached_df, features, seed)
        with _persisted(_to_binned_blocks(cached_df, thresholds)) as blocks:
            forests = _boost(
                blocks, [len(edges) + 1 for edges in thresholds], trials, tree_count
            )
    errors_rdd = _to_binned_blocks(test.select(*columns), thresholds).map(
        partial(_sum_errors, forests)
    )
    error_sums, row_count = errors_rdd.reduce(_merge_sums)
    return (error_sums / row_count).tolist()
