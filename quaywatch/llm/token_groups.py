"""Exact Jaccard similarity self-join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are grouped, and each group is stored with the union of its tokens. The token-group
matrix identifies candidate group pairs. A set's overlap with a group's union is an upper bound on
its overlap with any member, so only sets that pass this filter are verified against the members.

Each set is a row of `set_id`, `size` and `tokens`. `tokens` holds only tokens shared with another
set, rarest first. Tokens unique to a set cannot match, so they count only towards its `size`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from quaywatch.llm import ragged
from quaywatch.llm.shuffles import tiled_join
from quaywatch.llm.workers import Batches, rechunk_batches, map_batches
from quaywatch.operators.skew import dimension_join, lookup_join
from quaywatch.scratch import stored

GROUP_SETS = 256

_GROUP_TOKENS = 1 << 18
_COLUMNS_PER_PRODUCT = 1 << 14

_MEMBER_FIELDS = ("set_ids", "sizes", "lengths", "union", "places")
_GROUP_SCHEMA = (
    "group_id long, block long, set_ids array<long>, sizes array<long>, lengths array<long>, "
    "union array<long>, places array<int>, "
    "token array<long>, smallest array<long>, reach array<long>"
)


def _meets_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
):
    """Check whether two sets meet the Jaccard threshold, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def rank_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep each set's shared `tokens`, rarest first, and drop sets with too few of them to match.

    Adds `rarity`, the mean inverse token frequency, which is lowest for the original among its
    variants.
    """
    postings = sets.select("set_id", "size", explode("tokens").alias("token"))
    counts = postings.groupBy("token").agg(count("*").alias("sets"))
    frequencies = stored(counts.filter("sets > 1"))
    shared = lookup_join(postings, frequencies, ["token"], "inner").repartition(
        "set_id"
    )
    ranked = shared.groupBy("set_id", "size").agg(
        sort_array(collect_list(struct("sets", "token"))).alias("ranked")
    )
    n_unshared = (col("size") - size("ranked")).cast("double")
    rarity = aggregate(
        "ranked.sets", n_unshared, lambda acc, freq: acc + 1 / freq
    ) / col("size")
    max_overlap = size("ranked").cast("long")
    return ranked.filter(
        _meets_threshold(max_overlap, max_overlap + col("size"), threshold)
    ).select(
        "set_id", "size", col("ranked.token").alias("tokens"), rarity.alias("rarity")
    )


def _assign_cluster_centres(
    sets: DataFrame, threshold: Fraction, group_sets: int
) -> DataFrame:
    """Assign each set a `centre`: the lowest-rarity set with which it shares a prefix token.

    In clusters too large for one group, sets that match the centre are marked `attached`. They are
    already connected through it, so their groups need not be compared with each other.
    """
    prefix_len = size("tokens") - floor(col("size") * float(threshold)) + 1
    prefixes = sets.select(
        "set_id", "rarity", explode(F.slice("tokens", 1, prefix_len)).alias("token")
    )
    token_centres = prefixes.groupBy("token").agg(
        F.min(struct("rarity", "set_id")).alias("best")
    )
    candidates = lookup_join(prefixes, token_centres, ["token"], "inner")
    centres = stored(
        candidates.groupBy("set_id").agg(F.min("best")["set_id"].alias("centre"))
    )

    large_clusters = centres.groupBy("centre").count().filter(col("count") > group_sets)
    centre_lookup = sets.select("set_id", struct("size", "tokens")).toDF(
        "centre", "hub"
    )
    large_centres = stored(
        dimension_join(centre_lookup, large_clusters, "centre", "left_semi")
    )
    members = dimension_join(sets, centres, "set_id", "inner")
    joined = dimension_join(members, large_centres, "centre", "left")
    overlap = array_size(array_intersect("hub.tokens", "tokens")).cast("long")
    is_attached = _meets_threshold(
        overlap, col("size") + col("hub.size"), threshold
    ).eqNullSafe(True)
    return joined.select(
        "set_id", "size", "tokens", "centre", is_attached.alias("attached")
    )


def _build_group_row(members: pa.RecordBatch, threshold: Fraction) -> tuple:
    """Build a group's row: its members as indices into their token union, and its matrix cells.

    Applies prefix filtering: in a matching pair, the rarest common token must be followed by enough
    tokens in both sets. Only prefix tokens therefore get a cell, whose `reach` is the size of the
    largest set that could still match.
    """
    set_ids = members["set_id"].to_numpy()
    sizes = members["size"].to_numpy()
    lengths = np.diff(ragged.list_offsets(members["tokens"]))
    union, token_indices = np.unique(
        members["tokens"].flatten().to_numpy(), return_inverse=True
    )

    set_size = np.repeat(sizes, lengths)
    remaining = np.repeat(lengths, lengths) - ragged.local_indices(lengths)
    in_prefix = _meets_threshold(remaining, remaining + set_size, threshold)
    size_limit = (
        remaining + remaining * threshold.denominator // threshold.numerator - set_size
    )
    cells, cell_indices = np.unique(token_indices[in_prefix], return_inverse=True)
    min_size = np.full(len(cells), sizes.max())
    max_match_size = np.zeros(len(cells), np.int64)
    np.minimum.at(min_size, cell_indices, set_size[in_prefix])
    np.maximum.at(max_match_size, cell_indices, size_limit[in_prefix])

    # A cluster's attached groups share one matrix block. Every other group has its own block.
    cluster_id = members["family"][0].as_py()
    block = cluster_id if cluster_id < 0 else set_ids[0]
    member_fields = set_ids, sizes, lengths, union, token_indices.astype(np.int32)
    return set_ids[0], block, *member_fields, union[cells], min_size, max_match_size


def _build_groups(
    clusters: DataFrame, threshold: Fraction, group_sets: int
) -> DataFrame:
    def build_rows(batches: Batches) -> Iterator[Iterator]:
        rows, n_tokens = [], 0
        for members in rechunk_batches(
            batches, "tokens", _GROUP_TOKENS, group_sets, key="family"
        ):
            rows.append(_build_group_row(members, threshold))
            n_tokens += len(members["tokens"].flatten())
            if n_tokens >= _GROUP_TOKENS:
                yield zip(*rows)
                rows, n_tokens = [], 0
        if rows:
            yield zip(*rows)

    cluster_id = when(col("attached"), -1 - col("centre")).otherwise(col("centre"))
    members = clusters.select(cluster_id.alias("family"), "size", "set_id", "tokens")
    # Range partitioning splits large clusters across tasks and keeps similar-sized sets together.
    sort_cols = ("family", "size", "set_id")
    sorted_members = members.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return map_batches(sorted_members, _GROUP_SCHEMA, build_rows)


def _build_token_group_matrix(groups: DataFrame) -> DataFrame:
    """Return the (`token`, `block`) cells whose size bounds could match another cell of that token.

    This prunes all cells for passages that many texts share but that are too short to give a match.
    """
    cells = groups.select("block", inline(arrays_zip("token", "smallest", "reach")))
    token_bounds = cells.groupBy("token").agg(
        F.min("smallest").alias("least"),
        F.max("reach").alias("furthest"),
        (F.min("block") < F.max("block")).alias("shared"),
    )
    candidate_tokens = stored(token_bounds.filter("shared AND furthest >= least"))
    with_bounds = lookup_join(cells, candidate_tokens, ["token"], "inner")
    candidate_cells = with_bounds.filter("reach >= least AND furthest >= smallest")
    return candidate_cells.groupBy("token", "block").agg(
        F.min("smallest").alias("smallest"), F.max("reach").alias("reach")
    )


def _find_candidate_pairs(groups: DataFrame, tile_rows: int) -> DataFrame:
    """Return the (`query_group`, `group_id`) pairs that the token-group matrix cannot prune."""
    matrix = stored(_build_token_group_matrix(groups))
    query_cells = matrix.select(
        "token", struct("block", "smallest", "reach").alias("query")
    )
    matches = tiled_join(query_cells, matrix, "token", tile_rows).filter(
        "query.block < block AND query.reach >= smallest AND reach >= query.smallest"
    )
    pairs = (
        matches.select("query.block", "block")
        .toDF("query_group", "group_id")
        .distinct()
    )

    # The pairs still hold block ids. Expand each attached cluster's block into its groups.
    attached = groups.filter("block < 0").select("block", "group_id")
    for side in () if attached.isEmpty() else pairs.columns:
        pairs, is_cluster = stored(pairs), col(side) < 0
        expanded = tiled_join(
            pairs.filter(is_cluster), attached.toDF(side, "member"), side, tile_rows
        )
        member_pairs = expanded.drop(side).withColumnRenamed("member", side)
        pairs = pairs.filter(~is_cluster).unionByName(member_pairs)
    return pairs


@dataclass(frozen=True)
class _Group:
    set_ids: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    union: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, group_struct: pa.StructScalar) -> "_Group":
        return cls(*(group_struct[name].values.to_numpy() for name in _MEMBER_FIELDS))

    def holds(self, token_indices: np.ndarray) -> np.ndarray:
        """Return a boolean member-by-token incidence matrix for the given indices into `union`."""
        columns = np.full(len(self.union), -1)
        columns[token_indices] = np.arange(len(token_indices))
        incidence = np.zeros((len(self.sizes), len(token_indices) + 1), bool)
        incidence[
            np.repeat(np.arange(len(self.sizes)), self.lengths), columns[self.places]
        ] = True
        return incidence[:, :-1]


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return at most one edge per set, preserving the connected components of `adjacency`."""
    ids = np.concatenate([left, right])
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            edges = np.column_stack([ids, np.concatenate([left, right])])
            return edges[edges[:, 0] != edges[:, 1]]
        left = next_left


def _verify_group_pair(
    queries: _Group, group: _Group, threshold: Fraction
) -> np.ndarray:
    """Return spanning forest edges for the matches between the sets in `queries` and `group`."""
    _, query_idx, group_idx = np.intersect1d(
        queries.union, group.union, True, return_indices=True
    )
    query_matrix = queries.holds(query_idx)
    max_overlap = query_matrix.sum(axis=1)
    is_candidate = _meets_threshold(
        max_overlap,
        queries.sizes + np.maximum(max_overlap, group.sizes.min()),
        threshold,
    )
    if not is_candidate.any():
        return np.empty((0, 2), np.int64)

    query_matrix = query_matrix[is_candidate]
    group_matrix = group.holds(group_idx)
    overlaps = np.zeros((len(query_matrix), len(group_matrix)), np.int64)
    for start in range(0, len(group_idx), _COLUMNS_PER_PRODUCT):
        cols = slice(start, start + _COLUMNS_PER_PRODUCT)
        product = query_matrix[:, cols].astype(np.float32) @ group_matrix[
            :, cols
        ].T.astype(np.float32)
        overlaps += product.astype(np.int64)
    adjacency = _meets_threshold(
        overlaps, queries.sizes[is_candidate, None] + group.sizes, threshold
    )
    return _build_spanning_forest(
        queries.set_ids[is_candidate], group.set_ids, adjacency
    )


def find_similarity_edges(
    sets: DataFrame, threshold: Fraction, group_sets: int = GROUP_SETS
) -> DataFrame:
    """Return (`left`, `right`) edges with the same connected components as the similarity graph.

    Expects ranked sets. Each task compares two groups at a time, each of at most `group_sets` sets.
    """

    def verify_pairs(batches: Batches) -> Iterator[np.ndarray]:
        for batch in filter(len, batches):
            sides = (map(_Group.of, batch[side]) for side in ("queries", "members"))
            edges = np.concatenate(
                [_verify_group_pair(*pair, threshold) for pair in zip(*sides)]
            )
            yield np.unique(edges, axis=0).T

    clusters = _assign_cluster_centres(sets, threshold, group_sets)
    groups = stored(_build_groups(clusters, threshold, group_sets))
    group_struct = struct(*_MEMBER_FIELDS)
    query_groups = groups.select(
        col("group_id").alias("query_group"), group_struct.alias("queries")
    )
    member_groups = groups.select("group_id", group_struct.alias("members"))
    pairs = stored(_find_candidate_pairs(groups, group_sets))
    cross_pairs = pairs.join(query_groups, "query_group").join(
        member_groups, "group_id"
    )

    unattached = groups.filter((col("block") >= 0) & (size("set_ids") > 1))
    self_pairs = unattached.select(
        group_struct.alias("queries"), group_struct.alias("members")
    )
    candidates = self_pairs.unionByName(
        cross_pairs.select("queries", "members").hint("rebalance")
    )
    centre_edges = groups.filter("block < 0").select(
        explode("set_ids"), -1 - col("block")
    )
    return map_batches(candidates, "left long, right long", verify_pairs).union(
        centre_edges
    )
