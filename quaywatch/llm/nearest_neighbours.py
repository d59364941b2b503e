"""Largest-inner-product search over inverted lists, scanned a block of dimensions at a time.

Every vector is filed under its nearest centroid. A query first scans its own list, which gives it
a floor, and then its other probed lists, where that floor lets most candidates be abandoned early.
Long lists are cut into segments and their queries into blocks, so a task meets one bounded segment
and one bounded block at a time, however many vectors are alike.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quaywatch.domain import SEED
from quaywatch.llm import ragged
from quaywatch.llm.dimension_scan import (
    Matches,
    QueryBlock,
    Rotation,
    Segment,
    estimate_scale,
    l2_normalise,
)
from quaywatch.llm.workers import with_computed_columns
from quaywatch.scratch import stored

_SEGMENT_SCHEMA = "list int, segment long, ids array<long>, vectors binary, scale double, blocks array<binary>"
_MATCH_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "double", "list": "int32"}
)
_RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
_ROWS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class IndexSettings:
    """The shape of an index.

    There is a list per `list_vectors` vectors, up to `max_lists`; beyond that the lists grow. Their
    centroids are fitted on a sample of at most `max_training_values` numbers. All rows are indexed.
    """

    list_vectors: int = 512
    max_lists: int = 4096
    max_training_values: int = 1 << 23
    iterations: int = 10
    segment_vectors: int = 2048
    block_columns: int = 16
    seed: int = SEED


@dataclass(frozen=True)
class SearchSettings:
    """What a search returns, and how hard it tries.

    As many lists are probed as hold `target_recall` of the true neighbours of `calibration_queries`
    queries, found by brute force. `significance` is each test's chance of abandoning a candidate
    that is only just good enough.
    """

    neighbours: int = 20
    target_recall: float = 0.97
    calibration_queries: int = 256
    significance: float = 0.01
    block_queries: int = 1024


@dataclass(frozen=True)
class VectorIndex:
    """Stored tables with a row per segment and per list, and what was used to lay them out."""

    segments: DataFrame
    lists: DataFrame
    centroids: np.ndarray
    rotation: Rotation


def _as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # NaN compares above infinity, and a null component makes the whole test null.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    usable = isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    return rows.where(usable).select(col("vec_id").cast("long"), vector.alias("vector"))


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    fitting = vectors.where(size("vector") == dimensions)
    return stored(fitting.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """For each vector, its `count` most aligned centroids, best first."""
    nearest = []
    for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
        distances = (
            -l2_normalise(vectors[start : start + _ROWS_PER_PRODUCT]) @ centroids.T
        )
        order = (
            distances.argmin(1, keepdims=True)
            if count == 1
            else distances.argsort(1, "stable")
        )
        nearest.append(order[:, :count].astype(np.int32))
    return np.concatenate(nearest)


def _assign_lists(vectors: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def choose(lists: pa.Array) -> list[pa.Array]:
        nearest = _find_nearest_centroids(_as_matrix(lists), shared.value, count)
        return [
            ragged.to_list_array(nearest.ravel(), np.arange(len(lists) + 1) * count)
        ]

    return with_computed_columns(vectors, col("vector"), "lists array<int>", choose)


def _fit_centroids(
    vectors: DataFrame, dimensions: int, settings: IndexSettings
) -> np.ndarray:
    """Spherical k-means on the vectors whose ids hash lowest."""
    total = vectors.count()
    most = max(1, settings.max_training_values // dimensions)
    if not total:
        return np.ones((1, dimensions))
    draw = xxhash64("vec_id", lit(settings.seed))
    chosen = broadcast(vectors.select("vec_id").orderBy(draw, "vec_id").limit(most))
    drawn = (
        vectors.join(chosen, "vec_id").select(draw.alias("draw"), "vector").toArrow()
    )
    sample = l2_normalise(_as_matrix(drawn.sort_by("draw")["vector"]))

    centroids = sample[
        : min(ceil(total / settings.list_vectors), settings.max_lists)
    ].copy()
    for _ in range(settings.iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        moved = sums.any(axis=1)
        centroids[moved] = l2_normalise(sums[moved])
    return centroids


def _count_salt_buckets(rows: DataFrame, rows_per_part: int, name: str) -> DataFrame:
    """Into how many parts of bounded size each list's rows are dealt. It has a row per list."""
    parts = F.ceil(F.count("*") / rows_per_part).alias(name)
    return broadcast(stored(rows.groupBy("list").agg(parts)))


def _salt_bucket(key: str, parts: str) -> Column:
    return pmod(xxhash64(key), col(parts))


def _explode_salt_buckets(parts: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(parts) - 1))


def build_index(
    rows: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index the `embedding` of every `vec_id`.

    No part is taken by a row whose id is null, or whose vector is null, empty or zero, holds a null
    or non-finite value, or has another length than most. An id on several rows counts once, with
    its smallest vector. Other columns are ignored, and no rows give an empty index.
    """
    usable = _filter_valid_vectors(rows)
    (dimensions,) = usable.agg(coalesce(mode(size("vector"), True), lit(1))).first()
    vectors = _deduplicate_vectors(usable, dimensions)
    centroids = _fit_centroids(vectors, dimensions, settings)
    rotation = Rotation.random(dimensions, settings.block_columns, settings.seed)

    def lay_out(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("vec_id")
        members = _as_matrix(segment["vector"])
        scale = estimate_scale(members)
        return pa.table(
            {
                "list": segment["list"][:1],
                "segment": segment["segment"][:1],
                "ids": [segment["vec_id"].to_numpy()],
                "vectors": [members.tobytes()],
                "scale": [scale],
                "blocks": [
                    [block.tobytes() for block in rotation.blocks(members / scale)]
                ],
            }
        )

    filed = stored(
        _assign_lists(vectors, centroids, 1).withColumn("list", col("lists")[0])
    )
    lists = _count_salt_buckets(filed, settings.segment_vectors, "segments")
    parted = filed.join(lists, "list").withColumn(
        "segment", _salt_bucket("vec_id", "segments")
    )
    segments = stored(
        parted.groupBy("list", "segment").applyInArrow(lay_out, _SEGMENT_SCHEMA)
    )
    return VectorIndex(segments, lists, centroids, rotation)


def _read_segment(row: dict) -> Segment:
    ids = np.array(row["ids"], np.int64)
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in row["blocks"]
    ]
    return Segment(
        ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1), row["scale"], blocks
    )


def _scan_probed_segments(
    index: VectorIndex,
    probes: DataFrame,
    block_queries: int,
    scan: Callable[[Segment, QueryBlock], Matches],
) -> DataFrame:
    """Scan each segment with each block of the queries that probe its `list`."""

    def meet(segment: pa.Table, block: pa.Table) -> pa.Table:
        if not len(segment) or not len(block):
            return _MATCH_SCHEMA.empty_table()
        ids = block["query_id"].to_numpy()
        floors = block["floor"].to_numpy()
        (row,) = segment.to_pylist()
        found = scan(
            _read_segment(row), QueryBlock(ids, _as_matrix(block["vector"]), floors)
        )
        return pa.table(
            [*found, np.full(len(found[0]), row["list"])], schema=_MATCH_SCHEMA
        )

    probes = probes.select("list", "query_id", "vector", "floor")
    turns = _count_salt_buckets(probes, block_queries, "turns")
    held = index.segments.join(turns, "list").withColumn(
        "turn", _explode_salt_buckets("turns")
    )
    dealt = probes.join(turns, "list").withColumn(
        "turn", _salt_bucket("query_id", "turns")
    )
    asking = dealt.join(index.lists, "list").withColumn(
        "segment", _explode_salt_buckets("segments")
    )
    tile = ("list", "segment", "turn")
    tiles = (
        held.drop("turns").groupBy(*tile).cogroup(asking.drop("turns").groupBy(*tile))
    )
    return tiles.applyInArrow(meet, from_arrow_schema(_MATCH_SCHEMA))


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= count)


def _prepare_queries(index: VectorIndex, rows: DataFrame) -> DataFrame:
    vectors = _deduplicate_vectors(
        _filter_valid_vectors(rows), index.centroids.shape[1]
    )
    return vectors.withColumnRenamed("vec_id", "query_id").withColumn(
        "floor", lit(-np.inf)
    )


def _scan_exhaustively(
    index: VectorIndex, probes: DataFrame, settings: SearchSettings
) -> DataFrame:
    scan = partial(Segment.scan_fully, count=settings.neighbours)
    return _top_k_matches(
        _scan_probed_segments(index, probes, settings.block_queries, scan),
        settings.neighbours,
    )


def _find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, settings: SearchSettings
) -> DataFrame:
    every_list = explode(sequence(lit(0), lit(len(index.centroids) - 1)))
    return _scan_exhaustively(index, queries.withColumn("list", every_list), settings)


def _calibrate_nprobe(
    index: VectorIndex, queries: DataFrame, settings: SearchSettings
) -> int:
    drawn = queries.orderBy(xxhash64("query_id"), "query_id").limit(
        settings.calibration_queries
    )
    sample = stored(_assign_lists(drawn, index.centroids, len(index.centroids)))
    found = _find_exact_neighbours(index, sample, settings).join(
        broadcast(sample), "query_id"
    )
    depths = found.select(array_position("lists", col("list"))).toArrow()[0].to_numpy()
    return (
        int(np.quantile(depths, settings.target_recall, method="higher"))
        if len(depths)
        else 1
    )


def search(
    index: VectorIndex, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Each query's nearest vectors found: `query_id`, `rank` from 1, `vec_id` and `score`.

    `queries` have the columns of the indexed rows, and take part by the same rules. A query's own
    id is no candidate. The score is the exact inner product of the original vectors in double
    precision, and ties go to the smaller id. Without queries or candidates there are no rows.
    """
    asking = _prepare_queries(index, queries)
    count = settings.neighbours
    planned = stored(
        _assign_lists(
            asking, index.centroids, _calibrate_nprobe(index, asking, settings)
        )
    )
    at_home = stored(
        _scan_exhaustively(index, planned.withColumn("list", col("lists")[0]), settings)
    )

    floors = at_home.where(col("rank") == count).select("query_id", "score")
    # A query whose own list is too short might not fill its places, so it probes all the others.
    all_lists = sequence(lit(0), lit(len(index.centroids) - 1))
    probed = when(isnull("score"), all_lists).otherwise(col("lists"))
    probes = planned.join(floors, "query_id", "left").select(
        explode(array_remove(probed, col("lists")[0])).alias("list"),
        "query_id",
        "vector",
        coalesce("score", "floor").alias("floor"),
    )
    rotation = index.rotation
    significance = settings.significance
    scan = partial(
        Segment.scan, count=count, rotation=rotation, significance=significance
    )
    elsewhere = _scan_probed_segments(index, probes, settings.block_queries, scan)
    return _top_k_matches(elsewhere.unionByName(at_home.drop("rank")), count).select(
        *_RESULT_COLUMNS
    )


def exact_search(
    index: VectorIndex, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """What `search` approximates, by scanning every segment in full."""
    asking = _prepare_queries(index, queries)
    return _find_exact_neighbours(index, asking, settings).select(*_RESULT_COLUMNS)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the neighbours in `exact` that are also in `found`; 1 if there are none."""
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    compared = exact.join(hits, ["query_id", "vec_id"], "left")
    (share,) = compared.agg(avg(zeroifnull("hit"))).first()
    return 1.0 if share is None else share
