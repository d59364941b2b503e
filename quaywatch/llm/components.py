"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from quaywatch.operators.skew import dimension_join
from quaywatch.scratch import stored


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(col("node").alias(column), col("root").alias("_name"))
    joined_df = dimension_join(df, lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_name", column)).drop("_name")


def _pick_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `root`: itself or a neighbour, whichever has the lowest seeded hash."""
    min_key = least(
        *(array(xxhash64(side, lit(seed)), side) for side in ("left", "right"))
    )
    nodes = edges.select(
        explode(array("left", "right")).alias("node"), min_key.alias("first")
    )
    return nodes.groupBy("node").agg(F.min("first")[1].alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a (`left`, `right`) edge list to the `root` of its connected component.

    Each iteration merges nodes that picked the same neighbour, so even a long chain contracts in
    a logarithmic number of iterations. Every iteration is checkpointed, and the edges of a
    high-degree node are never gathered in a single task.
    """
    mappings = []
    while not (mappings and edges.isEmpty()):
        # Reuse each seed for two iterations, the number needed to contract a star graph.
        mapping = stored(_pick_min_neighbours(edges, seed=len(mappings) // 2))
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "left", mapping), "right", mapping
        ).filter("left != right")
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        edges = stored(contracted.select(*endpoints).distinct())

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = stored(_relabel_nodes(mapping, "root", roots))
    return roots.select("node", "root")
