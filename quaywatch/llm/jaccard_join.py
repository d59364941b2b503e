"""Near-duplicate document clustering by exact Jaccard similarity of word shingles.

Identical shingle sets are deduplicated and sets that provably have no match are pruned. The rest
are joined through the token-group matrix, and the resulting edges are grouped into connected
components. Nothing is capped or sampled; the only approximation is that shingles are compared by
64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from quaywatch.llm import token_groups
from quaywatch.llm.components import connected_components
from quaywatch.llm.corpus import sanitise_text
from quaywatch.llm.shingles import shingle_sets
from quaywatch.llm.shuffles import size_shuffle_partitions
from quaywatch.llm.workers import Batches, rechunk_batches, map_batches
from quaywatch.operators.skew import dimension_join
from quaywatch.scratch import stored

_ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: long, text_hash: long>"
_HASH_BYTES = 8


@dataclass(frozen=True)
class JaccardSettings:
    """Two documents match if the similarity of their `width`-word shingles is at least `threshold`.

    `group_sets` bounds the work per task and has no effect on the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    group_sets: int = token_groups.GROUP_SETS


def _row_key() -> Column:
    """Build a join key for a row's text that handles null and duplicate ids. Null ids sort last."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast(_ROW_KEY_TYPE).alias("row_key")


def _compute_row_signatures(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute each row's unique `row_id` and its shingle set's `digest`, `size` and `witnesses`.

    Witnesses are the shingles at the low end of the hash range. That slice is wide enough that a
    mostly unique text has more unshared shingles in it than a matching text could have in total.
    """
    witness_fraction = min(1, (1 - settings.threshold) * Fraction(5, 3))
    max_witness = int((2**64 - 1) * witness_fraction) - 2**63

    def compute_signatures(batches: Batches) -> Iterator[tuple]:
        for chunk in rechunk_batches(batches, "text"):
            sets = list(shingle_sets(chunk["text"], settings.width))
            yield (
                chunk["row_key"],
                [xxh3_128_digest(tokens) for tokens in sets],
                [len(tokens) for tokens in sets],
                [
                    tokens[: np.searchsorted(tokens, max_witness, "right")]
                    for tokens in sets
                ],
            )

    texts = docs.select(_row_key(), sanitise_text().alias("text"))
    schema = f"row_key {_ROW_KEY_TYPE}, digest binary, size long, witnesses array<long>"
    signatures = map_batches(texts, schema, compute_signatures)
    return stored(signatures.withColumn("row_id", monotonically_increasing_id()))


def _filter_candidate_sets(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune sets that have too many unshared witnesses to reach `threshold`."""
    hashed = signatures.withColumn("set", xxhash64("digest"))
    exploded = hashed.select("row_id", "set", explode("witnesses").alias("witness"))
    witness_stats = exploded.groupBy("witness").agg(
        F.min("row_id").alias("set_id"),
        (F.min("set") == F.max("set")).alias("unshared"),
    )
    unshared_counts = witness_stats.filter("unshared").groupBy("set_id").count()
    max_overlap = col("size") - zeroifnull("count")
    can_match = threshold.denominator * max_overlap >= threshold.numerator * col("size")
    return (
        sets.join(unshared_counts, "set_id", "left")
        .filter(can_match)
        .select("set_id", "row_key")
    )


def _recompute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing every document's."""

    def compute_shingles(batches: Batches) -> Iterator[tuple]:
        for chunk in rechunk_batches(batches, "text"):
            sets = list(shingle_sets(chunk["text"], width))
            yield chunk["set_id"], list(map(len, sets)), sets

    joined = dimension_join(
        docs.select(_row_key(), "text"), candidates, "row_key", "inner"
    )
    texts = joined.select("set_id", sanitise_text().alias("text")).distinct()
    return map_batches(
        texts, "set_id long, size long, tokens array<long>", compute_shingles
    )


def _find_component_min_keys(
    docs: DataFrame, signatures: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Map each `digest` in a multi-row component to the component's minimum row key, `first`."""
    threshold = settings.threshold
    by_set = signatures.filter("size > 0").groupBy("digest", "size")
    min_aggs = F.min("row_id").alias("set_id"), F.min("row_key").alias("row_key")
    sets = stored(by_set.agg(*min_aggs, count("*").alias("rows")))

    candidates = stored(
        _recompute_shingle_sets(
            docs,
            stored(_filter_candidate_sets(signatures, sets, threshold)),
            settings.width,
        )
    )
    ranked = stored(token_groups.rank_tokens(candidates, threshold))
    edges = stored(
        token_groups.find_similarity_edges(ranked, threshold, settings.group_sets)
    )
    roots = connected_components(edges).withColumnRenamed("node", "set_id")

    with_roots = dimension_join(sets, roots, "set_id", "left").filter(
        "root IS NOT NULL OR rows > 1"
    )
    members = with_roots.withColumn("root", coalesce("root", "set_id"))
    min_keys = stored(members.groupBy("root").agg(F.min("row_key").alias("first")))
    return stored(
        dimension_join(members, min_keys, "root", "inner").select("digest", "first")
    )


def _assign_components(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's `row_key`, `size` and minimum component key `first` (null if unmatched)."""
    signatures = _compute_row_signatures(docs, settings)
    (shingle_bytes,) = signatures.agg(F.sum("size") * _HASH_BYTES).first()
    with size_shuffle_partitions(docs.sparkSession, shingle_bytes):
        min_keys = _find_component_min_keys(docs, signatures, settings)
    return dimension_join(signatures, min_keys, "digest", "left").select(
        "row_key", "size", "first"
    )


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Texts are compared in full regardless of length, and the threshold is inclusive. Null or blank
    texts never match. Each row is matched on its own text, so duplicate rows share a component.
    `component_id` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns an empty result.
    """
    doc_id = col("row_key.doc_id")
    component_id = coalesce("first.doc_id", doc_id).alias("component_id")
    return _assign_components(docs, settings).select(
        doc_id, col("size").alias("n_shingles"), component_id
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component found by `jaccard_components`.

    All columns are preserved regardless of name. Duplicate rows are reduced to one, unless their
    text has no words.
    """
    matched = _assign_components(docs, settings).filter(isnotnull("first"))
    keep_flags = matched.select(
        "row_key", (col("row_key") == col("first")).alias("stays")
    )
    wrapped = docs.select(_row_key(), struct("*").alias("row"))
    flagged = dimension_join(wrapped, stored(keep_flags.distinct()), "row_key", "left")
    representatives = flagged.filter("stays").dropDuplicates(["row_key"])
    return flagged.filter(isnull("stays")).unionByName(representatives).select("row.*")
