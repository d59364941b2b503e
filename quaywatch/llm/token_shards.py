"""Store a tokenized corpus as wavelet matrix shards that serve as training data and a token index.

An output folder contains `shards/` and a Parquet `manifest`, which is written last. The manifest
has one row per shard: `file`, `documents`, `tokens` and `start` (its token offset in the corpus).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from quaywatch.llm import ragged, task_files
from quaywatch.llm.corpus import sanitise_text
from quaywatch.llm.ordering import running_totals
from quaywatch.llm.shuffles import size_shuffle_partitions
from quaywatch.llm.wavelet_matrix import WaveletShard, encode_shard
from quaywatch.llm.word_tokens import TOKEN_ID_DTYPE, DocumentTokenizer
from quaywatch.llm.workers import Batches, rechunk_batches, map_batches
from quaywatch.operators.skew import get_shuffle_partitions
from quaywatch.scratch import stored
from quaywatch.sources import files

SHARD_TOKENS = 1 << 23


def write_token_shards(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize `text`, write shards to a new folder in `doc_id` order and return the manifest.

    Texts are shuffled once. Documents are never split across shards, so a shard exceeds
    `shard_tokens` only if a single document does. Task retries are idempotent.

    A null or empty text is encoded as just the end token. Null `doc_id` values sort first. Rows
    with duplicate ids are all written, in a deterministic order based on their text. Other columns
    are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = task_files.require_empty_folder(spark, folder)

    def tokenize(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches, "text"):
            ids = ragged.to_binary_array(*tokenizer.encode(chunk["text"]))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    def write_partition(batches: Batches) -> Iterator[tuple]:
        shards = rechunk_batches(
            tokenize(batches),
            "ids",
            shard_tokens * TOKEN_ID_DTYPE.itemsize,
            shard_tokens,
        )
        for shard_index, shard in enumerate(shards):
            data, offsets = ragged.flatten_bytes(shard["ids"])
            ids = data.view(TOKEN_ID_DTYPE)
            lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
            file = f"shards/{TaskContext.get().partitionId():08d}-{shard_index:06d}.wavelet"
            task_files.publish(
                f"{folder}/{file}", encode_shard(shard["doc_id"], lengths, ids)
            )
            yield [file], [len(shard)], [len(ids)]

    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    keyed_df = texts.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange("doc_id", "digest", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "digest").select(
        "doc_id", "text"
    )
    with size_shuffle_partitions(
        spark, texts.agg(F.sum(octet_length("text"))).first()[0]
    ):
        shard_stats = stored(
            map_batches(
                sorted_df, "file string, documents long, tokens long", write_partition
            )
        )
    shard_offsets = running_totals(shard_stats, ["file"], "tokens")
    shard_offsets.select("row.*", col("before").alias("start")).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest and add each shard's fully qualified `path`."""
    root = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.withColumn("path", concat(lit(f"{root}/"), "file"))


def _map_shards(
    manifest: DataFrame,
    schema_ddl: str,
    func: Callable[[WaveletShard, int], Iterable[Sequence]],
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for entry in batch.to_pylist():
                with task_files.range_reader(entry["path"]) as read:
                    yield from func(WaveletShard(read), entry["start"])

    partitioned_df = manifest.select("path", "start").repartition(
        get_shuffle_partitions(manifest.sparkSession)
    )
    return map_batches(partitioned_df, schema_ddl, process_partition)


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Decode shards into one row per document.

    The columns are `doc_id`, `start` (corpus offset), `n_tokens` and `ids` (packed 32-bit integers).
    """

    def decode_shard(shard: WaveletShard, start: int) -> Iterator[Sequence]:
        offsets = shard.doc_offsets
        ids = ragged.to_binary_array(shard.decode(), offsets)
        yield shard.doc_ids, start + offsets[:-1], np.diff(offsets), ids

    return _map_shards(
        manifest, "doc_id long, start long, n_tokens long, ids binary", decode_shard
    )


def count_tokens(manifest: DataFrame, token_ids: Sequence[int]) -> DataFrame:
    """Count the `occurrences` of each `token_id` using rank queries, without decoding shards."""
    unique_ids = sorted(set(token_ids))

    def count_in_shard(shard: WaveletShard, _: int) -> Iterator[Sequence]:
        yield unique_ids, [shard.count(token_id) for token_id in unique_ids]

    counts = _map_shards(manifest, "token_id long, occurrences long", count_in_shard)
    return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))


def find_token(manifest: DataFrame, token_id: int) -> DataFrame:
    """Return the corpus `position`, `doc_id` and in-document `offset` of each token occurrence."""

    def find_in_shard(shard: WaveletShard, start: int) -> Iterator[Sequence]:
        positions = shard.occurrences(token_id)
        doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
        yield start + positions, shard.doc_ids.take(
            doc_indices
        ), positions - shard.doc_offsets[doc_indices]

    return _map_shards(
        manifest, "position long, doc_id long, offset long", find_in_shard
    )


def tokens_at(manifest: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the `token_id` at each distinct `position`, skipping null and out-of-range positions."""

    def look_up_tokens(batches: Batches) -> Iterator[tuple]:
        for chunk in rechunk_batches(batches, "path", key="path"):
            local_positions = chunk["position"].to_numpy() - chunk["start"].to_numpy()
            with task_files.range_reader(chunk["path"][0].as_py()) as read:
                yield chunk["position"], WaveletShard(read).access(local_positions)

    # Bin corpus positions to turn the range join into an equi-join.
    bin_bits = SHARD_TOKENS.bit_length() - 1
    last_position = col("start") + col("tokens") - 1
    shard_bins = sequence(
        shiftright("start", bin_bits), shiftright(last_position, bin_bits)
    )
    shards = manifest.withColumn("stretch", explode(shard_bins))
    distinct_positions = positions.select(col("position").cast("long")).distinct()
    joined_df = distinct_positions.join(
        shards, shiftright("position", bin_bits) == col("stretch")
    )
    matched_df = joined_df.filter(col("position").between(col("start"), last_position))
    partitioned_df = matched_df.select("path", "start", "position").repartition("path")
    schema_ddl = "position long, token_id long"
    return map_batches(
        partitioned_df.sortWithinPartitions("position"), schema_ddl, look_up_tokens
    )
