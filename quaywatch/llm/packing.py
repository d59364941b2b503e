"""Packing documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a sequence with one long document takes longer than
one with many short documents, and a training step waits for its slowest sequence. Pieces are
therefore placed longest first, each into the lowest-cost sequence with enough remaining capacity.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quaywatch.llm import ragged
from quaywatch.llm.corpus import sanitise_text
from quaywatch.llm.word_tokens import TOKEN_ID_DTYPE, DocumentTokenizer
from quaywatch.llm.workers import Batches, rechunk_batches, map_batches
from quaywatch.operators.skew import find_hot_keys, get_shuffle_partitions

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)

_ROW_OVERHEAD_BYTES = 64
_MAX_POOLS_PER_TASK = 32


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing parameters.

    `hidden_size` is the target model's hidden size and sets the weight of attention in the cost.
    Gaps of fewer than `min_cut` tokens are padded rather than filled by splitting a document.
    Documents are packed in random pools of about `pool_bytes` of text.
    """

    capacity: int = 2048
    hidden_size: int = 2048
    min_cut: int = 32
    pool_bytes: int = 4 * 1024 * 1024

    def cost(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        """Return a piece's per-layer FLOPs, 24 d^2 n + 4 d n^2, over one token's linear FLOPs."""
        return n_tokens + n_tokens * n_tokens / (6 * self.hidden_size)


def place_pieces(doc_lengths: Sequence[int], settings: PackingSettings) -> np.ndarray:
    """Pack one pool into sorted (document, start, length, sequence, offset) rows, one per piece.

    Packing starts with the fewest sequences that can hold all tokens. A piece that fits none of
    them is split to fill the emptiest one. A new sequence is added only if that gap is too small.
    """
    capacity = settings.capacity
    piece_heap = [
        (-min(capacity, n_tokens - start), document, start)
        for document, n_tokens in enumerate(doc_lengths)
        for start in range(0, n_tokens, capacity)
    ]
    heapify(piece_heap)
    n_sequences = ceil(sum(doc_lengths) / capacity)
    # Piece lengths never increase, so a sequence that fits this piece also fits any later one.
    pending_by_usage = [(0, 0.0, sequence) for sequence in range(n_sequences)]
    eligible_by_cost = []

    placements = []
    while piece_heap:
        neg_length, document, start = heappop(piece_heap)
        length = -neg_length
        while pending_by_usage and pending_by_usage[0][0] + length <= capacity:
            used, cost, sequence = heappop(pending_by_usage)
            heappush(eligible_by_cost, (cost, sequence, used))
        if eligible_by_cost:
            cost, sequence, used = heappop(eligible_by_cost)
        elif (available := capacity - pending_by_usage[0][0]) >= max(
            1, settings.min_cut
        ):
            used, cost, sequence = heappop(pending_by_usage)
            heappush(piece_heap, (available - length, document, start + available))
            length = available
        else:
            used, cost, sequence = 0, 0.0, n_sequences
            n_sequences += 1
        placements.append((document, start, length, sequence, used))
        heappush(
            pending_by_usage, (used + length, cost + settings.cost(length), sequence)
        )
    return np.array(sorted(placements), np.int64).reshape(-1, 5)


def _partition_into_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Hash texts into pools by id, and sort them so packing is deterministic across task retries.

    Pools are assigned to tasks round-robin, and larger inputs get more tasks, not larger ones.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    (total_bytes,) = texts.agg(
        F.sum(octet_length(sanitise_text()) + _ROW_OVERHEAD_BYTES)
    ).first()
    n_pools = ceil((total_bytes or 1) / pool_bytes)
    n_tasks = max(
        min(n_pools, get_shuffle_partitions(docs.sparkSession)),
        ceil(n_pools / _MAX_POOLS_PER_TASK),
    )
    pool = pmod(xxhash64("doc_id", "_salt"), lit(n_pools))
    salted = find_hot_keys(texts, ["doc_id"]).with_salt(texts)
    pooled = salted.select(pool.alias("pool"), "doc_id", sanitise_text().alias("text"))
    partitioned = pooled.repartitionById(n_tasks, (col("pool") % n_tasks).cast("int"))
    return partitioned.sortWithinPartitions("pool", "doc_id", "text")


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize `text` and place every token in exactly one sequence, using a single shuffle.

    Returns one row per piece: its `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, its `sequence_id` and `offset` in that sequence, its `cost`, and its `ids`
    as little-endian 32-bit integers. Sequence ids are unique but not consecutive. Unless a `doc_id`
    is a hot key, the result is independent of partitioning and the cluster.

    A null or empty text yields only the end-of-text token, and a long text is split into several
    pieces. Length ties are broken by `doc_id`. Rows with duplicate or null ids are all packed.
    Other columns are ignored, and empty input returns an empty result.
    """

    def pack_batches(batches: Batches) -> Iterator[tuple]:
        sequence_counts = Counter()
        for chunk in rechunk_batches(
            batches, "text", 2 * settings.pool_bytes, key="pool"
        ):
            pool = chunk["pool"][0].as_py()
            ids, offsets = tokenizer.encode(chunk["text"])
            n_tokens = np.diff(offsets)
            document, start, length, sequence, offset = place_pieces(
                n_tokens.tolist(), settings
            ).T
            yield (
                chunk["doc_id"].take(pa.array(document)),
                start,
                length,
                n_tokens[document],
                (pool << 32) + sequence_counts[pool] + sequence,
                offset,
                settings.cost(length),
                ragged.to_binary_array(ids, ragged.lengths_to_offsets(length)),
            )
            sequence_counts[pool] += int(sequence.max()) + 1

    return map_batches(
        _partition_into_pools(docs, settings.pool_bytes), PIECE_SCHEMA, pack_batches
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, attention mask `lengths` and `cost`.

    The ids are padded to `capacity`, unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    width = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded = rpad(
        ids,
        width * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths, "cost")
