"""Store a shard of token ids as a wavelet matrix (Claude and Navarro, 2012) in one compressed file.

A shard's distinct ids are mapped to symbols in descending frequency order. Each symbol bit, most
significant first, forms a bit plane. Between planes, tokens are stably partitioned with 0 bits
before 1 bits. Rank queries (counting ones) trace a token down the planes, and select queries
(finding the n-th one) trace it back up. Planes are block-compressed, so a lookup reads only a few
blocks rather than the whole file.

File layout (little-endian):

    header     magic; token, document and distinct id counts; directory size
    directory  one zstd frame of int64: the distinct ids; each document's id, null flag and length;
               each block's popcount and compressed size
    blocks     plane by plane, one zstd frame per 65,536 bits
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from quaywatch.llm.ragged import lengths_to_offsets
from quaywatch.llm.task_files import RangeReader
from quaywatch.llm.word_tokens import TOKEN_ID_DTYPE

BLOCK_BITS = 1 << 16

_MAGIC = b"TOKWAVE1"
_HEADER = struct.Struct("<8s4Q")


def _plane_count(alphabet_size: int) -> int:
    return max(1, (alphabet_size - 1).bit_length())


def _iter_blocks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + BLOCK_BITS]
        for start in range(0, len(values), BLOCK_BITS)
    )


def _encode_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = int(ids.max()) + 1
    counts = sum(np.bincount(block, minlength=size) for block in _iter_blocks(ids))
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_symbol = np.zeros(size, np.min_scalar_type(len(alphabet)))
    id_to_symbol[alphabet] = np.arange(len(alphabet))
    return alphabet, np.concatenate(
        [id_to_symbol.take(block) for block in _iter_blocks(ids)]
    )


def encode_shard(
    doc_ids: pa.Array, doc_lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize documents as a shard file. Their concatenated `token_ids` must be non-empty."""
    alphabet, symbols = _encode_by_frequency(token_ids)
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    frames, popcounts = [], []
    for shift in reversed(range(_plane_count(len(alphabet)))):
        zero_symbols, one_symbols = [], []
        for block in _iter_blocks(symbols):
            bits = (block & (1 << shift)) != 0
            frames.append(compress(np.packbits(bits)))
            zero_symbols.append(block.compress(~bits))
            one_symbols.append(block.compress(bits))
        popcounts += map(len, one_symbols)
        symbols = np.concatenate(zero_symbols + one_symbols)

    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    doc_metadata = [doc_ids.fill_null(0).to_numpy(), is_null, doc_lengths]
    metadata = np.concatenate(
        [alphabet, *doc_metadata, popcounts, [len(frame) for frame in frames]]
    )
    directory = compress(metadata.astype("<i8"))
    header = _HEADER.pack(
        _MAGIC, len(token_ids), len(doc_ids), len(alphabet), len(directory)
    )
    return b"".join([header, directory, *frames])


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


class _BitPlane:
    """A bit vector whose blocks are read on demand."""

    def __init__(
        self,
        read: RangeReader,
        size: int,
        popcounts: np.ndarray,
        block_offsets: np.ndarray,
    ):
        self._read = read
        self._size = size
        self._bounds = block_offsets.tolist()
        self._decompress = zstandard.ZstdDecompressor().decompress
        ones_before = lengths_to_offsets(popcounts)
        bits_before = np.minimum(np.arange(len(block_offsets)) * BLOCK_BITS, size)
        self.before = (bits_before - ones_before, ones_before)
        self.zeros = size - int(ones_before[-1])

    def block(self, block_index: int) -> np.ndarray:
        start, end = self._bounds[block_index : block_index + 2]
        packed = np.frombuffer(
            self._decompress(self._read(start, end - start)), np.uint8
        )
        return np.unpackbits(packed)[: self._size - block_index * BLOCK_BITS].view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        ranks = np.empty(len(positions), np.int64)
        for block_index, indices in _group_indices_by_value(
            np.minimum(positions, self._size - 1) // BLOCK_BITS
        ):
            local_ranks = lengths_to_offsets(self.block(block_index))[
                positions[indices] - block_index * BLOCK_BITS
            ]
            ranks[indices] = self.before[1][block_index] + local_ranks
        return ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        positions = np.empty(len(ranks), np.int64)
        for block_index, indices in _group_indices_by_value(
            np.searchsorted(self.before[bit], ranks, "right") - 1
        ):
            bit_positions = (
                np.flatnonzero(self.block(block_index) == bit)
                + block_index * BLOCK_BITS
            )
            positions[indices] = bit_positions[
                ranks[indices] - self.before[bit][block_index]
            ]
        return positions


class WaveletShard:
    """A shard reader. Only the header and directory are read on construction."""

    def __init__(self, read: RangeReader):
        magic, self.size, num_docs, alphabet_size, directory_size = _HEADER.unpack(
            read(0, _HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        metadata = np.frombuffer(
            zstandard.decompress(read(_HEADER.size, directory_size)), "<i8"
        )
        self._alphabet, doc_metadata, block_metadata = np.split(
            metadata, [alphabet_size, alphabet_size + 3 * num_docs]
        )
        doc_ids, is_null, lengths = doc_metadata.reshape(3, -1)
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self.doc_offsets = lengths_to_offsets(lengths)

        popcounts, sizes = block_metadata.reshape(2, _plane_count(alphabet_size), -1)
        starts = _HEADER.size + directory_size + lengths_to_offsets(sizes.sum(axis=1))
        self._planes = [
            _BitPlane(
                read,
                self.size,
                plane_popcounts,
                start + lengths_to_offsets(plane_sizes),
            )
            for plane_popcounts, plane_sizes, start in zip(popcounts, sizes, starts)
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in the shard."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, next_ranks = plane.rank(
                np.concatenate([positions, positions + 1])
            ).reshape(2, -1)
            symbols = 2 * symbols + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, plane.zeros + ranks, positions - ranks
            )
        return self._alphabet[symbols]

    def count(self, token_id: int) -> int:
        """Count occurrences of `token_id`, reading at most two blocks per plane."""
        return len(self._descend(token_id)[1])

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        bits, span = self._descend(token_id)
        positions = np.arange(span.start, span.stop)
        for plane, bit in reversed(list(zip(self._planes, bits))):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids in order by inverting each stable partition, last plane first."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            partitions = (symbols[: plane.zeros], symbols[plane.zeros :] | (1 << shift))
            symbols = np.empty_like(symbols)
            for block_index, block in enumerate(_iter_blocks(symbols)):
                bits = plane.block(block_index)
                for partition, offsets, mask in zip(
                    partitions, plane.before, (~bits, bits)
                ):
                    block[np.flatnonzero(mask)] = partition[
                        offsets[block_index] : offsets[block_index + 1]
                    ]
        alphabet = self._alphabet.astype(TOKEN_ID_DTYPE)
        return np.concatenate([alphabet.take(block) for block in _iter_blocks(symbols)])

    def _descend(self, token_id: int) -> tuple[list[int], range]:
        """Return a token's symbol bits and the contiguous range it occupies after the last plane."""
        matches = np.flatnonzero(self._alphabet == token_id)
        if not len(matches):
            return [], range(0)
        bits = [
            int(matches[0]) >> shift & 1 for shift in reversed(range(len(self._planes)))
        ]
        span = np.array([0, self.size])
        for plane, bit in zip(self._planes, bits):
            ranks = plane.rank(span)
            span = plane.zeros + ranks if bit else span - ranks
        return bits, range(*span)
