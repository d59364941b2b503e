"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quaywatch.llm import ragged


def _position_multipliers(width: int) -> np.ndarray:
    """Return an odd multiplier per shingle position, so the hash depends on word order."""
    return np.array(
        [xxh3_64_intdigest(b"", seed=pos) | 1 for pos in range(width)], np.uint64
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width`
    words yields one shingle, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    empty_hash = xxh3_64_intdigest(b"")
    multipliers = _position_multipliers(width)
    for word_hashes in np.split(
        hashes[words.indices.to_numpy()], ragged.list_offsets(word_lists)[1:-1]
    ):
        word_hashes = word_hashes[word_hashes != empty_hash]
        if not len(word_hashes):
            yield np.empty(0, np.int64)
            continue
        shingles = np.sort(
            np.correlate(word_hashes, multipliers[: len(word_hashes)]).view(np.int64)
        )
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
