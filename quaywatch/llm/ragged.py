"""Ragged arrays: variable-length sequences stored as one flat array plus start offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flat array element within its own sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must have no nulls."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    binaries = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binaries.buffers()
    start = np.frombuffer(offset_buffer, np.int64)[binaries.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence, without copying the elements."""
    byte_offsets = offsets.astype(np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def gather_and_concatenate(
    values: pa.Array,
    indices: pa.Array | np.ndarray,
    offsets: np.ndarray,
    dtype: np.dtype,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the binary `values` at `indices` and concatenate them within each sequence.

    Returns the flat result viewed as `dtype`, and its sequence offsets.
    """
    data, byte_offsets = flatten_bytes(values.take(indices))
    return data.view(dtype), byte_offsets[offsets] // np.dtype(dtype).itemsize
