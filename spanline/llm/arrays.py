"""Task-local ragged arrays, stored as flat ``values`` with ``offsets`` marking row boundaries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Temporary arrays use about 20x as much memory.
CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` cumulative offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each row with ``operation``, returning zero for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    result[non_empty] = operation.reduceat(values, offsets[:-1][non_empty])
    return result


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SortedHashes:
    """Lookup index over distinct 64-bit keys, stored as a sorted array of collision-free hashes.

    Hashes are evenly distributed, so their top bits locate an entry to within one or two probes.
    """

    def __init__(self, keys: np.ndarray) -> None:
        hashes = self._hash(keys)
        order = np.argsort(hashes)
        self.rows = np.append(order, -1).astype(np.int32)
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        bucket_bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bucket_bits)
        bucket_starts = np.arange(1 << bucket_bits, dtype=np.uint64) << self.shift
        self.firsts = np.searchsorted(self.hashes, bucket_starts).astype(np.int32)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original key array, or -1 if it is not found."""
        query_hashes = self._hash(keys)
        positions = self.firsts[(query_hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes[positions] < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < query_hashes[pending]]
        return np.where(
            self.hashes[positions] == query_hashes, self.rows[positions], -1
        )


def arrow_to_ragged(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as a ragged array of ``dtype``. Nulls become empty rows."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column; the inverse of ``arrow_to_ragged``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def ragged_to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``chunk_bytes`` bytes."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    bounds = run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_bytes).tolist()
    return map(slice, bounds, bounds[1:])
