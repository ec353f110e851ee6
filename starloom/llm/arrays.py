"""Array helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit``, or hold a single item."""
    totals, start = np.cumsum(weights), 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(totals, totals[start] - weights[start] + limit, "right")
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the rows between each two offsets, which must end at the last row. An empty segment sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which is several times slower on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's values. Fastest when the keys are a few sorted runs."""
    order = np.argsort(keys, kind="stable")
    keys, is_first = keys[order], np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first], np.add.reduceat(values[order], np.flatnonzero(is_first))


def compress_columns(*columns: np.ndarray) -> bytes:
    """Columns of equal type and length, compressed. Bytes of equal rank stand together, as most high ones are alike."""
    planes = (
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in columns
    )
    return zstandard.compress(b"".join(planes), 1)


def decompress_columns(data: bytes, dtype: type, columns: int = 1) -> np.ndarray:
    """What was ``packed``, with a row for each column."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        columns, np.dtype(dtype).itemsize, -1
    )
    return (
        np.stack(list(planes.swapaxes(0, 1)), axis=-1)
        .ravel()
        .view(dtype)
        .reshape(columns, -1)
    )


class CompressedArray:
    """An array that travels to the tasks compressed, and is unpacked by those that use its ``values``."""

    def __init__(self, values: np.ndarray):
        self._data = compress_columns(values)
        self._dtype = values.dtype

    def __getstate__(self) -> dict:
        return {"_data": self._data, "_dtype": self._dtype}

    @cached_property
    def values(self) -> np.ndarray:
        return decompress_columns(self._data, self._dtype)[0]


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The distinct byte strings between consecutive offsets, and which of them each part is."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def as_bytes(values: pa.Array) -> list[bytes]:
    """Strings as UTF-8. On bytes, ``lower`` changes only A-Z, and ``split`` and ``strip`` see only ASCII blanks."""
    return values.cast(pa.large_binary()).to_pylist()


def as_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """One or more binary values of equal length as the rows of a matrix."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, after which every bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for place in range(width):
        windows ^= hashes[place : place + len(windows)]
        windows *= GOLDEN_RATIO_64
    return windows
