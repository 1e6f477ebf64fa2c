"""Helpers for processing Arrow batches as NumPy arrays, in small slices to bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to row slices of a non-null text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return F.arrow_udf(apply, return_type)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices, each exceeding ``slice_bytes`` by at most one text."""
    starts = np.flatnonzero(
        changes(flatten_to_bytes(texts)[1][:-1] // slice_bytes)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def rebatch(
    batches: Iterable[pa.RecordBatch],
    is_boundary: Callable[[pa.RecordBatch], np.ndarray],
    weight_col: str,
    target_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about ``target_weight``, each starting where ``is_boundary`` is true."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = np.flatnonzero(is_boundary(rows))
        starts = bounds[
            changes(
                lengths_to_offsets(rows[weight_col].to_numpy())[bounds] // target_weight
            )
        ].tolist()
        yield from (rows[start:end] for start, end in pairwise(starts))
        pending = [rows[starts[-1] :]]
    yield from pending


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(_BASE)
    return values ^ (values >> 29)


class RangeHashes:
    """64-bit polynomial rolling hashes over arbitrary ranges of a sequence. Hashes are position-independent."""

    def __init__(self, values: np.ndarray):
        terms = np.full(len(values) + 1, _BASE, np.uint64).cumprod()
        terms[0] = 0
        terms[1:] *= values + np.uint64(1)
        self._sums = terms.cumsum(out=terms)
        self._shifts = np.full(len(values) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` values."""
        return self.of(slice(None, -width), slice(width, None))
