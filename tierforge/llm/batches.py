"""Executor-side array helpers, and utilities for splitting Arrow data into chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is below ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_boundaries(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    )


def chunk_texts(texts: pa.Array, target_bytes: int = 2**20) -> Iterator[list[bytes]]:
    """Split non-null texts into lists of about ``target_bytes``.

    Each text counts as an extra 64 bytes, which bounds the list length when texts are very short.
    """
    for chunk in slice_by_weight(pc.binary_length(texts).to_numpy() + 64, target_bytes):
        yield texts[chunk].to_pylist()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer ``key`` to about ``target_bytes`` each, without splitting any group."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * target_bytes // max(4 * batch.nbytes, 1)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                combined = pa.concat_batches(buffer)
                last_group_start = run_boundaries(combined[key].to_numpy())[-2]
                if last_group_start:
                    yield combined.slice(0, last_group_start)
                buffer = [combined.slice(last_group_start)]
                buffered_bytes = 0
    if buffer:
        yield pa.concat_batches(buffer)
