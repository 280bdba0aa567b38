"""Run-length, ranking and counting utilities for integer arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def chunk_slices(size: int, chunk_size: int) -> list[slice]:
    """Return consecutive slices of length ``chunk_size`` that cover ``size`` elements."""
    return [slice(start, start + chunk_size) for start in range(0, size, chunk_size)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the flat start index of each run of equal values. Each matrix row starts a new run."""
    is_start = np.ones(values.shape, dtype=bool)
    np.not_equal(values[..., 1:], values[..., :-1], out=is_start[..., 1:])
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, size: int) -> np.ndarray:
    return np.append(starts[1:], size)[: len(starts)] - starts


def rank_values(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted superset of an integer column's distinct values, and each row's index into it."""
    min_value = int(column.min())
    max_value = int(column.max())
    if max_value - min_value <= len(column) // 4:
        return min_value + np.arange(max_value - min_value + 1), np.subtract(
            column, min_value, dtype=np.int64
        )
    encoded = pa.array(column).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct.astype(np.int64), ranks.take(encoded.indices.to_numpy())


def count_by_group(
    column: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of an integer column and the row counts per value and group."""
    values, ranks = rank_values(column)
    ranks *= n_groups
    ranks += group_ids
    counts = np.bincount(ranks, minlength=n_groups * len(values)).reshape(-1, n_groups)
    nonzero = np.flatnonzero(sum(counts.T))
    return values[nonzero], counts[nonzero]
