"""Groups of rows that meet in a task through one shuffle, read as whole Arrow tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables that end where a group ends; the rows come sorted by the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        same = np.ones(batch.num_rows, dtype=bool)
        for k in range(keys):
            column = batch.column(k).to_numpy(zero_copy_only=False)
            same &= column == column[-1]
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_numbers(*keys: np.ndarray) -> np.ndarray:
    """Number of each row's group, from 0; a group's rows stand together."""
    new = np.zeros(max(len(keys[0]) - 1, 0), dtype=bool)
    for key in keys:
        new |= key[1:] != key[:-1]
    return np.cumsum(np.append(0, new))[:len(keys[0])]


def group_slices(group: np.ndarray, weight: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into slices of whole groups that weigh ``most`` or less; a heavier group comes alone."""
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
    total = np.append(0, np.cumsum(weight, dtype=np.int64))
    start = 0
    while start < len(group):
        fits = int(np.searchsorted(total[ends], total[start] + most, side="right"))
        end = int(ends[max(fits - 1, np.searchsorted(ends, start, side="right"))])
        yield start, end
        start = end
