"""Working on Arrow batches in slices of bounded size, and on lists laid out one after the other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def slices(sizes: Iterable[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``most`` at the most, or that hold one larger row."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        if total and total + size > most:
            yield slice(start, end - 1)
            start, total = end - 1, 0
        total += size
    yield slice(start, end)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def borders(sizes: np.ndarray) -> np.ndarray:
    """Where each list begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def lists(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Values laid out one after the other as lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(borders(sizes), pa.int32()), pa.array(values))
