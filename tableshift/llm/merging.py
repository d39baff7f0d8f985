"""Byte-pair merging with a heap of adjacent pairs over a linked list of symbols."""

from __future__ import annotations

from heapq import heapify, heappop, heappush


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain once no adjacent pair has a rank.

    The pair of lowest rank, the leftmost among equals, merges first.  ``symbols`` is changed.
    """
    n = left = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    get = ranks.get
    heap = [
        (rank, i, pair)
        for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
        if (rank := get(pair)) is not None
    ]
    heapify(heap)
    while heap:
        _, i, (a, b) = heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != a or symbols[j] != b:
            continue  # one of the two has merged with another symbol since
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := get(pair := (a + b, symbols[k]))) is not None:
                heappush(heap, (rank, i, pair))
        if (h := before[i]) >= 0 and (rank := get(pair := (symbols[h], a + b))) is not None:
            heappush(heap, (rank, h, pair))
    return left
