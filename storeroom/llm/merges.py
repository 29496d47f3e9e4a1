"""Byte-pair merging of one word with a heap and a linked list."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge_in_place(symbols: list, rank_of: Callable[[tuple], int | None]) -> int:
    """Merge the adjacent pair of lowest rank, the leftmost of equals, until none is left; return the merges made.

    ``rank_of`` gives the rank of a (left, right) pair or None. A merged pair's
    left entry becomes ``left + right`` and its right entry None.
    """
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    ranks = [*map(rank_of, zip(symbols, symbols[1:], strict=False)), None]  # of the pair that starts at each place
    heap = [rank * size + i for i, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    merges = 0
    while heap:
        rank, i = divmod(heappop(heap), size)
        if ranks[i] != rank:
            continue  # one of the two has been merged since
        merges += 1
        gone = after[i]
        symbols[i] += symbols[gone]
        symbols[gone] = ranks[gone] = ranks[i] = None
        right = after[i] = after[gone]
        if right < size:
            before[right] = i
            rank = ranks[i] = rank_of((symbols[i], symbols[right]))
            if rank is not None:
                heappush(heap, rank * size + i)
        left = before[i]
        if left >= 0:
            rank = ranks[left] = rank_of((symbols[left], symbols[i]))
            if rank is not None:
                heappush(heap, rank * size + left)
    return merges
