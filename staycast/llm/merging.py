"""Byte-pair encoding (BPE) merges using a heap over a linked list, in O(n log n) for a pre-token of n bytes."""

from array import array
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise

PAGE_SIZE = 1 << 19

_TOMBSTONE = _NO_RANK = -1
_SINGLE_BYTES = [bytes([value]) for value in range(256)]


class _Heap:
    """Integer min-heap. Iteration pops entries until the heap is empty; pushing during iteration is allowed."""

    def __init__(self):
        self._entries = []
        self.push = partial(heappush, self._entries)

    def __iter__(self) -> Iterator[int]:
        while self._entries:
            yield heappop(self._entries)


class _PagedHeap:
    """Min-heap that orders only its lowest page. Other pages are buffered in arrays, at 4 bytes per entry instead of 40."""

    def __init__(self, page_size: int):
        self._page_size, self._open_page = page_size, -1
        self._lowest, self._later_pages = _Heap(), _Heap()
        self._offsets: dict[int, array] = {}

    def push(self, entry: int) -> None:
        page, offset = divmod(entry, self._page_size)
        if page <= self._open_page:
            self._lowest.push(entry)
        elif page in self._offsets:
            self._offsets[page].append(offset)
        else:
            self._offsets[page] = array("i", [offset])
            self._later_pages.push(page)

    def __iter__(self) -> Iterator[int]:
        for page in self._later_pages:
            self._open_page, page_start = page, page * self._page_size
            for offset in self._offsets.pop(page):
                self._lowest.push(page_start + offset)
            yield from self._lowest


def apply_bpe_merges(
    pretoken: bytes,
    get_rank: Callable[[tuple[bytes, bytes]], int | None],
    page_size: int = PAGE_SIZE,
) -> tuple[int, array]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, until no pair has a rank.

    Returns the number of merges and the linked list's next pointers: the symbol that starts at byte ``i`` ends at
    ``next_start[i]``, where the next one starts.

    Each heap entry packs the pair's rank and start offset into one integer. Pre-tokens longer than ``page_size``
    bytes use a paged heap, which saves memory without affecting the result.
    """
    size = len(pretoken)
    next_start = array("i", range(1, size + 1))
    prev_start = array("i", range(-1, size))
    initial_ranks = map(get_rank, pairwise(map(_SINGLE_BYTES.__getitem__, pretoken)))
    ranks = array("i", (_NO_RANK if rank is None else rank for rank in initial_ranks))
    ranks.append(_NO_RANK)
    heap = _PagedHeap(page_size) if size > page_size else _Heap()
    push = heap.push
    for left, rank in enumerate(ranks):
        if rank != _NO_RANK:
            push(rank << 32 | left)

    n_merges = 0
    for entry in heap:
        left = entry & 0xFFFFFFFF
        if ranks[left] != entry >> 32:
            continue  # Stale entry: one of the two symbols has changed since the pair was pushed.
        prev, right = prev_start[left], next_start[left]
        end = next_start[right]
        next_start[left], next_start[right], prev_start[end] = end, _TOMBSTONE, left
        ranks[left] = ranks[right] = _NO_RANK
        n_merges += 1
        merged = pretoken[left:end]
        if left > 0:
            ranks[prev] = _NO_RANK
            if (rank := get_rank((pretoken[prev:left], merged))) is not None:
                ranks[prev] = rank
                push(rank << 32 | prev)
        if (
            end < size
            and (rank := get_rank((merged, pretoken[end : next_start[end]])))
            is not None
        ):
            ranks[left] = rank
            push(rank << 32 | left)
    return n_merges, next_start
