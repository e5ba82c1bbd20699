"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, as are sequences with the same content. Both steps therefore
operate on counts, and a plan has O(c log c) entries for capacity c, regardless of the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns ``per_sequence`` equal-length pieces to each of ``sequences`` consecutive sequences, at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces from a histogram of lengths between 1 and ``capacity``."""
    fixed_bins, remaining = reduce_instance(histogram, capacity)
    placements, next_sequence = [], 0
    for lengths, n_bins in fixed_bins:
        placements += [
            Placement(length, next_sequence, n_bins, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        ]
        next_sequence += n_bins
    return [*placements, *best_fit_decreasing(remaining, capacity, next_sequence)]


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Apply Martello-Toth reduction to fix bins of up to three pieces that belong to some optimal packing.

    Returns the fixed bins as (lengths, count) pairs, and a histogram of the remaining pieces.

    Removing pieces only removes alternatives, so a dominating set remains dominant for all its copies, and
    a length with no dominating set may gain one in the next pass.
    """
    remaining, fixed_bins = +Counter(histogram), []
    while True:
        n_fixed_before = len(fixed_bins)
        sorted_lengths = sorted(remaining)
        for length in sorted_lengths[::-1]:
            while remaining[length] and (
                dominating_set := _find_dominating_set(
                    length, remaining, sorted_lengths, capacity
                )
            ):
                n_bins = min(
                    remaining[member] // per_bin
                    for member, per_bin in Counter(dominating_set).items()
                )
                for member in dominating_set:
                    remaining[member] -= n_bins
                fixed_bins.append((dominating_set, n_bins))
        remaining = +remaining
        if len(fixed_bins) == n_fixed_before:
            return fixed_bins, remaining


def _find_dominating_set(
    length: int, remaining: Counter, sorted_lengths: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return a dominating feasible set containing a piece of ``length``, or ``None`` if none is found.

    A set dominates if any alternative pieces for the same bin can be partitioned and swapped for its other pieces.
    """
    free_space = capacity - length
    feasible_lengths = sorted_lengths[: bisect_right(sorted_lengths, free_space)]

    def iter_candidates(lengths: list[int]) -> Iterator[int]:
        return (
            other
            for other in lengths
            for _ in range(min(remaining[other] - (other == length), 3))
        )

    largest = next(iter_candidates(feasible_lengths[::-1]), None)
    if largest is None:
        return (length,)
    if largest == free_space:
        return length, largest
    smallest = list(islice(iter_candidates(feasible_lengths), 3))
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    # At most two more pieces fit. The largest dominates any pair whose total length does not exceed it.
    candidates = list(iter_candidates(feasible_lengths))
    if _max_pair_sum(candidates, free_space) <= largest:
        return length, largest
    # The largest plus its longest complement dominates every pair, unless two pieces longer than that complement fit.
    complements = candidates[
        : min(bisect_right(candidates, free_space - largest), len(candidates) - 1)
    ]
    if complements and not _max_pair_sum(
        candidates[bisect_right(candidates, complements[-1]) :], free_space
    ):
        return length, largest, complements[-1]
    return None


def _max_pair_sum(sorted_lengths: list[int], limit: int) -> int:
    """Return the largest sum of two lengths that does not exceed ``limit``, or 0 if no pair fits."""
    best, low, high = 0, 0, len(sorted_lengths) - 1
    while low < high:
        if (total := sorted_lengths[low] + sorted_lengths[high]) > limit:
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, first_sequence: int = 0
) -> Iterator[Placement]:
    """Assign each piece, in descending order of length, to the fullest sequence that can hold it."""
    # Sequence ranges as (free space, first sequence, count), fullest first, so empty sequences are used last.
    open_ranges = [(capacity, first_sequence, sum(histogram.values()))]
    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned:
            free_space, start, count = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            # After receiving a piece, a sequence remains the best fit until it runs out of space.
            per_sequence = min(free_space // length, n_unassigned)
            n_filled = min(count, n_unassigned // per_sequence)
            yield Placement(
                length, start, n_filled, per_sequence, capacity - free_space
            )
            n_unassigned -= n_filled * per_sequence
            insort(open_ranges, (free_space - per_sequence * length, start, n_filled))
            if n_filled < count:
                insort(open_ranges, (free_space, start + n_filled, count - n_filled))
