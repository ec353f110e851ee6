"""Bin packing within one shard: best fit decreasing, then a local search that swaps items between underfull bins.

The search maximises the sum of squared bin loads. Moving d units from a bin with load b to one with
load a gains 2d(a + d - b), so items move towards fuller bins until the least loaded ones are empty.
A bin is represented as a list of item sizes, since items of equal size are interchangeable.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, combinations

import numpy as np

type Bin = list[int]


def assign_bins(sizes: np.ndarray, capacity: int, max_passes: int) -> np.ndarray:
    """Return the bin id of each item. Ids are consecutive and start at 0."""
    bins = improve(best_fit_decreasing(sizes.tolist(), capacity), capacity, max_passes)
    packed_sizes = np.fromiter(chain.from_iterable(bins), int, len(sizes))
    bin_ids = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    assignments = np.empty(len(sizes), int)
    assignments[np.argsort(sizes, kind="stable")] = bin_ids[
        np.argsort(packed_sizes, kind="stable")
    ]
    return assignments


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin with the least remaining capacity that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def improve(bins: list[Bin], capacity: int, max_passes: int) -> list[Bin]:
    """Run up to ``max_passes`` exchange passes, stopping early at a local optimum or the lower bound on bin count."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    for _ in range(max_passes):
        if len(bins) == min_bins or not _run_exchange_pass(
            [items for items in bins if sum(items) < capacity], capacity
        ):
            break
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(underfull: list[Bin], capacity: int) -> bool:
    """Apply each bin's best exchange, fullest first, using each bin at most once. Return whether any items moved."""
    underfull.sort(key=sum, reverse=True)
    loads = list(map(sum, underfull))
    subsets = list(map(_subsets_by_total, underfull))
    # Index donor bins by the total size of each one- or two-item subset, with the least loaded bin last.
    donors = defaultdict(list)
    min_donor_load = np.full(capacity + 1, capacity)
    for donor, donor_subsets in enumerate(subsets):
        for total in donor_subsets:
            donors[total].append(donor)
            min_donor_load[total] = loads[donor]

    used_bins: set[int] = set()

    def remove_donor(donor: int) -> None:
        used_bins.add(donor)
        for total in subsets[donor]:
            while donors[total] and donors[total][-1] in used_bins:
                donors[total].pop()
            min_donor_load[total] = (
                loads[donors[total][-1]] if donors[total] else capacity
            )

    exchanged = False
    for receiver, load in enumerate(loads):
        if receiver in used_bins:
            continue
        remove_donor(receiver)
        outgoing_totals = [0, *subsets[receiver]]
        load_deltas = np.arange(1, capacity - load + 1)
        gains = load_deltas * (
            load
            + load_deltas
            - min_donor_load[np.add.outer(outgoing_totals, load_deltas)]
        )
        row, column = divmod(int(gains.argmax()), len(load_deltas))
        if gains[row, column] > 0:
            incoming_total = outgoing_totals[row] + column + 1
            donor = donors[incoming_total][-1]
            _move_items(
                subsets[receiver].get(outgoing_totals[row], ()),
                underfull[receiver],
                underfull[donor],
            )
            _move_items(
                subsets[donor][incoming_total], underfull[donor], underfull[receiver]
            )
            remove_donor(donor)
            exchanged = True
    return exchanged


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of one or two items in a bin to a subset with that sum."""
    sizes = set(items)
    equal_pairs = ((size, size) for size in sizes if items.count(size) > 1)
    return {
        sum(subset): subset
        for subset in chain(combinations(sizes, 2), equal_pairs, zip(sizes))
    }


def _move_items(subset: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in subset:
        source.remove(size)
        target.append(size)
