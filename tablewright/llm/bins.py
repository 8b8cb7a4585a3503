"""Per-partition bin packing: best-fit decreasing, and a lower bound that can prove optimality."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tablewright.llm.tasks import lengths_to_offsets

STAIRCASES = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset within the bin.

    Items are placed longest first, ties in input order, each in the fullest bin that fits it.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r free space, so finding the best fit is a bit scan.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id, free_space = item, capacity
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any feasible bin stays feasible, so the total
    rescaled size gives a bound. This takes the best bound from the identity and the staircase
    functions of Fekete and Schepers, each composed with every threshold function. A threshold
    function drops items below the threshold and assigns a full bin to items that leave less free
    space than the threshold.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    dedicated_bins = len(lengths) - lengths_to_offsets(counts)[high]

    dual_feasible_functions = [sizes]
    for steps in range(1, STAIRCASES + 1):
        level, remainder = np.divmod((steps + 1) * sizes, capacity)
        dual_feasible_functions.append(
            np.where(remainder == 0, steps * sizes, level * capacity)
        )

    best_bound = 0
    for scaled_sizes in dual_feasible_functions:
        prefix_sums = lengths_to_offsets(counts * scaled_sizes)
        bin_size = scaled_sizes[capacity]
        shared_bins = -((prefix_sums[low] - prefix_sums[high]) // bin_size)
        best_bound = max(best_bound, int((dedicated_bins + shared_bins).max()))
    return best_bound
