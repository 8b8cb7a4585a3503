"""Compute each source's quota in a data mix and decide which documents supply it.

Documents that belong to the same set of sources form a membership *pattern*. This module works
only on per-pattern totals, never on individual documents.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Linear segments per epoch used to approximate a pattern's repetition cost (its epochs squared).
COST_STEPS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess over a cap is redistributed to the other sources, also by weight. A source without
    a weight gets a target of zero.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count each pattern supplies to each of its sources, by min-cost max-flow.

    Words flow into a pattern at a cost that rises with its repetition count, then to its sources
    at zero cost, and on to the sink up to their quotas. Only a path's first arc has a cost, so the
    shortest augmenting paths start on the cheapest step with residual capacity. Quotas go unmet
    only where the combined demand of overlapping sources exceeds what their documents can supply.
    """
    network = _FlowNetwork(quotas)
    supplied: Counter[Pattern] = Counter()
    for step in range(1, max_epochs * COST_STEPS + 1):
        for pattern, size in sizes.items():
            capacity = size * step // COST_STEPS
            while supplied[pattern] < capacity:
                flow = network.augment(pattern, capacity - supplied[pattern])
                if not flow:
                    break
                supplied[pattern] += flow
    return {pattern: network.leaving(pattern) for pattern in sizes}


class _FlowNetwork:
    """Residual network that tracks pattern-to-source flows and the remaining quotas."""

    def __init__(self, quotas: Mapping[Source, int]):
        self._unfilled = dict(quotas)
        self._inflows: dict[Source, Counter[Pattern]] = {
            source: Counter() for source in quotas
        }
        # These sources can never reach an unfilled quota again, so searches skip them.
        self._exhausted: set[Source] = set()

    def leaving(self, pattern: Pattern) -> dict[Source, int]:
        flows = {source: self._inflows[source][pattern] for source in pattern}
        return {source: flow for source, flow in flows.items() if flow}

    def augment(self, pattern: Pattern, flow: int) -> int:
        """Push up to ``flow`` words along one augmenting path and return the amount pushed."""
        path = self._path_from(pattern)
        if not path:
            return 0
        # Each later pattern on the path frees capacity by rerouting flow to another of its sources.
        reverse_arcs = [
            (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
        ]
        target = path[-1][1]
        flow = min(
            flow,
            self._unfilled[target],
            *(self._inflows[s][p] for p, s in reverse_arcs),
        )
        for supplier, source in path:
            self._inflows[source][supplier] += flow
        for supplier, source in reverse_arcs:
            self._inflows[source][supplier] -= flow
        self._unfilled[target] -= flow
        return flow

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        visited: set[Source] = set()
        frontier = deque([(start, [])])
        while frontier:
            pattern, path_prefix = frontier.popleft()
            unvisited = [
                s for s in pattern if s not in visited and s not in self._exhausted
            ]
            for source in unvisited:
                if self._unfilled[source]:
                    return [*path_prefix, (pattern, source)]
            visited.update(unvisited)
            for source in unvisited:
                path = [*path_prefix, (pattern, source)]
                frontier.extend((neighbor, path) for neighbor in +self._inflows[source])
        self._exhausted |= visited
        return []
