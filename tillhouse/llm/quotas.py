"""Compute per-source quotas for a data mix and fill them from documents that may belong to several sources.

Both steps operate on aggregates per source and per membership pattern, never on individual documents.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

_STEPS_PER_PASS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


class _FlowNetwork:
    """Bipartite flow network from membership patterns to their sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = dict(quotas)
        self.suppliers: dict[Source, dict[SourcePattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._blocked: set[Source] = set()

    def _path(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path from `start` to an unmet quota by breadth-first search.

        Return its forward edges in reverse order. The implied backward edges between them cancel existing flow.
        """
        parent_pattern: dict[Source, SourcePattern] = {}
        parent_source: dict[SourcePattern, Source] = {}
        queue = deque([start])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                if source in parent_pattern or source in self._blocked:
                    continue
                parent_pattern[source] = pattern
                if self.unmet[source]:
                    path = [(pattern, source)]
                    while path[-1][0] != start:
                        source = parent_source[path[-1][0]]
                        path.append((parent_pattern[source], source))
                    return path
                for supplier, flow in self.suppliers[source].items():
                    if flow and supplier not in parent_source:
                        parent_source[supplier] = source
                        queue.append(supplier)
        # A filled quota stays filled, so later searches can skip every source visited here.
        self._blocked.update(parent_pattern)
        return []

    def send(self, start: SourcePattern, supply: int) -> int:
        """Route up to `supply` words from `start` and return the number routed."""
        total_flow = 0
        while total_flow < supply and (path := self._path(start)):
            backward_edges = [
                (pattern, source) for (pattern, _), (_, source) in zip(path, path[1:])
            ]
            residual_capacities = [
                self.suppliers[source][pattern] for pattern, source in backward_edges
            ]
            path_flow = min(
                supply - total_flow, self.unmet[path[0][1]], *residual_capacities
            )
            for edges, delta in ((path, path_flow), (backward_edges, -path_flow)):
                for pattern, source in edges:
                    self.suppliers[source][pattern] += delta
            self.unmet[path[0][1]] -= path_flow
            total_flow += path_flow
        return total_flow


def route_quotas(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Compute how many words each pattern supplies to each of its sources, using min-cost max-flow.

    The cost per word rises with the number of passes over its pattern, in steps of 1/8 of a pass.
    Only these supply edges have a cost, so the shortest augmenting paths start from the cheapest step
    with spare capacity. Data is therefore repeated only when no rerouting can supply less-repeated data.
    """
    network = _FlowNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for step in range(1, max_repeats * _STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            supplied[pattern] += network.send(
                pattern, size * step // _STEPS_PER_PASS - supplied[pattern]
            )
    return {
        pattern: {
            source: flow
            for source in pattern
            if (flow := network.suppliers[source].get(pattern))
        }
        for pattern in sizes
    }
