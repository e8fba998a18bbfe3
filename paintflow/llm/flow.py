"""Min-cost flow allocation of tokens from membership patterns to sources, minimizing repetition.

A pattern is the set of sources that a document belongs to. The input is one token total per
pattern.
"""

from collections import deque
from collections.abc import Mapping

Source = str
Pattern = tuple[Source, ...]

# Number of times the per-token cost increases within one epoch over a pattern's documents.
STEPS_PER_EPOCH = 4


def allocate_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Return the token count each source draws from each pattern, solved as a min-cost max-flow.

    A pattern supplies its sources with up to ``max_epochs`` times its size, at a stepwise
    increasing cost. Only these supply edges have a cost, so the cost of an augmenting path is that
    of its first edge. Successive shortest paths therefore reduces to exhausting each cost step
    across all patterns before the next, and the flow is optimal for any convex repetition cost.
    """
    flows = {source: {} for source in quotas}
    demand, saturated = dict(quotas), set()
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            supply = (
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH
            )
            while supply and (
                path := _find_augmenting_path(pattern, flows, demand, saturated)
            ):
                supply -= _augment_flow(path, supply, flows, demand)
    return flows


def _find_augmenting_path(
    start: Pattern, flows: dict, demand: dict, saturated: set
) -> list[tuple[Pattern, Source]]:
    """Find a path to a source with unmet demand by breadth-first search.

    Each edge after the first reroutes flow away from the previous edge's source. A source with no
    such path never gains one, so it is added to ``saturated`` and skipped in later searches.
    """
    source_parents = {}
    pattern_parents = {start: ()}
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if source in source_parents or source in saturated or source not in flows:
                continue
            source_parents[source] = pattern
            if demand[source]:
                path = [(pattern, source)]
                while parent := pattern_parents[path[-1][0]]:
                    path.append((source_parents[parent[0]], parent[0]))
                return path[::-1]
            for neighbor in flows[source]:
                if neighbor not in pattern_parents:
                    pattern_parents[neighbor] = (source,)
                    queue.append(neighbor)
    saturated.update(source_parents)
    return []


def _augment_flow(
    path: list[tuple[Pattern, Source]], supply: int, flows: dict, demand: dict
) -> int:
    reverse_edges = [
        (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
    ]
    target = path[-1][1]
    bottleneck = min(
        supply,
        demand[target],
        *(flows[source][pattern] for pattern, source in reverse_edges),
    )
    for pattern, source in path:
        flows[source][pattern] = flows[source].get(pattern, 0) + bottleneck
    for pattern, source in reverse_edges:
        flows[source][pattern] -= bottleneck
        if not flows[source][pattern]:
            del flows[source][pattern]
    demand[target] -= bottleneck
    return bottleneck
