"""Minimum-cost binary labelling of a graph via a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum s-t cut.

    A positive terminal capacity connects the source to a node; a negative one connects the node to the sink.
    Edges ``(a, b, capacity)`` are undirected. If several cuts are minimal, the smallest source side is returned.
    Uses Dinic's max-flow algorithm without recursion, because a page may have any number of blocks.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while True:
        sources = [node for node, amount in enumerate(excess) if amount > 0]
        level_graph = _build_level_graph(sources, residual)
        if all(excess[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(excess))]
        for source in sources:
            _push_flow(source, excess, residual, level_graph)


def _build_level_graph(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each node reachable from ``sources`` to its neighbours in the next BFS level."""
    levels = dict.fromkeys(sources, 0)
    level_graph = {}
    queue = list(sources)
    for node in queue:
        next_level, level_graph[node] = levels[node] + 1, []
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = next_level
                queue.append(neighbour)
            if capacity and levels[neighbour] == next_level:
                level_graph[node].append(neighbour)
    return level_graph


def _push_flow(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push the excess of ``source`` along augmenting paths in the level graph, pruning saturated and dead-end edges."""
    path = [source]
    while path and excess[source]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[a][b] for a, b in path_edges)
            )
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
            excess[source] -= flow
            excess[node] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
