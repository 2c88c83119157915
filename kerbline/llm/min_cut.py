"""Optimal binary labelling of a graph via minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total gain minus the weight of edges between selected and unselected nodes.

    Positive gains are capacities from the source, and negative gains are capacities to the sink. Flow is pushed along
    shortest augmenting paths until none remain. The nodes still reachable from the source are the smallest optimal set.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight

    while True:
        parents: dict[int, int | None] = {
            node: None for node, remaining in enumerate(excess) if remaining > 0
        }
        queue, sinks = list(parents), []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (sinks if excess[neighbour] < 0 else queue).append(neighbour)
        if not sinks:
            return [node in parents for node in range(len(excess))]

        for sink in sinks:
            path = [sink]
            while (parent := parents[path[-1]]) is not None:
                path.append(parent)
            path_edges = list(zip(path[1:], path))
            flow = min(
                excess[path[-1]],
                -excess[sink],
                *(residual[a][b] for a, b in path_edges),
            )
            excess[path[-1]] -= flow
            excess[sink] += flow
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
