"""Binary labelling of a small graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the weight of the cut edges.

    A positive gain is a capacity from the source, and a negative gain is a capacity to the sink.
    Flow is pushed along shortest augmenting paths until none remain, and the nodes still reachable
    from the source are selected. If several cuts are optimal, the smallest source side is returned.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for src, dst, weight in edges:
        residual[src][dst] = residual[dst][src] = residual[src].get(dst, 0) + weight
    source_side = [False] * len(excess)

    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                # No later augmenting path can pass through these nodes, so their labels are final.
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
