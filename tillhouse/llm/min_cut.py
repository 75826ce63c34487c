"""Exact binary graph labeling via max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost boolean labeling of the nodes, breaking ties by fewest True labels.

    A positive terminal capacity connects the source to a node and is the cost of labeling it False. A negative one
    connects it to the sink and is the cost of labeling it True. An edge costs its capacity if its nodes' labels differ.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for left, right, capacity in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + capacity
        )

    # Nodes reachable from the source that cannot reach the sink. Later augmentations cannot change this.
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return predecessors, node
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in predecessors and not source_side[neighbor]:
                predecessors[neighbor] = node
                queue.append(neighbor)
    return predecessors, None
