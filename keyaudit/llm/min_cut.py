"""Two-way labelling of a chain-like graph by its minimum cut."""

from __future__ import annotations

from collections import deque


def min_cut_labels(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label every node so that the sum of the costs is smallest; True is content.

    A node labelled boilerplate costs its ``content`` value and the other way round; an edge
    between nodes of different labels costs its weight. The labels come from the minimum cut
    between a source (content) and a sink: each node's flow is sent along the
    shortest paths with room until none is left, and what the source still reaches is content. Ties go to boilerplate.
    """
    count = len(content)
    # Flow along source - node - sink is taken at once: one side of each node is left.
    spare = [max(0.0, c - b) for c, b in zip(content, boilerplate, strict=True)]
    drain = [max(0.0, b - c) for c, b in zip(content, boilerplate, strict=True)]
    room: list[dict[int, float]] = [{} for _ in range(count)]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    # Nodes from which no path to the sink is left; no later path runs through them.
    held = [False] * count
    for source in range(count):
        while spare[source] > 1e-9 and not held[source]:
            came, waiting, end = {source: -1}, deque([source]), -1
            while waiting:
                node = waiting.popleft()
                if drain[node] > 1e-9:
                    end = node
                    break
                for other, free in room[node].items():
                    if free > 1e-9 and other not in came and not held[other]:
                        came[other] = node
                        waiting.append(other)
            if end < 0:
                for node in came:
                    held[node] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            steps = list(zip(path, path[1:], strict=False))
            flow = min(drain[end], spare[source], *(room[before][after] for after, before in steps))
            drain[end] -= flow
            spare[source] -= flow
            for after, before in steps:
                room[before][after] -= flow
                room[after][before] += flow
    return held
