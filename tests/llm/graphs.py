"""Reference implementation of connected components using depth-first search."""

from collections import defaultdict
from collections.abc import Iterable


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    neighbours, labels = defaultdict(list), {}
    for node, neighbour in edges:
        neighbours[node].append(neighbour)
        neighbours[neighbour].append(node)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
