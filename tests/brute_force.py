"""Naive reference implementations for verifying the distributed graph algorithms."""

import heapq


def cheapest_paths(origins, edges) -> list[tuple]:
    """Run Dijkstra's algorithm from each origin and return sorted (origin, node, cost, hops) tuples."""
    paths = []
    for origin in origins:
        visited, queue = set(), [(0, 0, origin)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node in visited:
                continue
            visited.add(node)
            if node != origin:
                paths.append((origin, node, cost, hops))
            for source, target, weight in edges:
                if source == node:
                    heapq.heappush(queue, (cost + weight, hops + 1, target))
    return sorted(paths)


def components(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    component_by_node = {}
    for source, target in edges:
        merged = component_by_node.get(source, {source}) | component_by_node.get(
            target, {target}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
