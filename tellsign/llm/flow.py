"""Minimum-cost maximum flow on a sparse network, using the primal-dual method.

Each phase finds the shortest-path cost in the residual graph, then saturates all paths of that cost
with blocking flows, as in Dinic's algorithm. The number of phases therefore equals the number of
distinct path costs rather than the number of augmenting paths.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable


class FlowNetwork:
    """A flow network over hashable nodes. The reverse of edge ``i`` has the id ``i ^ 1``."""

    def __init__(self) -> None:
        self._numbers: dict[Hashable, int] = {}
        self._leaving: dict[int, list[int]] = defaultdict(list)
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def connect(
        self, origin: Hashable, target: Hashable, capacity: int, cost: int = 0
    ) -> int:
        """Add an edge with a non-negative integer cost per unit of flow, and return its id."""
        if cost < 0 or cost % 1:
            raise ValueError(f"a cost is a whole number from 0 up, unlike {cost}")
        tail = self._number(origin)
        head = self._number(target)
        edge = len(self._head)
        self._leaving[tail].append(edge)
        self._leaving[head].append(edge + 1)
        self._head += head, tail
        self._room += capacity, 0
        self._cost += cost, -cost
        return edge

    def flow(self, edge: int) -> int:
        """Return the flow on an edge."""
        return self._room[edge ^ 1]

    def send(self, source: Hashable, sink: Hashable) -> int:
        """Push the maximum flow from source to sink at minimum cost, and return its value."""
        source_id = self._number(source)
        sink_id = self._number(sink)
        total_flow = 0
        potentials = [0] * len(self._numbers)
        while sink_id in (distances := self._distances(source_id, potentials)):
            for node, distance in distances.items():
                potentials[node] += distance
            while sink_id in (
                level_graph := self._cheapest_edges(source_id, potentials)
            ):
                total_flow += self._fill(source_id, sink_id, level_graph)
        return total_flow

    def _number(self, node: Hashable) -> int:
        return self._numbers.setdefault(node, len(self._numbers))

    def _distances(self, source_id: int, potentials: list[int]) -> dict[int, int]:
        """Run Dijkstra on the residual graph. Node potentials keep reduced costs non-negative."""
        distances = {source_id: 0}
        queue = [(0, source_id)]
        while queue:
            distance, node = heapq.heappop(queue)
            if distance > distances[node]:
                continue
            for edge in self._leaving[node]:
                head = self._head[edge]
                new_distance = (
                    distance + self._cost[edge] + potentials[node] - potentials[head]
                )
                if self._room[edge] and new_distance < distances.get(head, math.inf):
                    distances[head] = new_distance
                    heapq.heappush(queue, (new_distance, head))
        return distances

    def _cheapest_edges(
        self, source_id: int, potentials: list[int]
    ) -> dict[int, list[int]]:
        """Build the BFS level graph of residual edges with zero reduced cost."""
        levels = {source_id: 0}
        level_graph = {}
        queue = [source_id]
        for node in queue:
            level_graph[node] = []
            for edge in self._leaving[node]:
                head = self._head[edge]
                if (
                    self._room[edge]
                    and self._cost[edge] + potentials[node] == potentials[head]
                ):
                    if head not in levels:
                        levels[head] = levels[node] + 1
                        queue.append(head)
                    if levels[head] > levels[node]:
                        level_graph[node].append(edge)
        return level_graph

    def _fill(
        self, source_id: int, sink_id: int, level_graph: dict[int, list[int]]
    ) -> int:
        """Push a blocking flow through the level graph, and return its value."""
        path, total_flow = [], 0
        while level_graph[source_id]:
            node = self._head[path[-1]] if path else source_id
            if node == sink_id:
                bottleneck = min(self._room[edge] for edge in path)
                for edge in path:
                    self._room[edge] -= bottleneck
                    self._room[edge ^ 1] += bottleneck
                path, total_flow = [], total_flow + bottleneck
            elif not level_graph[node]:
                level_graph[self._head[path.pop() ^ 1]].pop()
            elif self._room[level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()
        return total_flow
