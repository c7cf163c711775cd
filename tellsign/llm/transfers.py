"""Plan data transfers for resharding as a minimum-cost flow from old shards to new shards.

Each old and new shard is a node, and bytes that stay in place use a zero-cost edge between the two.
Bytes that move pass through the egress node of their site (such as a rack) and the ingress node of
the destination site. The flow therefore determines how much each shard retains, sends and receives,
while needing pairwise edges only between sites.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator, Mapping
from itertools import product
from typing import NamedTuple

from tellsign.llm.flow import FlowNetwork

MoveCost = Callable[[int, int], int]
_ShardFlowQueue = deque[tuple[int, int]]


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. Nothing moves if source equals target."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    move_cost: MoveCost | None = None,
    site_of: Callable[[int], int] = lambda shard: shard,
) -> list[Transfer]:
    """Return the minimum-cost transfers that fit the old shards into the new capacities.

    Args:
        move_cost: Returns the positive integer cost per byte between two shards, given their sites.
            If omitted, the plan minimizes the number of bytes moved.
        site_of: Maps a shard to its site. By default, ``move_cost`` receives the shard ids.

    Raises:
        ValueError: If the total capacity is insufficient.
    """
    site_by_shard = {
        shard: site_of(shard) if move_cost else 0
        for shard in sorted({*sizes, *capacities})
    }
    network = FlowNetwork()
    total_size = sum(sizes.values())
    local_edges = {}
    egress_edges = {}
    ingress_edges = {}
    route_edges = {}
    for shard in site_by_shard:
        size, capacity = sizes.get(shard, 0), capacities.get(shard, 0)
        network.connect("supply", ("old", shard), size)
        network.connect(("new", shard), "room", capacity)
        local_edges[shard] = network.connect(("old", shard), ("new", shard), size)
        egress_edges[shard] = network.connect(
            ("old", shard), ("exit", site_by_shard[shard]), size
        )
        ingress_edges[shard] = network.connect(
            ("entrance", site_by_shard[shard]), ("new", shard), capacity
        )
    for src_site, dst_site in product(sorted(set(site_by_shard.values())), repeat=2):
        cost = move_cost(src_site, dst_site) if move_cost else 1
        route_edges[src_site, dst_site] = network.connect(
            ("exit", src_site), ("entrance", dst_site), total_size, cost
        )
    if (max_flow := network.send("supply", "room")) < total_size:
        raise ValueError(
            f"there is room for {max_flow}, but {total_size} must be placed"
        )

    plan = Counter(
        {(shard, shard): network.flow(edge) for shard, edge in local_edges.items()}
    )
    outflows = _shard_flows_by_site(network, egress_edges, site_by_shard)
    inflows = _shard_flows_by_site(network, ingress_edges, site_by_shard)
    for (src_site, dst_site), route in route_edges.items():
        for source, amount in _take_from_queue(outflows[src_site], network.flow(route)):
            for target, size in _take_from_queue(inflows[dst_site], amount):
                plan[source, target] += size
    return [Transfer(*route, size) for route, size in sorted(plan.items()) if size]


def _shard_flows_by_site(
    network: FlowNetwork, edges: Mapping[int, int], site_by_shard: Mapping[int, int]
) -> dict[int, _ShardFlowQueue]:
    """Group ``(shard, flow)`` pairs by site, skipping edges with zero flow."""
    queues = defaultdict(deque)
    for shard, edge in edges.items():
        if amount := network.flow(edge):
            queues[site_by_shard[shard]].append((shard, amount))
    return queues


def _take_from_queue(queue: _ShardFlowQueue, amount: int) -> Iterator[tuple[int, int]]:
    """Consume ``amount`` from the front of the queue, yielding ``(shard, amount taken)`` pairs."""
    while amount:
        shard, available = queue.popleft()
        taken = min(available, amount)
        if taken < available:
            queue.appendleft((shard, available - taken))
        amount -= taken
        yield shard, taken
