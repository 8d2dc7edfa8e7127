"""Plan shard rebalancing as a minimum-cost flow problem."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import chain

# Per-byte cost of moving data between shards, and the additional cost of crossing zones.
MOVE_COST = 2
CROSS_ZONE_COST = 1

Edge = tuple[Hashable, Hashable]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    get_zone: Callable[[int], Hashable] | None = None,
) -> dict[int, Counter]:
    """Return the bytes each old shard sends to each new shard; the same shard ID means no move.

    Minimizes total bytes moved, then bytes moved across zones (such as racks). Transfers are
    routed through one hub per zone, so the graph has only a few edges per shard.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError(
            f"{sum(sizes.values())} bytes do not fit into {sum(capacities)}"
        )
    hubs = {
        shard: ("zone", get_zone(shard) if get_zone else None)
        for shard in [*sizes, *range(len(capacities))]
    }
    edges: dict[Edge, tuple[float, int]] = {}
    for shard, size in sizes.items():
        edges["source", ("old", shard)] = size, 0
        edges[("old", shard), ("new", shard)] = size, 0
        edges[("old", shard), hubs[shard]] = size, MOVE_COST
    for shard, capacity in enumerate(capacities):
        edges[hubs[shard], ("new", shard)] = capacity, 0
        edges[("new", shard), "sink"] = capacity, 0
    for hub in hubs.values():
        edges[hub, "backbone"] = math.inf, CROSS_ZONE_COST
        edges["backbone", hub] = math.inf, 0
    flow = min_cost_flow(edges, "source", "sink")

    transfers = {
        shard: +Counter({shard: flow[("old", shard), ("new", shard)]})
        for shard in sizes
    }
    senders = defaultdict(list)
    receivers = defaultdict(list)
    for shard, hub in hubs.items():
        senders[hub].append([shard, flow[("old", shard), hub]])
        receivers[hub].append([shard, flow[hub, ("new", shard)]])
    for hub in senders:
        _match_transfers(senders[hub], receivers[hub], transfers)
    unmatched = (
        list(chain.from_iterable(by_hub.values())) for by_hub in (senders, receivers)
    )
    _match_transfers(*unmatched, transfers)
    return transfers


def min_cost_flow(
    edges: Mapping[Edge, tuple[float, int]], source: Hashable, sink: Hashable
) -> Counter:
    """Compute the minimum-cost maximum flow, given each edge's capacity and unit cost.

    Each phase finds the shortest paths by cost in the residual graph and saturates all of them.
    """
    heads, residual, costs, adjacency = [], [], [], defaultdict(list)
    for (tail, head), (capacity, cost) in edges.items():
        # Arcs are stored in pairs, so the reverse of `arc` is at index `arc ^ 1`.
        adjacency[tail].append(len(heads))
        adjacency[head].append(len(heads) + 1)
        heads += head, tail
        residual += capacity, 0
        costs += cost, -cost

    def dist_via(node: Hashable, arc: int) -> tuple[int, int]:
        cost, hops = dist[node]
        return cost + costs[arc], hops + 1

    def push_flow(node: Hashable, limit: float) -> int:
        if node == sink or not limit:
            return limit
        total_pushed = 0
        while admissible_arcs[node] and total_pushed < limit:
            arc = admissible_arcs[node][-1]
            pushed = push_flow(heads[arc], min(limit - total_pushed, residual[arc]))
            residual[arc] -= pushed
            residual[arc ^ 1] += pushed
            total_pushed += pushed
            if total_pushed < limit:
                admissible_arcs[node].pop()
        return total_pushed

    while True:
        dist, queue = {source: (0, 0)}, deque([source])
        while queue:
            node = queue.popleft()
            for arc in adjacency[node]:
                if residual[arc] and dist_via(node, arc) < dist.get(
                    heads[arc], (math.inf, 0)
                ):
                    dist[heads[arc]] = dist_via(node, arc)
                    queue.append(heads[arc])
        if sink not in dist:
            return Counter(dict(zip(edges, residual[1::2])))
        admissible_arcs = {
            node: [
                arc
                for arc in adjacency[node]
                if dist_via(node, arc) == dist.get(heads[arc])
            ]
            for node in dist
        }
        push_flow(source, math.inf)


def _match_transfers(
    senders: list[list], receivers: list[list], transfers: dict[int, Counter]
) -> None:
    """Greedily match two lists of [shard, bytes], consuming them and updating `transfers`."""
    while senders and receivers:
        (old_shard, supply), (new_shard, demand) = senders[-1], receivers[-1]
        if num_bytes := min(supply, demand):
            transfers[old_shard][new_shard] += num_bytes
        for pending in senders, receivers:
            pending[-1][1] -= num_bytes
            if not pending[-1][1]:
                pending.pop()
