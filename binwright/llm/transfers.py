"""Plan data transfers from old shards to new shards by solving a minimum-cost flow problem.

The network needs only a few arcs per shard, because transfers are routed through one hub per zone instead of
connecting every pair of shards.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

_SOURCE = ("source",)
_SINK = ("sink",)
_BACKBONE = ("backbone",)


class Transfer(NamedTuple):
    """The number of bytes assigned from an old shard to a new one. No data moves if ``old == new``."""

    old: int
    new: int
    bytes: int


class Arc(NamedTuple):
    """A directed edge in a flow network. ``cost`` is per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Assign all bytes of the old shards to new shards within their capacities, minimizing the bytes moved.

    Ties are broken by minimizing the bytes sent between different ``zones``, such as racks or regions.
    Transfers are grouped by old shard, starting with the bytes that stay in place.
    """
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities) or min(capacities, default=0) < 0:
        raise ValueError(
            f"Capacities must not be negative, and must together hold {total} bytes."
        )
    arcs = []
    for old, size in sorted(sizes.items()):
        arcs += [
            Arc(_SOURCE, ("old", old), size, 0),
            Arc(("old", old), ("zone", zones.get(old)), size, 1),
        ]
        if old < len(capacities):
            arcs.append(Arc(("old", old), ("new", old), size, 0))
    for new, capacity in enumerate(capacities):
        arcs += [
            Arc(("zone", zones.get(new)), ("new", new), capacity, 0),
            Arc(("new", new), _SINK, capacity, 0),
        ]
    for zone in dict.fromkeys([None, *zones.values()]):
        arcs += [
            Arc(("zone", zone), _BACKBONE, total, 1),
            Arc(_BACKBONE, ("zone", zone), total, 0),
        ]
    bytes_by_pair = _decompose_flow(arcs, min_cost_flow(arcs, _SOURCE, _SINK))
    transfers = (Transfer(old, new, size) for (old, new), size in bytes_by_pair.items())
    return sorted(
        transfers,
        key=lambda transfer: (transfer.old, transfer.new != transfer.old, transfer.new),
    )


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return each arc's flow in a minimum-cost maximum flow. Each phase saturates all shortest residual paths."""
    # For arc n, residual arc 2n is the forward arc and 2n + 1 is the reverse arc.
    residual = [
        edge for arc in arcs for edge in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))
    ]
    residual_cap = [arc.capacity for arc in residual]
    outgoing = defaultdict(list)
    for arc_idx, arc in enumerate(residual):
        outgoing[arc.tail].append(arc_idx)

    def find_admissible_arcs() -> dict[Hashable, deque[int]]:
        """Find shortest-path arcs with Bellman-Ford, breaking cost ties by hop count to keep the result acyclic."""
        distance = {source: (0, 0)}
        queue = deque([source])

        def distance_via(arc_idx: int) -> tuple[int, int]:
            cost, hops = distance[residual[arc_idx].tail]
            return cost + residual[arc_idx].cost, hops + 1

        while queue:
            for arc_idx in outgoing[queue.popleft()]:
                head = residual[arc_idx].head
                if residual_cap[arc_idx] and (
                    head not in distance or distance_via(arc_idx) < distance[head]
                ):
                    distance[head] = distance_via(arc_idx)
                    queue.append(head)
        return {
            node: deque(
                i
                for i in outgoing[node]
                if residual_cap[i] and distance_via(i) == distance[residual[i].head]
            )
            for node in distance
        }

    def push_flow(
        node: Hashable, limit: int, admissible: dict[Hashable, deque[int]]
    ) -> int:
        total_pushed = limit if node == sink else 0
        while total_pushed < limit and admissible[node]:
            arc_idx = admissible[node][0]
            pushed = push_flow(
                residual[arc_idx].head,
                min(limit - total_pushed, residual_cap[arc_idx]),
                admissible,
            )
            residual_cap[arc_idx] -= pushed
            residual_cap[arc_idx ^ 1] += pushed
            total_pushed += pushed
            if total_pushed < limit:
                admissible[node].popleft()
        return total_pushed

    while sink in (admissible := find_admissible_arcs()):
        push_flow(
            source,
            sum(residual_cap[arc_idx] for arc_idx in outgoing[source]),
            admissible,
        )
    return residual_cap[1::2]


def _decompose_flow(arcs: Sequence[Arc], flows: Sequence[int]) -> Counter:
    """Decompose a flow into paths, and sum their bytes by (old shard, new shard) pair."""
    remaining_flow = list(flows)
    outgoing = defaultdict(deque)
    bytes_by_pair = Counter()
    for arc_idx, arc in enumerate(arcs):
        if remaining_flow[arc_idx]:
            outgoing[arc.tail].append(arc_idx)
    while outgoing[_SOURCE]:
        path = [outgoing[_SOURCE][0]]
        while (node := arcs[path[-1]].head) != _SINK:
            path.append(outgoing[node][0])
        path_flow = min(remaining_flow[arc_idx] for arc_idx in path)
        (_, old), (_, new) = arcs[path[0]].head, arcs[path[-1]].tail
        bytes_by_pair[old, new] += path_flow
        for arc_idx in path:
            remaining_flow[arc_idx] -= path_flow
            if not remaining_flow[arc_idx]:
                outgoing[arcs[arc_idx].tail].popleft()
    return bytes_by_pair
