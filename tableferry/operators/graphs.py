"""Graph algorithms implemented as iterative joins. Edges are ``(child, parent)`` rows of two bigint ids.

Every iteration is staged in the shared folder, which truncates lineage and limits recomputation after an executor
loss to one iteration. Each iteration advances many hops: it halves the length of a simple chain, and skips ahead
through a branching one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import union_all
from tableferry.operators.joins import join_lookup
from tableferry.scratch import stage_observed

# Lengths on a cycle double every iteration. This cap is longer than any real path and low enough to avoid overflow.
_INFINITE_LENGTH = 2**60

# A route only jumps over a node with at most this many open routes. This bounds fan-out, not path length: routes
# through other nodes wait for those nodes to resolve.
_MAX_JUMP_ROUTES = 16


class _IterationState(NamedTuple):
    """State after an iteration: all routes, the open routes, and the number of finished routes that improved."""

    routes: DataFrame
    open_routes: DataFrame
    improved: int


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labeling each node with the smallest id in its undirected component.

    The smallest node of each component has no row of its own. Uses the alternating large-star and small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    high = F.col("high")
    low = F.col("low")
    least = F.col("least")
    links = edges.select(
        F.greatest("child", "parent").alias("high"),
        F.least("child", "parent").alias("low"),
        F.lit(True).alias("moved"),
    ).filter(high != low)

    def get_min_neighbors(pairs: DataFrame, node_column: str) -> DataFrame:
        return (
            pairs.groupBy("high")
            .agg(F.min("low").alias("least"))
            .withColumnRenamed("high", node_column)
        )

    while True:
        links, metrics = stage_observed(
            links, rows=F.count("*"), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return links.select(high.alias("node"), low.alias("component"))
        large_star = join_lookup(
            links, get_min_neighbors(links, "low"), ["low"], row_count=metrics["rows"]
        ).select(
            high, F.coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        small_star = join_lookup(
            large_star,
            get_min_neighbors(large_star, "high"),
            ["high"],
            row_count=metrics["rows"],
        ).select(
            F.when(low == least, high).otherwise(low).alias("high"),
            least.alias("low"),
            (F.col("moved") | (low != least)).alias("moved"),
        )
        links = small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(node, length)`` with the number of edges in the longest path from each node.

    ``length`` is null for a node that is on a cycle or can reach one.
    """
    nodes = edges.select(F.explode(F.array("child", "parent")).alias("node")).distinct()
    # Every iteration resolves at least one node, until only nodes that reach a cycle remain. Their routes never
    # converge, so stop once the pending count is stable.
    previous_pending_count = None
    for state in _iterate_route_search(edges, nodes, F.max):
        pending_count = state.open_routes.select("node").distinct().count()
        if pending_count == previous_pending_count:
            break
        previous_pending_count = pending_count
    return state.routes.groupBy("node").agg(
        F.when(F.count("via") == 0, F.max("length")).alias("length")
    )


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(node, length, target)`` for each node that is a target or can reach one.

    ``targets`` holds distinct ``node`` values. ``length`` is the number of edges in the shortest path, and ``target``
    is the smallest target at that distance.
    """
    for state in _iterate_route_search(edges, targets, F.min):
        if not state.improved:
            break
    return state.routes.filter(F.col("via").isNull()).select("node", "length", "target")


def _iterate_route_search(
    edges: DataFrame, targets: DataFrame, best: Callable[[Column], Column]
) -> Iterator[_IterationState]:
    """Search for each node's best route to a target, yielding the state of each iteration until no route is open.

    A route ``(node, via, length, target)`` is finished if ``via`` is null. Otherwise it is open: it reaches the node
    ``via`` after ``length`` edges and continues along that node's routes. A finished route that no open route depends
    on stays in the staged table of its last iteration and is excluded from later ones.
    """
    routes = union_all(
        [
            edges.select(
                F.col("child").alias("node"),
                F.col("parent").alias("via"),
                F.lit(1).alias("length"),
            ),
            targets.select(
                "node",
                F.lit(0).cast("bigint").alias("length"),
                F.col("node").alias("target"),
            ),
        ]
    ).withColumns({"improved": F.lit(True), "needed": F.lit(True)})
    is_needed, settled = F.col("needed"), []
    while True:
        routes, metrics = stage_observed(
            routes,
            rows=F.count("*"),
            needed=F.count_if(is_needed),
            open=F.count("via"),
            improved=F.count_if("improved"),
        )
        yield _IterationState(
            union_all([*settled, routes]),
            routes.filter(F.col("via").isNotNull()),
            metrics["improved"],
        )
        if not metrics["open"]:
            return
        if metrics["needed"] < metrics["rows"]:
            settled.append(routes.filter(~is_needed))
        routes = _extend_routes(
            routes.filter(is_needed).select("node", "via", "length", "target"),
            best,
            metrics["needed"],
        )


def _extend_routes(
    routes: DataFrame, best: Callable[[Column], Column], row_count: int
) -> DataFrame:
    """Extend every open route with the known routes of its ``via`` node.

    That node's finished route produces a finished route. If the node has no open routes, the incoming route ends
    there. If it has at most ``_MAX_JUMP_ROUTES``, the route jumps ahead along each. ``improved`` flags finished routes
    that are better than before. ``needed`` flags open routes and the finished routes of their two endpoints.
    """
    via = F.col("via")
    length = F.col("length")
    next_hops = F.col("onward")
    hop = F.when(via.isNotNull(), F.struct(via, length))
    node_routes = routes.groupBy("node").agg(
        F.max(F.when(via.isNull(), length)).alias("finished_length"),
        F.max("target").alias("finished_target"),
        F.when(F.count(via) <= _MAX_JUMP_ROUTES, F.collect_list(hop)).alias("onward"),
    )
    joined = join_lookup(
        routes.filter(via.isNotNull()),
        node_routes.withColumnRenamed("node", "via"),
        ["via"],
        "inner",
        row_count=row_count,
    )

    def build_route(
        node: Column,
        via_node: Column,
        total_length: Column,
        target: Column,
        is_needed: bool,
    ) -> Column:
        fields = {
            "node": node,
            "via": via_node,
            "length": total_length,
            "target": target,
        }
        bigint_fields = (
            value.cast("bigint").alias(name) for name, value in fields.items()
        )
        return F.struct(*bigint_fields, F.lit(is_needed).alias("needed"))

    def add_length(extra_length: Column) -> Column:
        return F.when(
            extra_length.isNotNull(),
            F.least(length + extra_length, F.lit(_INFINITE_LENGTH)),
        )

    def expand_hop(next_hop: Column) -> Column:
        markers = (
            build_route(endpoint, null, null, null, True)
            for endpoint in (F.col("node"), next_hop["via"])
        )
        return F.array(
            build_route(
                F.col("node"),
                next_hop["via"],
                add_length(next_hop["length"]),
                null,
                True,
            ),
            *markers,
        )

    null = F.lit(None)
    finished = build_route(
        F.col("node"),
        null,
        add_length(F.col("finished_length")),
        F.col("finished_target"),
        False,
    )
    hops = F.coalesce(
        next_hops, F.array(F.struct(via, F.lit(0).cast("bigint").alias("length")))
    )
    new_routes = F.array_append(F.flatten(F.transform(hops, expand_hop)), finished)
    already_finished = routes.filter(via.isNull()).withColumns(
        {"earlier": F.lit(True), "needed": F.lit(False)}
    )
    candidates = union_all([joined.select(F.inline(new_routes)), already_finished])

    sort_key = F.when(length.isNotNull(), F.struct("length", "target"))
    return (
        candidates.groupBy("node", "via")
        .agg(
            best(sort_key).alias("best"),
            best(F.when(F.col("earlier"), sort_key)).alias("before"),
            F.max("needed").alias("needed"),
        )
        .filter(F.col("best").isNotNull())
        .select(
            "node",
            "via",
            "best.length",
            "best.target",
            "needed",
            (via.isNull() & ~F.col("best").eqNullSafe(F.col("before"))).alias(
                "improved"
            ),
        )
    )
