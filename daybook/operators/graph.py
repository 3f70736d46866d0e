"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import broadcast_if_small
from daybook.operators.skew import SkewAwareGroups
from daybook.storage import materialize_as_parquet, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`node`, `other`) to `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node. No step
    increases the edge count or gathers all edges of a high-degree node in one task. Self-loops are
    ignored.
    """
    edges = (
        edges.filter("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while True:
        edges = materialize_as_parquet(edges)
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        inner_nodes = broadcast_if_small(
            symmetric_edges.groupBy("node")
            .agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
            .filter("lowest < node AND lowest < highest")
            .drop("highest")
        )
        if not inner_nodes.count():
            members = edges.selectExpr(
                "explode(array(node, other)) AS node", "other AS root"
            )
            return members.distinct()
        edges = _small_star(_large_star(edges, inner_nodes))


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's `lowest` neighbour, if smaller."""
    min_neighbours = inner_nodes.withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = broadcast_if_small(
        edges.groupBy("node").agg(F.min("other").alias("lowest"))
    )
    return edges.join(min_neighbours, "node").selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Follow the single `target` pointer of each `node` to a terminal node, by pointer jumping.

    Returns the terminal `target` and the `hops` to it, both null if the path leads into a cycle.
    Each iteration doubles the distance covered. While any unfinished path can terminate, the
    shortest one does, so an iteration that finishes none leaves only paths into cycles.
    """
    paths = checkpoint(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS finished")
    )
    previous_unfinished_count = None
    while True:
        unfinished = paths.filter("NOT finished")
        by_target = SkewAwareGroups(unfinished, ["target"])
        if by_target.population_rows in (0, previous_unfinished_count):
            break
        previous_unfinished_count = by_target.population_rows
        successors = paths.selectExpr(
            "struct(target, hops, finished) AS onward", "node AS target"
        )
        extended = by_target.join(unfinished, successors, "left").selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.finished, true) AS finished",
        )
        paths = materialize_as_parquet(
            extended.unionByName(paths.filter("finished")).hint("rebalance")
        )
    return paths.selectExpr(
        "node",
        "if(finished, target, NULL) AS target",
        "if(finished, hops, NULL) AS hops",
    )
