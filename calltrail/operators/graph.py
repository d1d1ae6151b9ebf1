"""Graph operators for nodes linked by a shared attribute, such as keys that share a device.

The input has one row per distinct (`node`, `via`). Nodes sharing a `via` are never joined pairwise.
Each step is a grouped minimum followed by a join, so the cost of a hub is linear in its degree.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from calltrail.operators.joins import join_aggregated, with_group_aggregates
from calltrail.sources.workspace import ScratchSpace, checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component."""
    edges = with_group_aggregates(links, ["via"], F.min("node").alias("parent"))
    nodes = links.select("node").distinct()
    return nodes.join(find_component_roots(edges), "node", "left").select(
        "node", coalesce("root", "node").alias("root")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return the component `root` of each non-root `node`, given edges (`node`, `parent`).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten long chains geometrically. An edge always points
    from a node to a smaller `parent`; the algorithm converges when the edges form a star forest.
    """
    node, parent = col("node"), col("parent")
    edges = edges.select(
        greatest(node, parent).alias("node"), least(node, parent).alias("parent")
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        for iteration in count(1):
            edges = scratch.loop_pass(
                edges.filter(node != parent).distinct(), iteration
            )
            if _is_star_forest(edges):
                break
            edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_aggregated(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return join_aggregated(edges, _min_parents(edges), ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    has_extra_edges = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, using multi-source breadth-first search.

    `hops` is the shortest distance, counted in shared `via` values (0 for the sources themselves),
    and `origin` is the smallest source at that distance. The links are materialised once; each
    iteration materialises only the newly reached nodes.
    """
    links_with_degree = with_group_aggregates(
        links, ["via"], F.count("*").alias("nodes")
    )
    min_origin = F.min("origin").alias("origin")
    levels = [checkpoint(sources.select("node", col("node").alias("origin")))]
    with ScratchSpace(links.sparkSession) as scratch:
        shared_links = scratch.table(
            links_with_degree.filter(col("nodes") > 1).drop("nodes")
        )
        for hops in count(1):
            via_origins = (
                shared_links.join(levels[-1], "node").groupBy("via").agg(min_origin)
            )
            neighbours = (
                join_aggregated(shared_links, via_origins, ["via"])
                .groupBy("node")
                .agg(min_origin)
            )
            # The graph is undirected, so any visited neighbour is in the last two levels.
            visited = reduce(DataFrame.unionByName, levels[-2:])
            frontier = scratch.loop_pass(
                neighbours.join(visited, "node", "left_anti"), hops
            )
            if frontier.isEmpty():
                break
            levels.append(frontier)
    levels_with_hops = [
        level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, levels_with_hops)
