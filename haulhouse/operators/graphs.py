"""Iterative join-based graph algorithms that run to convergence, materialising each iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, xxhash64

from haulhouse.operators.joins import broadcast_if_small, lookup_join, union_all
from haulhouse.operators.lineage import discard, materialise, materialise_and_measure


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the lowest-cost path from each origin to every other reachable node.

    origins: unique `origin` values. edges: unique `source` and `target` pairs with a non-negative `cost`.
    Returns `origin`, `node`, `cost` and `hops`, the minimum edge count among the lowest-cost paths.

    Runs Bellman-Ford for all origins at once. Each iteration extends only the frontier (paths improved by
    the previous iteration), compares the candidates with known paths to the same nodes, and writes only
    the improvements. Once the frontier is small, known paths are scanned without being shuffled.
    """
    adjacency = materialise(
        edges.selectExpr("source AS node", "target", "cost AS step")
    )
    max_out_degree = (
        adjacency.groupBy("node").count().agg(F.max("count")).first()[0] or 0
    )
    path_keys = ["origin", "node"]

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended = lookup_join(paths, adjacency, "node", "inner").filter(
            "target <> origin"
        )
        return extended.selectExpr(
            "origin", "target AS node", "cost + step AS cost", "hops + 1 AS hops"
        )

    def select_best_paths(paths: DataFrame, *tie_breakers: str) -> DataFrame:
        best_path = F.min(struct("cost", "hops", *tie_breakers)).alias("path")
        return paths.groupBy(*path_keys).agg(best_path).select(*path_keys, "path.*")

    updates = extend_paths(
        origins.selectExpr("origin", "origin AS node", "0L AS cost", "0 AS hops")
    )
    frontiers = []
    while True:
        frontier, frontier_size = materialise_and_measure(updates, count("*"))
        frontiers.append(frontier)
        if not frontier_size:
            discard(adjacency)
            return select_best_paths(union_all(frontiers))
        candidates = extend_paths(frontier)
        candidate_hashes = broadcast_if_small(
            candidates.select(xxhash64(*path_keys).alias("reached")),
            frontier_size * max_out_degree,
        )
        known_paths = union_all(frontiers).join(
            candidate_hashes, xxhash64(*path_keys) == col("reached"), "left_semi"
        )
        # False sorts before true, so ties are resolved in favour of the known path.
        combined = known_paths.withColumn("is_new", lit(False)).unionByName(
            candidates.withColumn("is_new", lit(True))
        )
        updates = select_best_paths(combined, "is_new").filter("is_new").drop("is_new")


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label connected nodes with the minimum node id in their component.

    undirected_edges: `node` and `other`, in either direction. Returns `node` and `component` for every
    connected node except the minimum of each component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in a chain's length. A node's
    neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = materialise(_orient_edges(undirected_edges))
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialise(_large_star(edges))
        edges = materialise(_small_star(large_star_edges))
        discard(previous_edges, large_star_edges)
    return edges.withColumnRenamed("other", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger node to the smaller, removing self-loops and duplicates."""
    non_loop_edges = edges.filter("node <> other")
    return non_loop_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("other").alias("smallest")
    )
    joined = lookup_join(edges.withColumnRenamed("other", "via"), min_neighbours, "via")
    return joined.selectExpr("node", "coalesce(smallest, via) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    joined = lookup_join(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (one outgoing edge only) or a root (incoming edges only)."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").count() == 0
