"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.operators.joins import salted_join
from hangarcast.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row.

    ``edges`` has two node columns. A chain converges in a logarithmic number of steps, and no step
    increases the edge count. Each step is materialized to shared storage, so losing an executor
    costs at most one step. Adjacency lists are never collected: edges are joined to each node's
    minimum neighbour with a salted join.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    current_edges = materialize(
        edges.select(*endpoints).filter("node > root").distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star = salted_join(
            current_edges,
            _min_neighbours(current_edges).toDF("root", "smallest"),
            ["root"],
            "left",
        )
        large_star = large_star.select(
            "node", F.coalesce("smallest", "root").alias("root")
        )
        current_edges = materialize(large_star.distinct(), "links")
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        small_star = salted_join(
            current_edges, _min_neighbours(current_edges), ["node"], "inner"
        )
        node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = small_star.select(
            node.alias("node"), F.col("smallest").alias("root")
        )
        current_edges = materialize(small_star.distinct(), "links")
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0
