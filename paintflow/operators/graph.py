"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots are omitted.

    ``edges`` must have two columns of the same orderable type. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which converges in few iterations even for long chains and never increases the edge count.
    """
    pairs = edges.toDF("a", "b")
    links = materialize(
        _deduplicate_edges(pairs.select(F.greatest("a", "b"), F.least("a", "b")))
    )
    while not _is_star_forest(links):
        bidirectional = _with_min_neighbor(links.union(links.select("root", "node")))
        large_star = bidirectional.filter(F.col("root") > F.col("node")).select(
            "root", "lowest"
        )
        directed = _with_min_neighbor(materialize(_deduplicate_edges(large_star)))
        small_star = directed.select(F.explode(F.array("node", "root")), "lowest")
        links = materialize(_deduplicate_edges(small_star))
    return links


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "root").filter(F.col("node") != F.col("root")).distinct()


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each node and its neighbours.

    The minima are materialized first so that AQE can split the skewed join for a high-degree node.
    """
    min_neighbors = edges.groupBy("node").agg(
        F.least(F.min("root"), "node").alias("lowest")
    )
    return edges.join(materialize(min_neighbors), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("uses") > 1)).isEmpty()
