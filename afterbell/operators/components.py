"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from afterbell.scratch import checkpoint, checkpoint_to_parquet


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = checkpoint(
        edges_df.groupBy("node").agg(least("node", F.min("other")).alias("least"))
    )
    return edges_df.join(min_neighbour_df, "node")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("other", "node"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND min(other) < node AS unsettled"))
    )
    return nodes_df.filter("unsettled").isEmpty()


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count
    and converge in a logarithmic number of iterations, even on long chains.
    """
    oriented_df = (
        edge_list_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    edges_df = checkpoint(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        large_star_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
            "other > node"
        )
        small_star_df = _with_min_neighbour(
            large_star_df.selectExpr("other AS node", "least AS other")
        )
        next_edges_df = small_star_df.selectExpr(
            "explode(array(node, other)) AS node", "least AS other"
        )
        # Write to Parquet to reset the plan statistics. A regular checkpoint would keep Spark's size estimate,
        # whose digit count multiplies with every iteration.
        edges_df = checkpoint_to_parquet(
            next_edges_df.filter("node != other").distinct(), "edges"
        )
    return edges_df.toDF("node", "root")
