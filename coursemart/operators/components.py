"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
O(log^2 n) iterations regardless of graph diameter and never increases the edge count. Each step is
a per-node minimum and a salted join, so a high-degree node's neighbours never land in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from coursemart.operators.joins import SaltedJoin
from coursemart.session import materialize_as_parquet


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration is materialized in the shared folder, which
    truncates the lineage and, unlike a checkpoint, also resets Spark's ever-growing size estimates.
    """
    node_cols = edge_list.columns
    edges_df = materialize_as_parquet(
        _distinct_edges(edge_list.select(greatest(*node_cols), least(*node_cols)))
    )
    while not _is_star_forest(edges_df):
        low_join, high_join = SaltedJoin.fitted_to_each(edges_df, ["low"], ["high"])
        edges_df = materialize_as_parquet(
            _small_star(_large_star(edges_df, low_join), high_join)
        )
    return edges_df.toDF("node", "root")


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("high", "low").where(col("high") != col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame, low_join: SaltedJoin) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = low_join.join(edges, min_neighbours_df, row_id="high")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, high_join: SaltedJoin) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = high_join.join(edges, _min_neighbours(edges), row_id="low")
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _distinct_edges(joined_df.select(source_node, "smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.unpivot([], ["high", "low"], "end", "node")
    nodes_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_smaller")
    )
    return nodes_df.where(col("has_smaller") & (col("degree") > 1)).isEmpty()
