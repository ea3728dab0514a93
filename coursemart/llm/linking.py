"""Shared near-duplicate detection helpers: bucketed comparison and connected components.

Both operators assign each distinct item (a *node*) to several buckets and compare nodes within each
bucket. Small buckets use a self-join. A skewed bucket, typically one huge near-duplicate cluster,
is split into *tiles* instead: each task compares two slices as arrays and returns only a spanning
forest of the edges. This preserves connectivity without holding or emitting all pairs in a cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from coursemart.operators.components import find_component_roots
from coursemart.operators.joins import SaltedJoin, broadcast_if_small
from coursemart.session import materialize_as_parquet

MAX_SELF_JOIN_NODES = 32
NODES_PER_SLICE = 512


@dataclass(frozen=True)
class Buckets:
    """Bucket entries (``bucket``, ``node`` and any other columns) and a table of skewed buckets."""

    entries: DataFrame
    crowded: DataFrame
    most_slices: int

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        """Detect skewed buckets. ``entries`` is re-read later, so it should be cheap to compute."""
        sizes = (
            entries.groupBy("bucket").count().where(col("count") > MAX_SELF_JOIN_NODES)
        )
        slice_count = ceil(col("count") / NODES_PER_SLICE)
        skewed_df = materialize_as_parquet(
            sizes.select("bucket", slice_count.alias("slices"))
        )
        skewed_count, max_slices = skewed_df.agg(count("*"), F.max("slices")).first()
        return cls(
            entries, broadcast_if_small(skewed_df, skewed_count), max_slices or 0
        )

    def pairs(self, condition: Column) -> DataFrame:
        """Self-join non-skewed buckets into entry pairs (``a``, ``b``) that meet ``condition``."""
        unskewed_df = self.entries.join(self.crowded, "bucket", "left_anti")
        same_bucket = col("a.bucket") == col("b.bucket")
        is_ordered = col("a.node") < col("b.node")
        # Force a sort-merge join: Spark cannot estimate entries per node, so a broadcast is unsafe.
        return unskewed_df.alias("a").join(
            unskewed_df.hint("merge").alias("b"), same_bucket & is_ordered & condition
        )

    def crowded_entries(self) -> DataFrame:
        """Return the entries of skewed buckets, as input for `compare_in_tiles`."""
        return self.entries.join(self.crowded, "bucket")


def compare_in_tiles(
    entries: DataFrame,
    compare: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare(left, right, pair_mask)`` for every pair of slices in each skewed bucket.

    ``pair_mask`` is a boolean matrix that selects each node pair of the bucket in exactly one call.
    """

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, low, high = key
        left, right = (
            tile.filter(pc.equal(tile["slice"], slice_id)) for slice_id in (low, high)
        )
        pair_mask = np.ones((len(left), len(right)), bool)
        return compare(left, right, np.triu(pair_mask, 1) if low == high else pair_mask)

    return (
        entries.withColumn("slice", pmod(xxhash64("node"), "slices"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("other", "slices")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_tile, schema)
    )


def build_spanning_forest(
    left: pa.Table, right: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Map each ``node`` of ``left``, then ``right``, to its component's minimum node, ``other``."""
    all_nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    unique_nodes, indices = np.unique(all_nodes, return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    src = indices[rows]
    dst = indices[len(left) + columns]
    root = np.arange(len(unique_nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pa.table({"node": all_nodes, "other": unique_nodes[root[indices]]})


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    node_roots = nodes.join(find_component_roots(edges), "node", "left")
    node_roots = materialize_as_parquet(
        node_roots.withColumn("root", coalesce("root", "node"))
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return (
        SaltedJoin.fitted_to(node_roots, ["root"])
        .join(node_roots, component_ids, row_id="node")
        .drop("root")
    )
