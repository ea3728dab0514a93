"""Window calculations that stay parallel on skewed data.

A standard window sends all rows of a key to one task. Here, the rows of hot keys are
range-partitioned into consecutive *slices*. Each slice is windowed separately, then combined with
the contribution of earlier slices, taken from a summary with one row per slice. Results are exact,
and all other keys use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from coursemart.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    join_lookup,
    key_hash,
)
from coursemart.session import checkpoint

_Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Build with `of`, add columns, then call `rows`."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Checkpoint ``df`` and detect its hot keys. ``order_by`` must be unique within a key.

        A key is hot if its row count exceeds the ``spark.coursemart.hotKeyRows`` setting.
        """
        return cls.of_stored(checkpoint(df), keys, order_by)

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Build like `of` but skip the checkpoint. Use when ``df`` is cheap to re-read."""
        hot_keys_df = checkpoint(find_hot_keys(df, keys).select("key_hash"))
        hot_key_count = hot_keys_df.count()
        if not hot_key_count:
            return cls(tuple(keys), tuple(order_by), df, None)
        hot_keys_df = broadcast_if_small(hot_keys_df, hot_key_count)
        is_hot = key_hash(keys) == col("key_hash")
        sliced_df = (
            df.join(hot_keys_df, is_hot, "left_semi")
            .repartitionByRange(*keys, *order_by)
            .withColumn("_slice", spark_partition_id())
        )
        return cls(
            tuple(keys),
            tuple(order_by),
            df.join(hot_keys_df, is_hot, "left_anti"),
            sliced_df,
        )

    def rows(self) -> DataFrame:
        """Return all rows, with the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``; later calculations see only the matching rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def with_previous(self, name: str, columns: Sequence[str]) -> Self:
        """Add a struct of the previous row's ``columns`` (lag); null on the first row of a key."""
        return self._with_neighbour(name, columns, backwards=False)

    def with_next(self, name: str, columns: Sequence[str]) -> Self:
        """Add a struct of the next row's ``columns`` (lead); null on the last row of a key."""
        return self._with_neighbour(name, columns, backwards=True)

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the running sum of the non-null ``value``, including the current row."""
        return self._scan(
            name,
            value,
            F.sum,
            F.sum,
            lambda slice_sum, offset: slice_sum + zeroifnull(offset),
        )

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._scan(name, value, F.max, F.max, greatest)

    def with_overall(self, name: str, aggregate: Column) -> Self:
        """Add an aggregate over all rows of the key."""
        ordinary_df = self.ordinary.withColumn(
            name, aggregate.over(Window.partitionBy(*self.keys))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary_df)
        sliced_df = checkpoint(self.sliced)
        slice_keys = (*self.keys, "_slice")
        key_agg_df = sliced_df.groupBy(*self.keys).agg(aggregate.alias(name))
        slice_lookup_df = join_lookup(
            sliced_df.select(*slice_keys).distinct(), key_agg_df, self.keys
        )
        return replace(
            self,
            ordinary=ordinary_df,
            sliced=join_lookup(sliced_df, slice_lookup_df, slice_keys),
        )

    def _with_neighbour(
        self, name: str, columns: Sequence[str], backwards: bool
    ) -> Self:
        boundary_agg = min_by if backwards else max_by
        return self._scan(
            name,
            struct(*columns),
            fold=last,
            summarize=lambda value: boundary_agg(value, struct(*self.order)),
            combine=coalesce,
            through=-1,
            backwards=backwards,
        )

    def _scan(
        self,
        name: str,
        value: Column,
        fold: _Aggregate,
        summarize: _Aggregate,
        combine: Callable[[Column, Column], Column],
        through: int = Window.currentRow,
        backwards: bool = False,
    ) -> Self:
        """Add a running ``fold`` of ``value`` per key, with the frame ending at offset ``through``.

        ``summarize`` computes the same aggregate for a whole slice, regardless of row order.
        ``combine`` merges a row's result within its slice with the result of the preceding slices.
        """

        def build_window(
            keys: Sequence[str], order_by: Sequence[str], end: int
        ) -> WindowSpec:
            window = Window.partitionBy(*keys).orderBy(
                *map(desc if backwards else asc, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, end)

        ordinary_df = self.ordinary.withColumn(
            name, fold(value).over(build_window(self.keys, self.order, through))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary_df)

        # Checkpoint because the slices are read twice and range bounds can change on recomputation.
        sliced_df = checkpoint(self.sliced)
        slice_keys = (*self.keys, "_slice")
        preceding_agg = fold(col("_summary")).over(
            build_window(self.keys, ["_slice"], -1)
        )
        preceding_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(summarize(value).alias("_summary"))
            .select(*slice_keys, preceding_agg.alias("_carried"))
        )
        slice_agg = fold(value).over(build_window(slice_keys, self.order, through))
        sliced_df = (
            join_lookup(sliced_df, preceding_df, slice_keys)
            .withColumn(name, combine(slice_agg, col("_carried")))
            .drop("_carried")
        )
        return replace(self, ordinary=ordinary_df, sliced=sliced_df)
