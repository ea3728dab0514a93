"""Split a corpus into shards of nearly equal byte size using sample-based range partitioning.

Documents are ordered by text hash, then by id hash, which randomizes the corpus order and keeps
duplicate texts adjacent. A size-weighted sample of these keys gives quantile *splitters*, which
divide the key space into many small *ranges* per shard. Oversized ranges, such as one containing a
huge group of duplicates, are resampled and split again. A shard consists of consecutive whole
ranges, and slots are numbered per range, so no task has to process an entire shard.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from coursemart.llm.frames import (
    nested_literal,
    null_to_empty,
    get_unused_column_name,
    uniform,
    bind_once,
)
from coursemart.session import materialize_as_parquet

_SAMPLES_PER_RANGE = 16
_MAX_LOAD_FACTOR = 2
_MAX_MEMBER = 2**63 - 1


class _Key(NamedTuple):
    group: int
    member: int


def document_size(text: Column | str) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame, shards: int, ranges_per_shard: int = 128
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and consecutive in-shard ``slot`` (both zero-based).

    ``docs`` requires ``doc_id`` and ``text``, and is read twice. Shard size deviates from the mean
    by at most the largest document plus ``2 / ranges_per_shard`` of the mean. Duplicate texts share
    a shard unless they overflow a range. There are up to about twice ``shards * ranges_per_shard``
    ranges, and only their totals and 16 sampled keys per range are collected to the driver. The
    result is independent of input partitioning.

    Null or empty text has size 1, and a null id is treated as a regular id. Texts are never split,
    so a very long text, or too few documents, can leave shards empty. Rows with the same id and
    text count as one large document and get consecutive slots. Empty input gives empty output.
    Existing output columns are overwritten.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    sort_key = struct(
        xxhash64("text").alias("group"), xxhash64("doc_id").alias("member")
    )
    sized_df = docs.withColumn("size", document_size("text"))
    keys = materialize_as_parquet(
        sized_df.groupBy(sort_key.alias("key")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    total_bytes, row_count = (
        value or 1 for value in keys.agg(F.sum("size"), F.sum("rows")).first()
    )
    # Weight small documents at the mean size so that one task does not get too many tiny rows.
    weighted_keys = keys.withColumn(
        "load", greatest("size", col("rows") * (total_bytes // row_count))
    )
    splitters, ranges = _balance_ranges(
        weighted_keys, total_bytes / (shards * ranges_per_shard)
    )
    range_starts = nested_literal(
        _compute_range_starts(ranges, len(splitters) + 1, shards, total_bytes),
        "array<struct<shard:int,slot:bigint>>",
    )

    key_name = get_unused_column_name(sized_df, "key")
    range_name = get_unused_column_name(sized_df, "range")
    range_start = get(range_starts, col(range_name))
    rank = row_number().over(Window.partitionBy(range_name).orderBy(key_name))
    return (
        sized_df.withColumn(key_name, sort_key)
        .withColumn(range_name, _find_range_index(col(key_name), splitters))
        .withColumns(
            {"shard": range_start["shard"], "slot": range_start["slot"] + rank - 1}
        )
        .drop(key_name, range_name)
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write Parquet partitioned by shard and sorted by slot. ``path`` must not already exist."""
    sorted_df = assign_shards(docs, shards).orderBy("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _balance_ranges(
    keys: DataFrame, target_bytes: float
) -> tuple[list[_Key], list[Row]]:
    """Split ranges until none is oversized; return the splitters and exact per-range totals."""
    # Initial splitters fall between groups of duplicate texts; only later ones may split a group.
    splitters = {
        key._replace(member=_MAX_MEMBER)
        for key in _sample_quantiles(keys, target_bytes, seed=0)
    }
    for seed in count(1):
        key_ranges = keys.withColumn(
            "range", _find_range_index(col("key"), sorted(splitters))
        )
        totals = key_ranges.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            (F.sum("load") - F.max("load")).alias("divisible_load"),
        )
        ranges = sorted(totals.collect())
        oversized = [
            row.range
            for row in ranges
            if row.divisible_load > _MAX_LOAD_FACTOR * target_bytes
        ]
        if not oversized:
            return sorted(splitters), ranges
        splitters.update(
            _sample_quantiles(
                key_ranges.where(col("range").isin(oversized)), target_bytes, seed
            )
        )


def _sample_quantiles(
    keys: DataFrame, target_bytes: float, seed: int
) -> Iterator[_Key]:
    """Yield keys roughly ``target_bytes`` apart, based on a load-weighted sample."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    sample = keys.where(uniform(seed, "key") * bytes_per_sample < col("load"))
    accumulated_load = 0.0
    for key, load in sorted(sample.select("key", "load").collect()):
        accumulated_load += max(load, bytes_per_sample)
        if accumulated_load >= target_bytes:
            yield _Key(*key)
            accumulated_load = 0.0


def _find_range_index(key: Column, splitters: Sequence[_Key]) -> Column:
    """Count the sorted ``splitters`` less than ``key`` using binary search."""
    strides = [1 << bit for bit in range(len(splitters).bit_length(), -1, -1)]

    def binary_search(bounds: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride - 1) < key, index + stride
            ).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)

    splitter_dicts = [splitter._asdict() for splitter in splitters]
    return bind_once(
        nested_literal(splitter_dicts, "array<struct<group:bigint,member:bigint>>"),
        binary_search,
    )


def _compute_range_starts(
    ranges: Sequence[Row], range_count: int, shards: int, total_bytes: int
) -> list:
    """Return each range's shard, chosen by its byte midpoint, and its first slot in that shard."""
    range_starts = [None] * range_count
    rows_per_shard = Counter()
    offset = 0
    for row in ranges:
        shard = (2 * offset + row.size) * shards // (2 * total_bytes)
        range_starts[row.range] = {"shard": shard, "slot": rows_per_shard[shard]}
        rows_per_shard[shard] += row.rows
        offset += row.size
    return range_starts
