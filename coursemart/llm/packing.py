"""Pack document pieces into training sequences using first-fit decreasing bin packing.

Pieces are hash-partitioned into groups of a few thousand, which are packed independently. Each
group follows the corpus's length distribution, so this is almost as efficient as global packing.
Spark sorts each group by descending length. Python then streams only the lengths, not the token
ids, and keeps just the remaining capacity of the group's sequences in memory.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from coursemart.llm.frames import limit_arrow_batch_size
from coursemart.llm.tokens import ID_BYTES, pack_ids

_SEQUENCES_PER_GROUP_BITS = 32


class FirstFit:
    """First-fit packer for equal-capacity bins, backed by a max tournament tree of free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin that fits, in O(log n); return the bin index and offset."""
        if not 0 <= length <= self.capacity:
            raise ValueError(f"A piece of {length} ids does not fit {self.capacity}")
        if self._room[1] < length:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._leaves, self.capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self.capacity] * self._leaves
        self._leaves = len(bins)
        self._room = free_space = [0] * self._leaves + bins
        for node in range(self._leaves - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def compute_group_count(docs: DataFrame, docs_per_group: int = 4096) -> int:
    """Return the number of packing groups. Counting stored documents does not scan their text."""
    return docs.count() // docs_per_group + 1


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within it, in one shuffle.

    ``pieces`` requires ``doc_id``, ``start``, ``length`` and ``salt`` from `tokenize_pieces`, and
    ``groups`` comes from `compute_group_count`. Sequence ids are not consecutive. If document ids
    are unique, the result is independent of input partitioning.

    Pieces of equal length are ordered by id (nulls first), then by start. Duplicate rows are each
    packed, a null length is treated as 0, and a length over ``capacity`` raises an error. Empty
    input gives empty output. Existing output columns are overwritten.
    """
    input_df = limit_arrow_batch_size(pieces).drop("sequence_id", "offset")
    key_columns = ("doc_id", "start", "salt")
    group = pmod(xxhash64(lit(seed), *key_columns), lit(groups))
    sorted_df = (
        input_df.select(
            group.alias("group"), "length", *key_columns, struct("*").alias("piece")
        )
        .repartition("group")
        .sortWithinPartitions("group", desc("length"), *key_columns)
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_bins(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_group_id, packer = None, None
        for group_ids, lengths in batches:
            sequence_ids, offsets = [], []
            for group_id, length in zip(group_ids.to_pylist(), lengths.to_pylist()):
                if group_id != current_group_id:
                    current_group_id = group_id
                    packer = FirstFit(capacity)
                bin_index, offset = packer.place(length or 0)
                sequence_ids.append(group_id << _SEQUENCES_PER_GROUP_BITS | bin_index)
                offsets.append(offset)
            arrays = [
                pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
            ]
            yield pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    # Placement depends on preceding rows, so Spark must not push down filters or drop the sort.
    placement = assign_bins.asNondeterministic()("group", "length")
    return sorted_df.select("piece", placement.alias("place")).select(
        "piece.*", "place.*"
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_pieces` into one row per training sequence.

    ``ids`` holds ``capacity`` packed ids: ``tokens`` token ids, right-padded with ``pad_id``.
    ``pieces`` records the document boundaries for building attention masks.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sort_array(collect_list(piece)).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.withColumns(
        {
            "ids": rpad(ids, capacity * ID_BYTES, lit(pack_ids([pad_id]))),
            "pieces": transform("pieces", lambda x: x.dropFields("ids")),
        }
    )
