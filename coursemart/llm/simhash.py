"""Group near-duplicate texts by their 64-bit SimHash fingerprints.

If fingerprints are split into ``max_distance + k`` blocks, any two within ``max_distance`` bits
match on at least ``k`` blocks. Candidate pairs are found by joining on each combination of ``k``
blocks, then verified by Hamming distance. Larger inputs use more blocks, which lengthens the join
keys without changing the result. Oversized buckets, such as pages sharing a template, are split
again using the same principle. See Manku et al., "Detecting Near-Duplicates for Web Crawling"
(2007).
"""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)

from coursemart.llm.frames import (
    limit_arrow_batch_size,
    null_to_empty,
    get_unused_column_name,
    to_utf8,
)
from coursemart.llm.linking import (
    Buckets,
    compare_in_tiles,
    assign_component_ids,
    build_spanning_forest,
)
from coursemart.llm.spans import iter_chunks, xxh64_of_spans
from coursemart.operators.joins import SaltedJoin, broadcast_if_small
from coursemart.session import materialize_as_parquet

_BITS = 64
_SEED = 42
_MAX_MATCHING_BLOCKS = 4
# Tiling replicates a node once per bucket slice; up to this limit, that is cheaper than splitting.
_MAX_UNSPLIT_SLICES = 8


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and the words of a shingle are joined by spaces. A text shorter
    than ``shingle_words`` forms a single shingle. Null texts and texts with no words hash to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprints(chunk, shingle_words) for chunk in iter_chunks(texts)
        )
        return pa.array(np.concatenate([np.empty(0, np.int64), *fingerprints]))

    return simhash(to_utf8(text))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, the `fingerprint` of its full ``text``, and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before comparison, so exact duplicates are cheap.

    Null and empty texts have fingerprint 0 and are linked normally. Memory use for a very long text
    is proportional to its size. Rows with null or duplicate ids are preserved; a component with
    only null ids gets a null id. Empty input yields empty output. Other columns are dropped.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance below {_BITS}"
        )
    node = fingerprint("text", shingle_words).alias("node")
    doc_nodes = materialize_as_parquet(
        limit_arrow_batch_size(docs).select("doc_id", node)
    )
    nodes = materialize_as_parquet(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = assign_component_ids(
        nodes, link_fingerprints(nodes.select("node"), max_distance)
    )
    grouped = SaltedJoin.fitted_to(doc_nodes, ["node"]).join(
        doc_nodes, components, row_id="doc_id"
    )
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per `group_near_duplicates` group. Scans ``docs`` twice.

    The row with the smallest id is kept, with nulls last. Ties are broken by row hash.
    """
    row_hash = xxhash64("text", to_json(struct("*").dropFields("text"))).alias("hash")
    row_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", row_hash)
    keyed_docs = docs.select(row_key.alias("doc_id"), "text")
    groups = group_near_duplicates(keyed_docs, shingle_words, max_distance)
    key_col = get_unused_column_name(docs, "identity")
    component_id = col("component_id")
    # A JSON key has the same type on both sides, so the join reuses the documents' shuffle.
    canonical_keys = groups.where(col("doc_id") == component_id).select(
        to_json(component_id).alias(key_col)
    )
    deduplicated = docs.withColumn(
        key_col, null_to_empty(to_json(row_key))
    ).dropDuplicates([key_col])
    return deduplicated.join(canonical_keys.distinct(), key_col, "left_semi").drop(
        key_col
    )


def link_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges between the distinct fingerprints in ``node``.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    """
    masks = build_block_masks(nodes.count(), max_distance)
    buckets = split_large_buckets(
        Buckets.of(nodes.withColumn("bucket", _explode_bucket_keys(masks))),
        max_distance,
    )
    within_distance = bit_count(col("a.node").bitwiseXOR(col("b.node"))) <= max_distance

    def verify_candidates(
        left: pa.Table, right: pa.Table, is_new: np.ndarray
    ) -> pa.Table:
        differing_bits = left["node"].to_numpy()[:, None] ^ right["node"].to_numpy()
        distances = np.bitwise_count(differing_bits.view(np.uint64))
        return build_spanning_forest(left, right, is_new & (distances <= max_distance))

    tile_edges = compare_in_tiles(
        buckets.crowded_entries(), verify_candidates, "node long, other long"
    )
    return tile_edges.union(buckets.pairs(within_distance).select("a.node", "b.node"))


def split_large_buckets(buckets: Buckets, max_distance: int) -> Buckets:
    """Split each oversized bucket on random bit blocks, as long as that halves its pair count.

    Fingerprints within ``max_distance`` match on at least one of any ``max_distance + 1`` disjoint
    blocks, so they still share a bucket after the split.
    """
    num_blocks = max_distance + 1
    rng = random.Random(0)
    size = col("count").cast("double")
    while buckets.most_slices > _MAX_UNSPLIT_SLICES:
        bits = rng.sample(range(_BITS), _BITS)
        masks = [
            _to_signed(sum(1 << bit for bit in bits[block::num_blocks]))
            for block in range(num_blocks)
        ]
        oversized = buckets.crowded_entries().where(col("slices") > _MAX_UNSPLIT_SLICES)
        sub_buckets = oversized.withColumn(
            "part", _explode_bucket_keys(masks, "bucket")
        )
        buckets_to_split = materialize_as_parquet(
            sub_buckets.groupBy("bucket", "part")
            .count()
            .groupBy("bucket")
            .agg((2 * F.sum(size**2) < (F.sum(size) / num_blocks) ** 2).alias("pays"))
            .where("pays")
        )
        if not (split_count := buckets_to_split.count()):
            break
        buckets_to_split = broadcast_if_small(buckets_to_split, split_count)
        split_entries = sub_buckets.join(buckets_to_split, "bucket").select(
            "node", col("part").alias("bucket")
        )
        unsplit_entries = buckets.entries.join(buckets_to_split, "bucket", "left_anti")
        buckets = Buckets.of(
            unsplit_entries.unionByName(materialize_as_parquet(split_entries))
        )
    return buckets


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks so that fingerprints within ``max_distance`` match on at least one.

    Each mask covers the fewest blocks that keep bucket collisions low for ``num_fingerprints``
    random fingerprints.
    """
    for num_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if _BITS * num_matching // num_blocks >= num_fingerprints.bit_length() - 2:
            break
    boundaries = [_BITS * block // num_blocks for block in range(num_blocks + 1)]
    blocks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    return [_to_signed(sum(subset)) for subset in combinations(blocks, num_matching)]


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words_per_text = [text.lower().split() for text in texts]
    data = b" ".join(
        [b"", *(b" ".join(words) for words in words_per_text if words), b""]
    )
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    word_counts = np.array(list(map(len, words_per_text)))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - widths + (word_counts > 0)
    skipped_words = (word_counts - shingle_counts).cumsum() - (
        word_counts - shingle_counts
    )
    starts = np.arange(shingle_counts.sum()) + skipped_words.repeat(shingle_counts)
    hashes = xxh64_of_spans(
        data, spaces[starts] + 1, spaces[starts + widths.repeat(shingle_counts)], _SEED
    )
    return _majority_bits(hashes, shingle_counts)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each consecutive hash group, sized by ``counts``."""
    majority = np.zeros(len(counts), np.uint64)
    nonempty = np.flatnonzero(counts)
    starts = (counts.cumsum() - counts)[nonempty]
    thresholds = counts[nonempty, None] // 2
    for bit in range(_BITS // 2):
        # Count two bit positions at once, one in each 32-bit half of the 64-bit sum.
        bit_counts = np.add.reduceat(hashes >> bit & (1 << 32 | 1), starts).view(
            np.uint32
        )
        is_majority = (bit_counts.reshape(-1, 2) > thresholds).astype(np.uint32)
        majority[nonempty] |= is_majority.ravel().view(np.uint64) << bit
    return majority.view(np.int64)


def _explode_bucket_keys(masks: list[int], *parent_cols: str) -> Column:
    """Emit one bucket key per mask, hashing ``parent_cols``, the mask and the masked ``node``."""
    keys = (
        xxhash64(*parent_cols, lit(mask), col("node").bitwiseAND(mask))
        for mask in masks
    )
    return explode(array(*keys))


def _to_signed(mask: int) -> int:
    return mask - (mask >> (_BITS - 1) << _BITS)
