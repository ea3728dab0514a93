"""Group near-duplicate embeddings: retrieve by binary code, then rerank by exact cosine similarity.

Two vectors are a candidate pair if they share a key in any `itq.Codebook` hash table and their
sketches are close in Hamming distance. The tables store only sketches; full vectors and their other
keys are joined in for candidates. Each pair is counted only in the first table where it collides,
so edges can be counted without materializing them.
"""

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    posexplode,
    size,
    sqrt,
    stack,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from coursemart.llm.frames import uniform, with_fields
from coursemart.llm.itq import SKETCH_WORDS, Codebook, fit_codebook, normalize_rows
from coursemart.llm.linking import (
    Buckets,
    compare_in_tiles,
    assign_component_ids,
    build_spanning_forest,
)
from coursemart.operators.joins import SaltedJoin
from coursemart.session import materialize_as_parquet
from coursemart.sources.published import empty_table

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "node long, other long, links long"
_SKETCH_COLUMNS = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
_FEWEST_KEY_BITS, _MOST_KEY_BITS = 10, 31


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 4_000,
) -> DataFrame:
    """Group similar vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``min_cosine``. There are no false positives. ``recall`` is the
    approximate fraction of pairs found at the threshold; it is higher for more similar pairs. The
    codebook is trained on a hash-based sample of at most ``sample_size`` vectors, but every vector
    is indexed. ``n_links`` counts direct links, ``component_id`` is the smallest ID in the
    connected component, and ``kept`` flags the row with that ID.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link, and those not of the most common
    dimension are compared exactly, without codes. Each row is a separate vector, even if its ID is
    null or duplicated. Empty input returns no rows. Other columns are dropped.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    vector = col("embedding")
    norm = sqrt(_dot(vector, vector))
    is_valid = col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
    # Collapse exact duplicates by a 128-bit digest before any comparisons.
    digest = when(
        is_valid, array(*(xxhash64(lit(seed), "label", vector) for seed in (0, 1)))
    )
    hashed_vectors = vectors.select(
        "vec_id", "label", "embedding", digest.alias("digest")
    )
    row_digests = materialize_as_parquet(hashed_vectors.select("vec_id", "digest"))
    nodes = materialize_as_parquet(
        hashed_vectors.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("label").alias("label"),
            first("embedding").alias("embedding"),
        )
        .withColumns({"node": monotonically_increasing_id(), "norm": norm})
    )

    codebook = _train_codebook(nodes, min_cosine, recall, sample_size)
    if codebook:
        edges = materialize_as_parquet(
            _find_similarity_edges(nodes, codebook, min_cosine)
        )
    else:
        edges = empty_table(vectors.sparkSession, StructType.fromDDL(_EDGE_SCHEMA))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = nodes.select("node", "digest", "first_id", "copies").join(
        link_counts, "node", "left"
    )
    components = assign_component_ids(node_stats, edges.select("node", "other"))
    component_id = coalesce("component_id", "vec_id")
    return (
        SaltedJoin.fitted_to(row_digests, ["digest"])
        .join(row_digests, components, row_id="vec_id")
        .select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _train_codebook(
    nodes: DataFrame, min_cosine: float, recall: float, sample_size: int
) -> Codebook | None:
    """Train a codebook for the most common dimension, sizing keys for a few vectors per bucket."""
    dim = size("embedding")
    dim_stats = (
        nodes.groupBy(dim.alias("length"), "label")
        .count()
        .groupBy("length")
        .agg(F.sum("count").alias("vectors"), F.max("count").alias("largest_label"))
        .orderBy(desc("vectors"), "length")
        .first()
    )
    if not dim_stats:
        return None
    sample_key = uniform("codes", "digest")
    oversampled = nodes.where(
        (dim == dim_stats.length) & (sample_key * dim_stats.vectors < 2 * sample_size)
    )
    sample = (
        oversampled.orderBy(sample_key).select("embedding").limit(sample_size).toArrow()
    )
    key_bits = min(
        max(dim_stats.largest_label.bit_length() - 2, _FEWEST_KEY_BITS), _MOST_KEY_BITS
    )
    codebook = fit_codebook(
        normalize_rows(_to_matrix(sample["embedding"])), min_cosine, recall, key_bits
    )
    log.info(
        "Indexing in %d tables with keys of %d bits", codebook.tables, codebook.key_bits
    )
    return codebook


def _find_similarity_edges(
    nodes: DataFrame, codebook: Codebook, min_cosine: float
) -> DataFrame:
    """Return edges from ``node`` to ``other`` whose ``links`` sum to each node's link count."""
    scoped = nodes.withColumn("scope", xxhash64("label", size("embedding")))
    encoded = with_fields(
        scoped, _encode_vector(codebook, col("embedding")), ["keys", "sketch"]
    )
    sketch_words = (
        col("sketch")[i].alias(name) for i, name in enumerate(_SKETCH_COLUMNS)
    )
    codes = materialize_as_parquet(
        encoded.select("node", "scope", "keys", *sketch_words)
    )
    entries = (
        codes.select("*", posexplode("keys").alias("table", "key"))
        .withColumn("bucket", xxhash64("scope", "table", "key"))
        .select("bucket", "table", "node", *_SKETCH_COLUMNS)
    )
    buckets = Buckets.of(entries)
    vectors = nodes.select("node", "label", "embedding", "norm", "copies")
    vectors = vectors.join(codes.select("node", "keys"), "node")
    return _rerank_pairs(buckets, vectors, codebook.radius, min_cosine).union(
        _rerank_tiles(buckets, vectors, min_cosine)
    )


def _encode_vector(codebook: Codebook, vector: Column) -> Column:
    """Encode a vector as ``keys`` and ``sketch``.

    Vectors that do not match the codebook's dimension share a single key in one table.
    """

    @pandas_udf("keys array<int>, sketch array<long>")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        codes = [(np.zeros(1, np.int32), np.zeros(SKETCH_WORDS, np.int64))] * len(
            vectors
        )
        matching_rows = np.flatnonzero(vectors.map(len) == len(codebook.mean))
        if len(matching_rows):
            unit_vectors = normalize_rows(
                np.stack(vectors.to_numpy()[matching_rows]).astype(np.float64)
            )
            for row, code in zip(matching_rows, zip(*codebook.encode(unit_vectors))):
                codes[row] = code
        return pd.DataFrame(codes, columns=["keys", "sketch"])

    return encode(vector)


def _rerank_pairs(
    buckets: Buckets, vectors: DataFrame, radius: int, min_cosine: float
) -> DataFrame:
    hamming_distance = sum(
        bit_count(col(f"a.{word}").bitwiseXOR(col(f"b.{word}")))
        for word in _SKETCH_COLUMNS
    )
    candidates = (
        buckets.pairs(hamming_distance <= radius)
        .groupBy(col("a.node").alias("one"), col("b.node").alias("other"))
        .agg(F.min("a.table").alias("table"))
    )

    # A pair that collided in an earlier table's oversized bucket is already counted in its tile.
    key_matches = zip_with("a.keys", "b.keys", lambda x, y: x == y)
    is_first_match = array_position(key_matches, True) == col("table") + 1
    cosine = _dot(col("a.embedding"), col("b.embedding")) / (
        col("a.norm") * col("b.norm")
    )
    similar_pairs = (
        candidates.join(vectors.alias("a"), col("one") == col("a.node"))
        .join(vectors.alias("b"), col("other") == col("b.node"))
        .where(
            is_first_match & (col("a.label") == col("b.label")) & (cosine >= min_cosine)
        )
    )
    symmetric_edges = stack(
        lit(2), "one", "other", "b.copies", "other", "one", "a.copies"
    )
    return similar_pairs.select(symmetric_edges.alias("node", "other", "links"))


def _rerank_tiles(buckets: Buckets, vectors: DataFrame, min_cosine: float) -> DataFrame:
    def rerank(left: pa.Table, right: pa.Table, is_new: np.ndarray) -> pa.Table:
        adjacency = is_new
        if adjacency.any():
            table_index = left["table"][0].as_py()
            for left_keys, right_keys in zip(
                _to_matrix(left["keys"]).T[:table_index], _to_matrix(right["keys"]).T
            ):
                adjacency &= left_keys[:, None] != right_keys
            dot_products = (
                _to_matrix(left["embedding"]) @ _to_matrix(right["embedding"]).T
            )
            adjacency &= (
                dot_products / np.outer(left["norm"], right["norm"]) >= min_cosine
            )
        link_counts = [
            adjacency @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ adjacency,
        ]
        forest = build_spanning_forest(left, right, adjacency).append_column(
            "links", link_counts
        )
        return forest.filter(pc.greater(forest["links"], 0))

    large_bucket_entries = buckets.crowded_entries().drop(*_SKETCH_COLUMNS)
    return compare_in_tiles(
        large_bucket_entries.join(vectors, "node"), rerank, _EDGE_SCHEMA
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)
