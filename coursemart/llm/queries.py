"""Queries that run each corpus operator on its full table in ``data_dir`` with recipe settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from coursemart.llm import recipe
from coursemart.llm.embeddings import group_similar_vectors
from coursemart.llm.frames import to_utf8
from coursemart.llm.html_text import extract_text
from coursemart.llm.language import fit_language_identifier, identify_languages
from coursemart.llm.mixing import plan_mix
from coursemart.llm.packing import compute_group_count, pack_pieces
from coursemart.llm.quality import (
    TextStatistics,
    fit_log_ratios,
    score_quality,
    sample_trusted_documents,
)
from coursemart.llm.sharding import assign_shards
from coursemart.llm.simhash import group_near_duplicates
from coursemart.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from coursemart.llm.urls import filter_urls
from coursemart.sources.tables import read_table


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to size-balanced shards and compute a checksum of each text."""
    docs = read_table(spark, data_dir, "documents")
    checksummed_df = docs.withColumn("text_crc32", crc32(to_utf8("text")))
    return assign_shards(checksummed_df, recipe.SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to character models."""
    classified_df = filter_urls(read_table(spark, data_dir, "pages"), recipe.URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_with_recipe(docs, tokenizer_dir).drop("ids")
    return pack_pieces(
        pieces, recipe.SEQUENCE_TOKENS, compute_group_count(docs)
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def tokenize_with_recipe(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with the recipe settings and add an ``ids_crc32`` checksum."""
    path = resolve_tokenizer_path(recipe.TOKENIZER, tokenizer_dir)
    pieces = tokenize_pieces(
        docs, path, recipe.END_ID, recipe.SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    identifier = fit_language_identifier(docs.where(~col("held_out")))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving block, list and table structure."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    planned_df = plan_mix(
        docs, recipe.SOURCE_WEIGHTS, recipe.MIX_VOLUME, recipe.MAX_RATE
    )
    sampled_size = (col("copies") * col("size")).alias("taken")
    return planned_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, scored against trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    trusted_df = sample_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    scored_df = score_quality(docs, fit_log_ratios(docs, trusted_df))
    return scored_df.select(
        "doc_id", *TextStatistics._fields, "base_failed", "kept", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster within its label."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), recipe.MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = group_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
