"""Turn raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is written as Parquet to shared storage and read back by the next stage, so losing an
executor recomputes at most part of one stage. Every stage returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from coursemart.llm import recipe
from coursemart.llm.language import fit_language_identifier, identify_languages
from coursemart.llm.mixing import explode_copies, plan_mix
from coursemart.llm.packing import compute_group_count, pack_pieces
from coursemart.llm.quality import (
    fit_log_ratios,
    score_quality,
    sample_trusted_documents,
)
from coursemart.llm.queries import tokenize_with_recipe
from coursemart.llm.simhash import drop_near_duplicates
from coursemart.session import new_work_folder
from coursemart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by `score_quality`, including those with null or empty text.

    The target distribution comes from documents marked as good in the ``labels`` table. If there
    are none, only the base rules apply. Duplicate rows are kept or dropped together, and retained
    rows are unchanged.
    """
    trusted_docs = sample_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    scored_docs = score_quality(
        _select_with_row_struct(docs, "text"), fit_log_ratios(docs, trusted_docs)
    )
    return scored_docs.where("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by `identify_languages`, including those with no letters.

    The language identifier is trained on the input's ``lang`` column; a null label alone does not
    exclude a document. Duplicate rows are kept or dropped together, and retained rows are unchanged.
    """
    predictions = identify_languages(
        _select_with_row_struct(docs, "text"), fit_language_identifier(docs)
    )
    return predictions.where(~col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one unchanged row per near-duplicate cluster; see `drop_near_duplicates`."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to `plan_mix`. Copies are unchanged and keep the original ID."""
    mix_input = _select_with_row_struct(docs, "doc_id", "text", "source")
    mix_plan = plan_mix(
        mix_input, recipe.SOURCE_WEIGHTS, recipe.MIX_VOLUME, recipe.MAX_RATE
    )
    return explode_copies(mix_plan).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates; see `pack_pieces`.

    Returns the pieces with their IDs and positions. Null or empty text yields only the end token.
    Use `assemble_sequences` to build padded rows from the result.
    """
    return pack_pieces(
        tokenize_with_recipe(docs), recipe.SEQUENCE_TOKENS, compute_group_count(docs)
    ).drop("salt")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the original row in a ``row`` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))
