"""Parse the legacy JSON lookup caches written by single-machine installations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    get,
    inline,
    min_by,
    sort_array,
    struct,
    when,
)

from coursemart.schemas import LOCATION
from coursemart.sources.json_documents import decode_map_of_lists, decode_map_of_objects

POSTAL = "postal"
HOLIDAY = "holiday"


def parse_cache_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's bytes into ``entries``; null if it is corrupt or of an unknown kind."""
    kind = col("cache_kind")
    file_bytes = col("file_bytes")
    postal_df = files_df.where(kind == POSTAL).withColumn(
        "entries", decode_map_of_objects(file_bytes, LOCATION)
    )
    holiday_df = files_df.where(kind == HOLIDAY).withColumn(
        "entries", decode_map_of_lists(file_bytes)
    )
    unknown_df = files_df.where(~kind.isin(POSTAL, HOLIDAY))
    known_df = postal_df.unionByName(holiday_df)
    return known_df.unionByName(unknown_df, allowMissingColumns=True).drop("file_bytes")


def get_earliest_entries(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by cache kind and key. Entries are immutable, so keep the earliest file's."""
    entries_df = parsed_df.select(
        "cache_kind", "saved_at", "file_id", inline("entries")
    )
    earliest_df = entries_df.groupBy("cache_kind", col("key").alias("lookup_key")).agg(
        min_by(struct("file_id", "texts"), struct("saved_at", "file_id")).alias("entry")
    )
    kind = col("cache_kind")
    values = col("entry.texts")
    return earliest_df.select(
        "cache_kind",
        "lookup_key",
        *(
            when(kind == POSTAL, get(values, i)).alias(name)
            for i, name in enumerate(LOCATION)
        ),
        when(kind == HOLIDAY, sort_array(array_distinct(values))).alias("datas"),
        "entry.file_id",
    )
