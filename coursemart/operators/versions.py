"""Deduplication, upserts and change detection for keyed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from coursemart.errors import DuplicateKeyError
from coursemart.functions.text import concat_matching_names
from coursemart.operators.joins import SaltedJoin, join_lookup


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Deduplicate by key, keeping the whole row with the highest ``order_by``, nulls included.

    Spark applies the ``row_number`` limit in each task before the shuffle, so each task emits only
    one row for a hot key. Rows of a key that tie on ``order_by`` must be exact duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc(order_by)))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    latest_by: str | None = None,
) -> DataFrame:
    """Return ``stored_df`` with new keys inserted and matched rows replaced. Nothing is deleted.

    ``incoming_df`` must be unique on ``keys`` (see `require_unique`), unless ``latest_by`` names
    an ordering column for deduplicating it with `keep_latest`.
    """
    if latest_by:
        incoming_df = keep_latest(incoming_df, keys, latest_by)
    return anti_join_keys(stored_df, incoming_df, keys).unionByName(
        incoming_df.select(*stored_df.columns)
    )


def anti_join_keys(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return stored rows whose key is not in ``incoming_df``, which must be unique on ``keys``."""
    return join_lookup(stored_df, incoming_df.select(*keys), keys, "left_anti")


def semi_join_keys(
    stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return stored rows whose key is in ``keys_df``, which may contain duplicate keys."""
    matched_df = stored_df.join(
        keys_df.select(*keys).distinct(), list(keys), "left_semi"
    )
    return matched_df.select(*stored_df.columns)


def newer_than_stored(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    keys_repeat: bool = False,
) -> DataFrame:
    """Return incoming rows whose key is new or whose ``seq`` is greater than the stored one.

    Set ``keys_repeat`` if ``incoming_df`` has duplicate keys; an extra scan finds hot keys to salt.
    """
    stored_seq_df = stored_df.select(*keys, col("seq").alias("_stored"))
    is_newer = col("_stored").isNull() | (col("seq") > col("_stored"))
    salted_join = (
        SaltedJoin.fitted_to(incoming_df, keys) if keys_repeat else SaltedJoin(keys, [])
    )
    return salted_join.join(incoming_df, stored_seq_df).where(is_newer).drop("_stored")


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in ``occurrences``."""
    counts_df = rows.groupBy(*keys).agg(count("*").alias("occurrences"))
    return counts_df.where(col("occurrences") > 1)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``rows``, or raise on duplicate keys. Use for batches with no ordering column."""
    duplicate_count = repeated_keys(rows, keys).count()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} values of {', '.join(keys)} occur more than once"
        )
    return rows


def changed_columns(previous: Column, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of ``columns`` that differ from the ``previous`` struct."""
    return concat_matching_names(
        {name: ~col(name).eqNullSafe(previous[name]) for name in columns}
    )
