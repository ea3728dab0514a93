"""Skew-aware many-to-one joins used by the enrichment steps."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    desc,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from coursemart.session import materialize_as_parquet

HOT_KEY_ROWS_SETTING = "spark.coursemart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
LOOKUP_BYTES_SETTING = "spark.coursemart.broadcastLookupBytes"
DEFAULT_LOOKUP_BYTES = 100_000_000

_SALT_BUCKETS = 1_024
_MOST_SALTED_KEYS = 500
_SAMPLE_ROWS_PER_HOT_KEY = 200
_MAX_BROADCAST_KEYS = 1_000_000
_STRING_OVERHEAD_BYTES = 16
_LEVELS_PER_DOUBLING = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``key_hash`` and row count (``rows``) for each key above the hot key threshold.

    A key whose hash collides with a hot key's is also treated as hot, which is harmless.
    """
    counts_df = df.groupBy(key_hash(keys).alias("key_hash")).agg(
        F.count("*").alias("rows")
    )
    return counts_df.where(F.col("rows") > _get_hot_key_threshold(df))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return xxhash64(*keys)


def are_few(count: int) -> bool:
    """Return whether ``count`` keys of a few bytes each are safe to broadcast."""
    return count <= _MAX_BROADCAST_KEYS


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to ``df`` (``count`` keys of a few bytes each) if within the limit."""
    return broadcast(df) if are_few(count) else df


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a materialized table of strings and numbers fits the broadcast size limit.

    Measures the values themselves, because compressed file size is a poor proxy for memory use.
    """
    return (
        lookup.agg(_total_bytes(lookup)).first()[0] or 0
    ) <= _get_max_broadcast_bytes(lookup)


def select_most_used_entries(
    lookup: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``lookup`` entries most used by materialized ``df``, up to the broadcast limit.

    Entries are selected in whole frequency buckets. Buckets are log-scaled, so there are at most
    a few hundred.
    """
    bucket = floor(log2(F.count("*")) * _LEVELS_PER_DOUBLING).alias("_level")
    matched_df = materialize_as_parquet(
        lookup.join(df.groupBy(*keys).agg(bucket), list(keys))
    )
    bucket_bytes = dict(
        matched_df.groupBy("_level").agg(_total_bytes(lookup)).collect()
    )
    buckets = sorted(bucket_bytes, reverse=True)
    max_bytes = _get_max_broadcast_bytes(lookup)
    num_selected = sum(
        total <= max_bytes for total in accumulate(map(bucket_bytes.get, buckets))
    )
    return matched_df.where(F.col("_level").isin(buckets[:num_selected])).drop("_level")


def _total_bytes(lookup: DataFrame) -> Column:
    string_cols = (F.col(name).cast("string") for name in lookup.columns)
    return F.sum(
        sum(
            zeroifnull(octet_length(col)) + _STRING_OVERHEAD_BYTES
            for col in string_cols
        )
    )


def _get_max_broadcast_bytes(lookup: DataFrame) -> int:
    return int(
        lookup.sparkSession.conf.get(LOOKUP_BYTES_SETTING, str(DEFAULT_LOOKUP_BYTES))
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str = "seq",
) -> DataFrame:
    """Run `join_lookup`, broadcasting the materialized ``lookup`` if it fits and salting if not."""
    if fits_broadcast(lookup):
        return join_lookup(df, broadcast(lookup), keys, how)
    return SaltedJoin.fitted_to(df, keys).join(df, lookup, how, row_id)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` with a ``lookup`` that is unique on ``keys``.

    The join is null-safe. There is no broadcast hint, because lookups grow with the data: Spark
    broadcasts one only when its measured size allows. Otherwise adaptive query execution (AQE)
    splits a skewed partition across as many tasks as its size requires.

    That split requires a shuffle directly below each side of the join, and a side that was just
    grouped by ``keys`` would be joined without one. Null-safe keys hash differently from grouping
    keys, so they also force both shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class SaltedJoin:
    """A salted `join_lookup` for keys that are expected to be skewed, such as a reseller's.

    AQE splits only partitions that exceed the session's skew thresholds. This join always spreads
    the hottest keys across salt buckets and replicates their lookup rows to match. Any remaining
    hot key has under 0.2% of the rows and is left to AQE.
    """

    keys: Sequence[str]
    hot_hashes: Sequence[int]

    @classmethod
    def fitted_to(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys in a single pass over ``df``, which should be cheap to read."""
        return cls.fitted_to_each(df, keys)[0]

    @classmethod
    def fitted_to_each(cls, df: DataFrame, *key_sets: Sequence[str]) -> list[Self]:
        """Detect hot keys like `fitted_to`, for several sets of join keys in a single pass.

        Counts come from a sample in which a hot key still has hundreds of rows. Sampling only
        affects salting, so it cannot change the join result.
        """
        threshold = _get_hot_key_threshold(df)
        fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / max(1, threshold))
        hot_keys = (
            df.sample(fraction, seed=0)
            .select(
                posexplode(array(*map(key_hash, key_sets))).alias("join", "key_hash")
            )
            .groupBy("join", "key_hash")
            .count()
            .where(F.col("count") > threshold * fraction)
            .orderBy(desc("count"))
            .take(_MOST_SALTED_KEYS * len(key_sets))
        )
        return [
            cls(keys, [row.key_hash for row in hot_keys if row.join == join_index])
            for join_index, keys in enumerate(key_sets)
        ]

    def join(
        self, df: DataFrame, lookup: DataFrame, how: str = "left", row_id: str = "seq"
    ) -> DataFrame:
        """Join with a salt hashed from column ``row_id``, so task retries are deterministic."""
        if df.select(*self.keys).dtypes != lookup.select(*self.keys).dtypes:
            raise TypeError(
                f"The keys {self.keys} must have the same types to hash alike"
            )
        if not self.hot_hashes:
            return join_lookup(df, lookup, self.keys, how)
        num_salts = when(
            key_hash(self.keys).isin(*self.hot_hashes), _SALT_BUCKETS
        ).otherwise(1)
        salted_df = df.withColumn("_salt", pmod(F.hash(row_id), num_salts))
        replicated_df = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return join_lookup(salted_df, replicated_df, [*self.keys, "_salt"], how).drop(
            "_salt"
        )
