"""Upserts into a published table that rewrite only the month partitions affected by a batch."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from coursemart.functions.dates import is_valid_month, to_year_month
from coursemart.operators.sieve import KeyBloomFilter
from coursemart.operators.versions import upsert, semi_join_keys
from coursemart.session import PARQUET_CODEC, materialize_as_parquet
from coursemart.sources.published import Part, PublishedTable
from coursemart.sources.records import JsonRecordStore

_PARTITION_COLUMN = "month"
_DEFAULT_PARTITION = "other"
# Up to this row count, writing one file per month is worth a full shuffle.
_MOST_GATHERED_ROWS = 1_000_000


class KeyedTable(PublishedTable):
    """A table with one row per key, partitioned by the month of the ``dated_by`` column.

    That column holds dates or ``YYYY-MM``; rows without a valid month go to a default partition.
    Upserts are copy-on-write: reads are plain scans, and current files never hold superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        initial: DataFrame | None = None,
        dated_by: str = "mes_referencia",
    ):
        super().__init__(spark, path, schema, initial)
        self.name = path.rpartition("/")[2]
        self.keys = keys
        self._dated_by = dated_by

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int | None = None,
        latest_by: str | None = None,
    ) -> None:
        """Insert new keys and update existing ones, even if their month partition changes.

        ``updates_df`` must be unique on the keys and is evaluated once. With ``latest_by``,
        duplicate keys are allowed and the row with the highest value in that column is kept; the
        updates must then come from stored tables, as they are read several times rather than
        materialized. Only the key and date columns are read from unaffected partitions.
        """
        if self.has_batch(batch_id):
            return
        parts, validated_df = self._current_parts(), self._declared(updates_df)
        if not latest_by:
            updates_df = validated_df = materialize_as_parquet(validated_df)
        if not parts:
            self._commit(
                self._write_months(self._merged(self.read(), updates_df, latest_by)),
                batch_id,
            )
            return
        if affected_months := self._months(validated_df.union(self.find(updates_df))):
            stored_df = self._load(
                self.schema, _filter_parts_by_month(parts, affected_months)
            )
            parts = [
                part
                for part in parts
                if _get_partition_month(part) not in affected_months
            ]
            parts += self._write_months(self._merged(stored_df, updates_df, latest_by))
        self._commit(parts, batch_id)

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys_df``."""
        stored_df = (
            self.in_months_of(keys_df) if self._dated_by in self.keys else self.read()
        )
        return semi_join_keys(stored_df, keys_df, self.keys)

    def in_months_of(self, df: DataFrame) -> DataFrame:
        """Return at least the stored rows for the months in ``df``, pruning other partitions."""
        parts = self._current_parts()
        if not parts:
            return self.read()
        return self._load(self.schema, _filter_parts_by_month(parts, self._months(df)))

    def _merged(
        self, stored_df: DataFrame, updates_df: DataFrame, latest_by: str | None = None
    ) -> DataFrame:
        """Merge the updates and add the partition column. Large inputs avoid a full shuffle.

        For large inputs, rows with a unique key are written by the task that read them, and the
        rest by the task that deduplicated them. This produces at most one file per task and month.
        """
        keys_df = stored_df.select(*self.keys).union(updates_df.select(*self.keys))
        if keys_df.count() <= _MOST_GATHERED_ROWS:
            return self._gathered(upsert(stored_df, updates_df, self.keys, latest_by))
        bloom = KeyBloomFilter.of_repeated(keys_df, self.keys)
        (target_df, unchanged_df), (source_df, inserts_df) = bloom.split(
            stored_df
        ), bloom.split(updates_df)
        merged_df = upsert(target_df, source_df, self.keys, latest_by)
        return self._dated(
            merged_df.union(unchanged_df).union(self._declared(inserts_df))
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PARTITION_COLUMN, self._month())

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        return self._dated(df).hint("rebalance", _PARTITION_COLUMN)

    def _month(self) -> Column:
        month = to_year_month(col(self._dated_by))
        return when(is_valid_month(month), month).otherwise(_DEFAULT_PARTITION)

    def _months(self, df: DataFrame) -> set[str]:
        """Return the distinct months in ``df``. Low cardinality makes them safe to collect."""
        return {month for (month,) in df.select(self._month()).distinct().collect()}

    def _save(self, df: DataFrame, location: str) -> None:
        df.write.partitionBy(_PARTITION_COLUMN).parquet(
            location, compression=PARQUET_CODEC
        )

    def _write(self, df: DataFrame) -> list[Part]:
        return self._write_months(self._gathered(self._declared(df)))

    def _write_months(self, df: DataFrame) -> list[Part]:
        folder = self._new_folder()
        self._save(df, f"{self.path}/{folder}")
        return [Part(partition_dir) for partition_dir in self._parts_in(folder)]

    def _parts_in(self, folder: str) -> list[str]:
        names = JsonRecordStore(self.spark, f"{self.path}/{folder}").listing()
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]


def _get_partition_month(part: Part) -> str:
    return part.folder.rpartition("=")[2]


def _filter_parts_by_month(
    parts: Sequence[Part], months: Collection[str]
) -> list[Part]:
    return [part for part in parts if _get_partition_month(part) in months]
