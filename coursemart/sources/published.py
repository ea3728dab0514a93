"""Stored tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table.
Here each write goes to a new data folder, and a small commit record then lists the folders that
make up the table. Readers use the latest commit. Nothing is ever deleted; see
`PublishedTable.superseded_locations`. If two writes run concurrently, the later commit fails.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64
from pyspark.sql.types import StructType

from coursemart.errors import ColumnError, CorruptTableError, DataError
from coursemart.session import PARQUET_CODEC, observe_aggregate
from coursemart.sources.records import JsonRecordStore

log = logging.getLogger(__name__)

_DATA_PREFIX = "data-"
# Spark, Parquet and Hadoop error messages for missing, truncated or overwritten files.
_CORRUPTION_PATTERN = re.compile(
    "PATH_NOT_FOUND|FILE_NOT_EXIST|PARQUET_COLUMN_DATA_TYPE_MISMATCH|ChecksumException"
    "|is not a Parquet file|corrupted file|ParquetDecodingException|TProtocolException"
    "|FAILED_TO_UNCOMPRESS"
)


class Part(NamedTuple):
    """One data folder of a table, with its row count if it was recorded at write time."""

    folder: str
    rows: int | None = None


@dataclass(frozen=True)
class Commit:
    """A table snapshot. If ``awaits`` is set, it is visible only once that commit marker exists."""

    schema: StructType
    parts: list[Part]
    batch_id: int | None
    awaits: str | None


def is_corruption_error(error: Exception) -> bool:
    """Return whether a read error indicates missing or corrupt files, not a transient failure."""
    return bool(_CORRUPTION_PATTERN.search(str(error)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


class PublishedTable:
    """A Parquet table at ``path``. Until its first write it reads as ``initial``, or as empty.

    Writes accept a streaming query's ``batch_id`` and skip batches that are already committed,
    making a ``foreachBatch`` sink exactly-once. The table is then tied to that query's checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._initial = initial
        self._commits = JsonRecordStore(spark, f"{path}/_commits")
        self._seen_commits = 0

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the result."""
        commit = self._last_commit()
        if commit:
            return self._load(commit.schema, commit.parts)
        if self._initial is None:
            return empty_table(self.spark, self.schema)
        return self._initial.select(*self.schema.names)

    def stored_rows(self) -> int:
        """Return the number of rows in the current data folders."""
        return self._size_of(self._current_parts())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        if self.has_batch(batch_id):
            return 0
        self._look_for_commits()
        parts = self._write(df)
        self._commit(parts, batch_id)
        return self._size_of(parts)

    def clear(self) -> None:
        """Truncate the table without starting a Spark job."""
        self._look_for_commits()
        self._commit([], None)

    @staticmethod
    def replace_together(
        dfs_by_table: Mapping["PublishedTable", DataFrame], folder: str
    ) -> None:
        """Overwrite several tables atomically, using a commit marker written last to ``folder``."""
        marker_name = uuid.uuid4().hex
        for table, df in dfs_by_table.items():
            table._look_for_commits()
            marker_path = posixpath.relpath(f"{folder}/{marker_name}", table.path)
            table._commit(table._write(df), None, marker_path)
        JsonRecordStore(next(iter(dfs_by_table)).spark, folder).write(marker_name, {})

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the streaming batch has already been committed."""
        commit = None if batch_id is None else self._last_commit()
        return (
            commit is not None
            and commit.batch_id is not None
            and commit.batch_id >= batch_id
        )

    def locations(self) -> list[str]:
        """Return the data folders of the current snapshot."""
        commit = self._last_commit()
        return self._locations(commit.parts) if commit else []

    def superseded_locations(self) -> list[str]:
        """Return the data folders left over from old snapshots and incomplete writes.

        They are safe to expire when no job is writing the table or reading an old snapshot.
        """
        current, superseded = set(self.locations()), []
        for folder in JsonRecordStore(self.spark, self.path).listing():
            if folder.startswith(_DATA_PREFIX):
                paths = {f"{self.path}/{part}" for part in self._parts_in(folder)}
                superseded += (
                    paths - current if paths & current else [f"{self.path}/{folder}"]
                )
        return sorted(superseded)

    def is_intact(self) -> bool:
        """Return whether every row of the latest commit is readable. Runs a full table scan.

        Transient errors, such as file system timeouts, are re-raised.
        """
        try:
            commit = self._last_commit()
            if not commit:
                return True
            stored_df = self._load(commit.schema, commit.parts)
            row_count, _ = stored_df.agg(
                count("*"), F.max(xxhash64(*stored_df.columns))
            ).first()
            return row_count == self._size_of(commit.parts)
        except CorruptTableError:
            return False
        except (Py4JJavaError, PySparkException) as error:
            if is_corruption_error(error):
                return False
            raise

    def _save(self, df: DataFrame, location: str) -> None:
        df.write.parquet(location, compression=PARQUET_CODEC)

    def _load(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self._locations(parts))

    def _locations(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self.path}/{part.folder}" for part in parts]

    def _parts_in(self, folder: str) -> list[str]:
        return [folder]

    def _size_of(self, parts: Sequence[Part]) -> int:
        counts = [part.rows for part in parts]
        return self._load(self.schema, parts).count() if None in counts else sum(counts)

    def _new_folder(self) -> str:
        return _DATA_PREFIX + uuid.uuid4().hex

    def _write(self, df: DataFrame) -> list[Part]:
        folder = self._new_folder()
        df, get_row_count = observe_aggregate(self._declared(df), count("*"))
        self._save(df, f"{self.path}/{folder}")
        return [Part(folder, get_row_count())]

    def _declared(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        self._require_declared(df.schema)
        return df

    def _require_declared(self, schema: StructType) -> None:
        actual = schema.simpleString()
        expected = self.schema.simpleString()
        if actual != expected:
            raise ColumnError(f"{self.path} is declared as {expected}, not {actual}")

    def _current_parts(self) -> list[Part]:
        """Return the current parts. A stored schema mismatch raises, leaving the table unchanged."""
        commit = self._last_commit()
        if not commit:
            return []
        self._require_declared(commit.schema)
        return commit.parts

    def _commit(
        self,
        parts: Sequence[Part],
        batch_id: int | None,
        marker_path: str | None = None,
    ) -> None:
        """Commit on top of the last seen version; fail if a concurrent writer already has."""
        record = {
            "schema": self.schema.jsonValue(),
            "parts": list(parts),
            "batch_id": batch_id,
        }
        self._commits.write(
            _commit_name(self._seen_commits + 1), record | {"awaits": marker_path}
        )

    def _look_for_commits(self) -> int:
        # A stream commits thousands of times, so the folder is listed only once.
        version = self._seen_commits or max(map(int, self._commits.names()), default=0)
        while self._commits.has(_commit_name(version + 1)):
            version += 1
        self._seen_commits = version
        return version

    def _last_commit(self) -> Commit | None:
        for version in range(self._look_for_commits(), 0, -1):
            commit = self._read_commit(version)
            if not commit.awaits or JsonRecordStore(self.spark, self.path).has(
                commit.awaits
            ):
                return commit
        return None

    def _read_commit(self, version: int) -> Commit:
        corruption_error = CorruptTableError(
            f"Commit {version} of {self.path} is damaged"
        )
        try:
            record = self._commits.read(_commit_name(version))
            parts = [Part(*part) for part in record["parts"]]
            schema = StructType.fromJson(record["schema"])
            return Commit(schema, parts, record["batch_id"], record["awaits"])
        except (ValueError, KeyError, TypeError) as error:
            raise corruption_error from error
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise corruption_error from error
            raise


def _commit_name(version: int) -> str:
    return f"{version:010d}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the published snapshot."""
    table = PublishedTable(df.sparkSession, path, df.schema)
    log.info("Published %d rows in %s", table.replace(df), path)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot published at ``path``, using its stored schema."""
    df = PublishedTable(spark, path, StructType()).read()
    if not df.columns:
        raise DataError(f"Nothing has been published at {path}")
    return df


class LogTable(PublishedTable):
    """An append-only table. Above ``MOST_PARTS`` data folders, the smaller half are compacted."""

    MOST_PARTS = 64

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        if self.has_batch(batch_id):
            return
        parts = sorted(
            [*self._current_parts(), *self._write(df)], key=lambda part: part.rows
        )
        if len(parts) > self.MOST_PARTS:
            half = len(parts) // 2
            parts = [*self._write(self._load(self.schema, parts[:half])), *parts[half:]]
        self._commit(parts, batch_id)
