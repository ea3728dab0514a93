"""State persisted between runs: the fact table, both lookups and the latest report."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from coursemart.schemas import FACT, HOLIDAY_CACHE, POSTAL_LOOKUP, REPORT, SALE_KEY
from coursemart.session import run_in_parallel
from coursemart.sources.keyed import KeyedTable
from coursemart.sources.lookups import HOLIDAY_YEARS, POSTAL_CODES, Lookup
from coursemart.sources.report_csv import CsvExport
from coursemart.sources.services import (
    LIVE_HOLIDAY_SERVICE,
    LIVE_POSTAL_SERVICE,
    RecordedService,
    Service,
)
from coursemart.sources.tables import read_cache, read_table

# Processing timestamp for jobs that replay a folder of tables, fixed for reproducible results.
REPLAY_TIMESTAMP = datetime(2025, 1, 2, tzinfo=UTC)
TARGET_NAME = "fato_vendas"


class FactTable(Protocol):
    """The target table for sales: a `KeyedTable` or a `DatabaseTable`."""

    name: str

    def read(self) -> DataFrame:
        """Return the stored rows."""

    def upsert(self, df: DataFrame, *, latest_by: str | None = None) -> None:
        """Atomically insert or replace the rows in ``df``.

        Rows must be unique on the sale id, unless they are read from stored tables and
        ``latest_by`` is set. In that case, each sale keeps the row with the highest value there.
        """


def fact_table(
    spark: SparkSession,
    folder: str,
    initial_df: DataFrame | None = None,
    name: str = TARGET_NAME,
) -> KeyedTable:
    """Return the Parquet fact table of the warehouse in ``folder``."""
    return KeyedTable(spark, f"{folder}/{name}", FACT, SALE_KEY, initial_df)


def copy_fact_table(
    spark: SparkSession, data_dir: str, folder: str, name: str = TARGET_NAME
) -> KeyedTable:
    """Return a fact table in ``folder``, seeded from the one in ``data_dir``."""
    return fact_table(spark, folder, read_table(spark, data_dir, "fato_vendas"), name)


def postal_lookup(
    spark: SparkSession,
    folder: str,
    service: Service,
    initial_df: DataFrame | None = None,
) -> Lookup:
    """Return the postal lookup of the warehouse in ``folder``."""
    return Lookup(spark, f"{folder}/postal_lookup", POSTAL_CODES, service, initial_df)


def holiday_lookup(
    spark: SparkSession,
    folder: str,
    service: Service,
    initial_df: DataFrame | None = None,
) -> Lookup:
    """Return the holiday lookup of the warehouse in ``folder``."""
    return Lookup(spark, f"{folder}/holiday_lookup", HOLIDAY_YEARS, service, initial_df)


def cached_postal_lookup(
    spark: SparkSession, data_dir: str, folder: str, service: Service | None = None
) -> Lookup:
    """Seed a postal lookup from the cache in ``data_dir``, using recorded responses by default."""
    service = service or RecordedService(
        read_table(spark, data_dir, "postal_responses")
    )
    cache_df = read_cache(spark, data_dir, "postal_cache", POSTAL_LOOKUP)
    return postal_lookup(spark, folder, service, cache_df)


def cached_holiday_lookup(
    spark: SparkSession, data_dir: str, folder: str, service: Service | None = None
) -> Lookup:
    """Seed a holiday lookup from the cache in ``data_dir``, using recorded responses by default."""
    service = service or RecordedService(
        read_table(spark, data_dir, "holiday_responses")
    )
    cache_df = read_cache(spark, data_dir, "holiday_cache", HOLIDAY_CACHE)
    return holiday_lookup(spark, folder, service, cache_df)


@dataclass(frozen=True)
class Warehouse:
    """The state persisted under ``folder``. Tables that do not exist yet read as empty."""

    spark: SparkSession
    folder: str
    postal: Lookup
    holidays: Lookup
    target: FactTable

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        postal_service: Service = LIVE_POSTAL_SERVICE,
        holiday_service: Service = LIVE_HOLIDAY_SERVICE,
        target: FactTable | None = None,
    ) -> Self:
        """Open the warehouse in ``folder``, using its own fact table unless ``target`` is given."""
        return cls(
            spark,
            folder,
            postal_lookup(spark, folder, postal_service),
            holiday_lookup(spark, folder, holiday_service),
            target or fact_table(spark, folder),
        )

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        target_name: str = TARGET_NAME,
    ) -> Self:
        """Create a warehouse in ``folder``, seeded from the state stored in ``data_dir``."""
        postal, holidays, target = run_in_parallel(
            spark,
            lambda: cached_postal_lookup(spark, data_dir, folder),
            lambda: cached_holiday_lookup(spark, data_dir, folder),
            lambda: copy_fact_table(spark, data_dir, folder, target_name),
        )
        return cls(spark, folder, postal, holidays, target)

    def run_folder(self, run_id: str) -> str:
        """Return the folder that holds the given run's tables."""
        return f"{self.folder}/runs/{run_id}"

    @property
    def report_export(self) -> CsvExport:
        """The CSV export of the latest run's report."""
        return CsvExport(self.spark, f"{self.folder}/report_csv", REPORT)
