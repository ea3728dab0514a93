"""Populate the postal and holiday lookups.

Jobs that take a ``service`` default to replaying the responses recorded in ``data_dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from coursemart.functions.text import anchor_pattern
from coursemart.operators.answers import FAILED
from coursemart.operators.enrichment import select_lookup_keys
from coursemart.plans import warehouse
from coursemart.plans.cleaning import sale_records
from coursemart.schemas import LOCATION, LONG, STRING, build_schema
from coursemart.session import checkpoint, run_in_parallel, new_work_folder
from coursemart.sources import cache_files
from coursemart.sources.lookups import Lookup, RefreshResult
from coursemart.sources.published import PublishedTable, publish
from coursemart.sources.services import (
    LIVE_HOLIDAY_SERVICE,
    LIVE_POSTAL_SERVICE,
    Service,
)
from coursemart.sources.tables import read_files, read_table

log = logging.getLogger(__name__)

_YEAR_PATTERN = anchor_pattern("[1-9][0-9]{0,3}")


def _read_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_lookup_keys(sale_records(spark, data_dir))


def _open_postal_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None, service: Service | None
) -> Lookup:
    folder = work_dir or new_work_folder(spark, "lookups")
    return warehouse.cached_postal_lookup(spark, data_dir, folder, service)


def _open_holiday_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None, service: Service | None
) -> Lookup:
    folder = work_dir or new_work_folder(spark, "lookups")
    return warehouse.cached_holiday_lookup(spark, data_dir, folder, service)


def _flag_new_entries(refresh: RefreshResult) -> DataFrame:
    added = refresh.added.withColumn("is_new", lit(True))
    return refresh.entries.join(added, refresh.added.columns, "left").fillna(
        {"is_new": False}
    )


def _dates_as_text(df: DataFrame) -> DataFrame:
    return df.withColumn("datas", array_join(sort_array(array_distinct("datas")), ","))


def _as_lookup_keys(
    df: DataFrame, lookup_name: str, key: str, *extra_columns: str
) -> DataFrame:
    return df.select(
        lit(lookup_name).alias("lookup_name"),
        col(key).cast("string").alias("lookup_key"),
        *extra_columns,
    )


def find_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postal code and year in the sales, with its row count and cache status."""
    join_keys = ["lookup_name", "lookup_key"]
    required_keys = (
        _read_required_keys(spark, data_dir)
        .select(col("cep").alias("postal"), col("ano").cast("string").alias("holiday"))
        .unpivot([], ["postal", "holiday"], *join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("sale_rows"))
    )
    cached_codes = _as_lookup_keys(
        read_table(spark, data_dir, "postal_cache"), "postal", "cep"
    )
    cached_years = _as_lookup_keys(
        read_table(spark, data_dir, "holiday_cache"), "holiday", "ano"
    )
    cached_keys = cached_codes.union(cached_years).withColumn("is_cached", lit(True))
    return required_keys.join(cached_keys, join_keys, "left").fillna(
        {"is_cached": False}
    )


def resolve_postal_codes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Query the postal service for uncached codes in the sales; return the stored responses."""
    return (
        _open_postal_lookup(spark, data_dir, work_dir, service)
        .resolve(_read_required_keys(spark, data_dir))
        .answers
    )


def resolve_holiday_years(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Query the holiday service for uncached years in the sales; return the stored responses."""
    lookup = _open_holiday_lookup(spark, data_dir, work_dir, service)
    return _dates_as_text(lookup.resolve(_read_required_keys(spark, data_dir)).answers)


def refresh_postal_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Save new postal codes from the sales to the cache, and return the cache with ``is_new``."""
    lookup = _open_postal_lookup(spark, data_dir, work_dir, service)
    return _flag_new_entries(lookup.refresh(_read_required_keys(spark, data_dir)))


def refresh_holiday_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Save new years from the sales to the holiday cache, and return the cache with ``is_new``."""
    lookup = _open_holiday_lookup(spark, data_dir, work_dir, service)
    return _dates_as_text(
        _flag_new_entries(lookup.refresh(_read_required_keys(spark, data_dir)))
    )


def enrich_from_live_services(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    postal_service: Service = LIVE_POSTAL_SERVICE,
    holiday_service: Service = LIVE_HOLIDAY_SERVICE,
) -> DataFrame:
    """Refresh both caches from live services; return the outcome per requested code and year."""
    folder = work_dir or new_work_folder(spark, "live-lookups")
    postal = _open_postal_lookup(spark, data_dir, folder, postal_service)
    holidays = _open_holiday_lookup(spark, data_dir, folder, holiday_service)
    required_keys = checkpoint(_read_required_keys(spark, data_dir).distinct())
    postal_responses, holiday_responses = run_in_parallel(
        spark,
        lambda: postal.refresh(required_keys).answers,
        lambda: holidays.refresh(required_keys).answers,
    )
    return _as_lookup_keys(
        postal_responses, "postal", *postal_responses.columns
    ).unionByName(
        _as_lookup_keys(
            _dates_as_text(holiday_responses), "holiday", *holiday_responses.columns
        ),
        allowMissingColumns=True,
    )


def corrupt_cache_files_table(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the table of corrupt files from the last import into the warehouse in ``folder``."""
    schema = build_schema(file_id=LONG, cache_kind=STRING)
    return PublishedTable(spark, f"{folder}/corrupt_cache_files", schema)


def import_lookup_caches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge legacy JSON caches into a warehouse's lookups; return each entry and its source file.

    Missing entries are added to both lookups atomically. Corrupt files are recorded in
    ``corrupt_cache_files``, and holiday entries with an invalid year key in ``unusable_entries``.
    """
    folder = work_dir or new_work_folder(spark, "import")
    parsed = checkpoint(
        cache_files.parse_cache_files(read_files(spark, data_dir, "cache_files"))
    )
    entries = publish(
        cache_files.get_earliest_entries(parsed), f"{folder}/imported_entries"
    )
    kind = col("cache_kind")
    key = col("lookup_key")
    holidays = entries.where(kind == cache_files.HOLIDAY)
    is_year = key.rlike(_YEAR_PATTERN)
    target_warehouse = warehouse.Warehouse.open(spark, folder)
    entries_by_lookup = {
        target_warehouse.postal: entries.where(kind == cache_files.POSTAL).withColumn(
            "cep", key
        ),
        target_warehouse.holidays: holidays.where(is_year).withColumn(
            "ano", key.try_cast("long")
        ),
    }
    corrupt_table = corrupt_cache_files_table(spark, folder)
    *skipped_counts, _ = run_in_parallel(
        spark,
        lambda: corrupt_table.replace(parsed.where(col("entries").isNull())),
        lambda: publish(holidays.where(~is_year), f"{folder}/unusable_entries").count(),
        lambda: Lookup.add_together(entries_by_lookup, f"{folder}/lookup_imports"),
    )
    if any(skipped_counts):
        log.warning(
            "%d cache files were corrupt, and %d holiday keys were no years",
            *skipped_counts,
        )
    return _dates_as_text(entries)


def stale_postal_entries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Return cached codes whose location differs from the service's, with ``stored_sales`` counts."""
    cache = read_table(spark, data_dir, "postal_cache")
    responses = _open_postal_lookup(spark, data_dir, work_dir, service).ask(cache)
    old_locations, new_locations = (
        df.select("cep", struct(*LOCATION).alias(version))
        for version, df in (
            ("old", cache),
            ("new", responses.where(col("outcome") != FAILED)),
        )
    )
    location_columns = (
        col(version)[name].alias(f"{version}_{name}")
        for version in ("old", "new")
        for name in LOCATION
    )
    sale_counts = (
        read_table(spark, data_dir, "fato_vendas")
        .groupBy(col("cep_cobranca").alias("cep"))
        .agg(count("*").alias("stored_sales"))
    )
    return (
        old_locations.join(new_locations, "cep")
        .where(col("old") != col("new"))
        .join(sale_counts, "cep", "left")
        .select(
            "cep", *location_columns, zeroifnull("stored_sales").alias("stored_sales")
        )
    )
