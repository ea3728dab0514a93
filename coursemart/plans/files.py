"""Validate and read the files delivered by branches."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coursemart.schemas import FILE_STATUSES
from coursemart.session import checkpoint, new_work_folder
from coursemart.sources import delivered
from coursemart.sources.published import PublishedTable
from coursemart.sources.tables import read_files

log = logging.getLogger(__name__)


def _read_parsed_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.parse_sales_files(read_files(spark, data_dir, "transaction_files"))


def _read_parsed_engagement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.parse_engagement_files(
        read_files(spark, data_dir, "engagement_files")
    )


def _record_skipped(parsed: DataFrame, feed: str, work_dir: str | None) -> None:
    spark = parsed.sparkSession
    folder = work_dir or new_work_folder(spark, "files")
    skipped_table = PublishedTable(
        spark, f"{folder}/skipped_{feed}_files", FILE_STATUSES
    )
    skipped_count = skipped_table.replace(delivered.skipped_files(parsed, feed))
    log.info("Skipped %d files; see %s", skipped_count, skipped_table.path)


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status for both feeds: ok, unreadable, alias_clash or missing_columns."""
    sales = delivered.get_file_statuses(
        _read_parsed_sales_files(spark, data_dir), "transactions"
    )
    engagement = delivered.get_file_statuses(
        _read_parsed_engagement_files(spark, data_dir), "engagement"
    )
    return sales.union(engagement).drop("file_name")


def read_transaction_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read all valid sales files with fields as strings, and record the skipped files."""
    parsed = checkpoint(_read_parsed_sales_files(spark, data_dir))
    _record_skipped(parsed, "transactions", work_dir)
    return delivered.extract_sales_records(parsed).select(
        "file_id", "record_no", *delivered.SALES_FIELDS
    )


def read_engagement_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read all valid engagement files with fields as strings, and record the skipped files."""
    parsed = checkpoint(_read_parsed_engagement_files(spark, data_dir))
    _record_skipped(parsed, "engagement", work_dir)
    records = delivered.extract_engagement_records(parsed)
    return records.select("file_id", "record_no", *delivered.ENGAGEMENT_FIELDS)
