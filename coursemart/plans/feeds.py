"""Input feeds for the daily job, read from tables, delivered files or bulk exports."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coursemart.operators.refusals import drop_rejected_deliveries
from coursemart.session import checkpoint, run_in_parallel
from coursemart.sources import delivered, exports
from coursemart.sources.tables import read_feed, repartition_if_needed


@dataclass(frozen=True)
class Feeds:
    """Raw sales and engagement feeds, with values as unparsed strings.

    Both have a ``seq`` of any orderable type, greater for later records; sales also have a
    ``delivery_id``. ``files`` holds the name and validation status of each delivered file.
    """

    sales: DataFrame
    engagement: DataFrame
    files: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the feed tables from ``data_dir``."""
        return cls(
            read_feed(spark, data_dir, "transaction_feed"),
            read_feed(spark, data_dir, "engagement_feed"),
        )

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        sales_path: str,
        engagement_path: str,
        line_delimited: bool = False,
        json_lines: bool = False,
    ) -> Self:
        """Read Latin-1 CSV and JSON exports of any size. A missing column fails the whole run.

        Set ``line_delimited`` if both have one record per line, so Spark can split large files;
        ``json_lines`` does so for engagement only. A malformed sales file is skipped entirely.
        """
        sales_df = exports.read_sales_export(spark, sales_path, not line_delimited)
        statuses_df = checkpoint(
            exports.validate_sales_export(spark, sales_path, not line_delimited)
        )
        invalid_files_df = statuses_df.where(col("verdict") != exports.OK)
        rejections_df = invalid_files_df.withColumnRenamed("file_id", "delivery_id")
        json_lines = json_lines or line_delimited
        return cls(
            drop_rejected_deliveries(
                repartition_if_needed(sales_df), rejections_df, rejections_df.count()
            ),
            repartition_if_needed(
                exports.read_engagement_export(spark, engagement_path, json_lines)
            ),
            statuses_df,
        )

    @classmethod
    def from_folders(
        cls, spark: SparkSession, sales_path: str, engagement_path: str
    ) -> Self:
        """Read the feeds from two landing directories, ordering files by arrival."""
        return cls.from_files(
            delivered.list_delivered_files(spark, sales_path),
            delivered.list_delivered_files(spark, engagement_path),
            file_order=delivered.ARRIVAL_ORDER,
        )

    @classmethod
    def from_files(
        cls,
        sales_files_df: DataFrame,
        engagement_files_df: DataFrame,
        file_order: Sequence[str] = ("file_id",),
    ) -> Self:
        """Parse tables of delivered files, skipping invalid ones. Each sales file is a delivery."""
        sales_df, engagement_df = run_in_parallel(
            sales_files_df.sparkSession,
            lambda: checkpoint(delivered.parse_sales_files(sales_files_df)),
            lambda: checkpoint(delivered.parse_engagement_files(engagement_files_df)),
        )
        statuses_df = delivered.get_file_statuses(sales_df, "transactions")
        return cls(
            delivered.as_sales_feed(sales_df, file_order),
            delivered.as_engagement_feed(engagement_df, file_order),
            statuses_df.union(delivered.get_file_statuses(engagement_df, "engagement")),
        )
