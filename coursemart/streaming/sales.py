"""Streaming jobs for the sales feed: daily totals, change events and data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from coursemart.functions.dates import to_utc_date
from coursemart.functions.numbers import safe_divide, total
from coursemart.operators.history import detect_version_changes
from coursemart.operators.sales import validate_sales, clean_sales
from coursemart.operators.versions import (
    changed_columns,
    keep_latest,
    newer_than_stored,
)
from coursemart.schemas import (
    AMOUNT,
    DATE,
    DOUBLE,
    LONG,
    SALE_KEY,
    SALE_VALUES,
    SALES_FEED,
    STAGED_SALES,
    STRING,
    TOTAL,
    build_schema,
)
from coursemart.session import checkpoint, materialize_as_parquet, new_work_folder
from coursemart.sources.keyed import KeyedTable
from coursemart.sources.published import LogTable, PublishedTable
from coursemart.sources.tables import repartition_if_needed, stream_table
from coursemart.streaming.job import StreamJob

DAILY_TOTALS_SCHEMA = build_schema(
    data_transacao=DATE, sale_count=LONG, unpriced_count=LONG, revenue=TOTAL
)
CHANGES_SCHEMA = build_schema(
    seq=LONG,
    id_transacao=STRING,
    change_type=STRING,
    changed_columns=STRING,
    old_valor=AMOUNT,
    new_valor=AMOUNT,
)
FEED_QUALITY_SCHEMA = build_schema(
    arrival_day=DATE,
    total_rows=LONG,
    invalid_rows=LONG,
    unpriced_rows=LONG,
    late_rows=LONG,
    future_rows=LONG,
    invalid_share=DOUBLE,
)


def _latest_versions_table(
    spark: SparkSession, folder: str, *values: str
) -> KeyedTable:
    columns = {
        name: STAGED_SALES[name].dataType for name in (*SALE_KEY, "seq", *values)
    }
    path = f"{folder}/last_versions"
    return KeyedTable(
        spark, path, build_schema(**columns), SALE_KEY, dated_by="data_transacao"
    )


class DailyRevenue(StreamJob):
    """Maintains ``totals`` by sale date, adding new sale versions and retracting the old ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = PublishedTable(spark, f"{folder}/totals", DAILY_TOTALS_SCHEMA)
        self._sales = _latest_versions_table(spark, folder, "data_transacao", "valor")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = clean_sales(repartition_if_needed(batch)).select(
            *self._sales.schema.names
        )
        latest = checkpoint(keep_latest(records, SALE_KEY))
        stored = checkpoint(self._sales.find(latest))
        new_versions = newer_than_stored(latest, stored, SALE_KEY)
        superseded = stored.join(new_versions, list(SALE_KEY), "left_semi")
        totals = (
            self.totals.read()
            .unionByName(_signed_deltas(new_versions, 1))
            .unionByName(_signed_deltas(superseded, -1))
            .groupBy("data_transacao")
            .agg(
                F.sum("sale_count").alias("sale_count"),
                F.sum("unpriced_count").alias("unpriced_count"),
                total("revenue").alias("revenue"),
            )
        )
        # Write the totals first: a retry needs the old versions to recompute them.
        self.totals.replace(totals.where(col("sale_count") > 0), batch_id)
        self._sales.upsert(new_versions, batch_id)


def _signed_deltas(sales: DataFrame, sign: int) -> DataFrame:
    amount = col("valor")
    return sales.select(
        "data_transacao",
        lit(sign).alias("sale_count"),
        when(amount.isNull(), sign).otherwise(0).alias("unpriced_count"),
        (amount * sign).alias("revenue"),
    )


class SaleChanges(StreamJob):
    """Appends an event to ``changes`` for each insert or update. Expects input in ``seq`` order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.changes = LogTable(spark, f"{folder}/changes", CHANGES_SCHEMA)
        self._sales = _latest_versions_table(spark, folder, *SALE_VALUES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = checkpoint(
            clean_sales(repartition_if_needed(batch)).select(*self._sales.schema.names)
        )
        stored = materialize_as_parquet(self._sales.find(records))
        new_versions = newer_than_stored(records, stored, SALE_KEY, keys_repeat=True)
        history = stored.withColumn("is_new", lit(False)).unionByName(
            new_versions.withColumn("is_new", lit(True))
        )
        old = col("old")
        changed_cols = when(old.isNull(), "").otherwise(
            changed_columns(old, SALE_VALUES)
        )
        events = (
            detect_version_changes(history)
            .rows()
            .where("is_new")
            .select(
                "seq",
                *SALE_KEY,
                when(old.isNull(), "insert").otherwise("update").alias("change_type"),
                changed_cols.alias("changed_columns"),
                old["valor"].alias("old_valor"),
                col("valor").alias("new_valor"),
            )
        )
        # Write the events first: a retry needs the old versions to recompute them.
        self.changes.append(events, batch_id)
        self._sales.upsert(keep_latest(new_versions, SALE_KEY), batch_id)


class FeedQuality(StreamJob):
    """Maintains counts of invalid and late sales per UTC arrival date in ``table``.

    There is one row per day, so the state is small enough for a streaming aggregation.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 7):
        super().__init__(spark, folder)
        self.table = PublishedTable(
            spark, f"{folder}/feed_quality", FEED_QUALITY_SCHEMA
        )
        self._late_after_days = late_after_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = col("bad_fields") == ""
        delay_days = datediff("arrival_day", "data_transacao")
        return (
            validate_sales(stream)
            .withColumn("arrival_day", to_utc_date(col("received_at")))
            .groupBy("arrival_day")
            .agg(
                count("*").alias("total_rows"),
                count_if(~is_valid).alias("invalid_rows"),
                count_if(is_valid & col("valor").isNull()).alias("unpriced_rows"),
                count_if(is_valid & (delay_days > self._late_after_days)).alias(
                    "late_rows"
                ),
                count_if(is_valid & (delay_days < 0)).alias("future_rows"),
            )
            .withColumn(
                "invalid_share", safe_divide(col("invalid_rows"), col("total_rows"))
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Write replayed batches too: Spark only commits state for a batch that is consumed.
        self.table.replace(batch)


def _read_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "transaction_feed", SALES_FEED)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the sales feed through `DailyRevenue` and return the daily totals."""
    job = DailyRevenue(spark, work_dir or new_work_folder(spark, "daily-revenue"))
    job.catch_up(_read_sales_stream(spark, data_dir))
    return job.totals.read()


def stream_sale_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the sales feed through `SaleChanges` and return all change events."""
    job = SaleChanges(spark, work_dir or new_work_folder(spark, "sale-changes"))
    job.catch_up(_read_sales_stream(spark, data_dir))
    return job.changes.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    late_after_days: int = 7,
) -> DataFrame:
    """Stream the sales feed through `FeedQuality` and return the data quality metrics."""
    job = FeedQuality(
        spark, work_dir or new_work_folder(spark, "feed-quality"), late_after_days
    )
    job.catch_up(_read_sales_stream(spark, data_dir))
    return job.table.read()
