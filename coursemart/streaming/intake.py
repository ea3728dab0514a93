"""Streaming ingestion of sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when, zeroifnull

from coursemart.operators.joins import SaltedJoin
from coursemart.operators.sales import validate_sales
from coursemart.schemas import DELIVERED_FILES, LONG, STAGED_SALES, STRING, build_schema
from coursemart.session import checkpoint, new_work_folder
from coursemart.sources.delivered import OK, parse_sales_files, extract_sales_records
from coursemart.sources.published import LogTable
from coursemart.sources.tables import repartition_files_if_needed, stream_table
from coursemart.streaming.job import StreamJob

LEDGER_SCHEMA = build_schema(
    file_id=LONG,
    verdict=STRING,
    record_count=LONG,
    invalid_count=LONG,
    staged_count=LONG,
)
STAGING_SCHEMA = build_schema(
    file_id=LONG,
    record_no=LONG,
    **{
        f.name: f.dataType for f in STAGED_SALES if f.name not in ("seq", "delivery_id")
    },
)


class FileIntake(StreamJob):
    """Appends cleaned records from valid files to ``stage`` and logs every file in ``ledger``.

    Ingestion is idempotent: files already in the ledger are skipped if they are redelivered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stage = LogTable(spark, f"{folder}/stage_sales", STAGING_SCHEMA)
        self.ledger = LogTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_files = repartition_files_if_needed(batch).join(
            self.ledger.read(), "file_id", "left_anti"
        )
        parsed = checkpoint(
            parse_sales_files(new_files.select("file_id", "file_bytes"))
        )
        records = checkpoint(validate_sales(extract_sales_records(parsed)).drop("raw"))
        ledger_entries = checkpoint(_build_ledger_entries(parsed, records))
        valid_file_ids = ledger_entries.where(col("verdict") == OK).select("file_id")
        salted_join = SaltedJoin.fitted_to(records, ["file_id"])
        staged = salted_join.join(
            records, valid_file_ids, "left_semi", row_id="record_no"
        )
        # Write the ledger last, so a batch retried before then still treats the same files as new.
        self.stage.append(staged, batch_id)
        self.ledger.append(ledger_entries, batch_id)


def _build_ledger_entries(parsed: DataFrame, records: DataFrame) -> DataFrame:
    invalid_counts = records.where(col("bad_fields") != "").groupBy("file_id").count()
    is_parsed = col("verdict") == OK
    has_invalid_rows = col("count").isNotNull()
    files = parsed.select(
        "file_id", "verdict", size("records").cast("long").alias("size")
    )
    record_count = col("size")
    return files.join(invalid_counts, "file_id", "left").select(
        "file_id",
        when(has_invalid_rows, "invalid_rows")
        .otherwise(col("verdict"))
        .alias("verdict"),
        when(is_parsed, record_count).alias("record_count"),
        when(is_parsed, zeroifnull("count")).alias("invalid_count"),
        when(is_parsed & ~has_invalid_rows, record_count)
        .otherwise(0)
        .alias("staged_count"),
    )


def stream_file_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the delivered sales files through `FileIntake` and return its ledger."""
    job = FileIntake(spark, work_dir or new_work_folder(spark, "intake"))
    job.catch_up(stream_table(spark, data_dir, "transaction_files", DELIVERED_FILES))
    return job.ledger.read()
