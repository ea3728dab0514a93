"""Load finished reports into the fact table, and export the table."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from coursemart.operators import refusals
from coursemart.operators.conform import conform_text, conform_typed
from coursemart.operators.refusals import (
    find_rejected_deliveries,
    drop_rejected_deliveries,
)
from coursemart.operators.versions import changed_columns, keep_latest
from coursemart.plans import stages
from coursemart.plans.warehouse import FactTable, copy_fact_table
from coursemart.schemas import FACT, REJECTIONS, SALE_KEY
from coursemart.session import checkpoint, new_work_folder, is_local_mode
from coursemart.sources.database import DatabaseTable
from coursemart.sources.published import PublishedTable
from coursemart.sources.report_csv import CsvExport
from coursemart.sources.tables import read_feed, read_table

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.coursemart.database.url"


def rejected_reports_table(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the table of reports rejected by the last load in ``folder``.

    ``delivery_id`` holds the report id.
    """
    return PublishedTable(spark, f"{folder}/refused_reports", REJECTIONS)


def load_reports(reports: DataFrame, target: FactTable, folder: str) -> dict:
    """Upsert string-typed report rows, from a table or `read_report_files`, into ``target``.

    A report with any invalid value is rejected entirely and recorded in ``folder`` with its
    invalid columns.
    """
    rejections_table = rejected_reports_table(reports.sparkSession, folder)
    result = stages.load_conformed(
        _conform_reports(reports), target, rejections_table, refusals.BAD_VALUE
    )
    log.info("Loaded: %s", result)
    return result


def _conform_reports(reports: DataFrame) -> DataFrame:
    return checkpoint(
        conform_text(reports).withColumnRenamed("report_id", "delivery_id")
    )


def conform_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast pending report rows to the fact schema, listing invalid columns in ``bad_columns``."""
    conformed = conform_text(read_feed(spark, data_dir, "pending_report"))
    return conformed.select("seq", "report_id", *FACT.names, "bad_columns")


def load_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the pending reports into a copy of the fact table, and return that table."""
    folder = work_dir or new_work_folder(spark, "load")
    target = copy_fact_table(spark, data_dir, folder)
    load_reports(read_feed(spark, data_dir, "pending_report"), target, folder)
    return target.read()


def database_load_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load the pending reports into a database ``table``, then audit and return it.

    The default table name is derived from ``work_dir`` or ``data_dir``, so repeated calls reuse it.
    An empty table is first seeded from the fact table. The JDBC URL comes from
    ``spark.coursemart.database.url``; if unset, a local session uses an in-memory database.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if not url and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors reach"
        )
    folder = work_dir or new_work_folder(spark, "database-load")
    digest = hashlib.sha256((work_dir or data_dir).encode()).hexdigest()
    table = table or f"fato_vendas_{digest[:16]}"
    target = DatabaseTable(
        spark, url or "jdbc:derby:memory:coursemart;create=true", table
    )
    if target.read().isEmpty():
        history = conform_typed(read_table(spark, data_dir, "fato_vendas"))
        target.upsert(history.where(col("bad_columns") == ""))
    load_reports(read_feed(spark, data_dir, "pending_report"), target, folder)
    log.info(
        "Audited: %s", stages.audit_target(target, stages.findings_table(spark, folder))
    )
    return target.read().select(*FACT.names)


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview `load_job` by classifying each accepted sale as insert, update or unchanged.

    Unchanged sales would only have their processing timestamp rewritten.
    """
    conformed = _conform_reports(read_feed(spark, data_dir, "pending_report"))
    rejected = checkpoint(
        find_rejected_deliveries(conformed, "bad_columns", refusals.BAD_VALUE)
    )
    incoming = keep_latest(
        drop_rejected_deliveries(conformed, rejected, rejected.count()), SALE_KEY
    )
    compared_columns = [
        name for name in FACT.names if name not in (*SALE_KEY, "data_processamento_utc")
    ]
    stored = read_table(spark, data_dir, "fato_vendas").select(
        *SALE_KEY, struct(*compared_columns).alias("old")
    )
    old_row = col("old")
    changed_names = when(old_row.isNull(), "").otherwise(
        changed_columns(old_row, compared_columns)
    )
    change_type = (
        when(old_row.isNull(), "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return (
        incoming.join(stored, "id_transacao", "left")
        .withColumn("changed_columns", changed_names)
        .select(
            "id_transacao",
            change_type.alias("change_type"),
            "changed_columns",
            old_row["valor"].alias("old_valor"),
            col("valor").alias("new_valor"),
        )
    )


def export_fact_sorted(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the fact table as CSV sorted by sale id, and read it back with row numbers."""
    export = CsvExport(
        spark, f"{work_dir or new_work_folder(spark, 'export')}/fact_csv", FACT
    )
    export.replace(read_table(spark, data_dir, "fato_vendas").orderBy("id_transacao"))
    return export.read_numbered()
