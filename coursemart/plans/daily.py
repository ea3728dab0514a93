"""Daily ETL job that loads raw deliveries into a cleaned, enriched, masked, audited fact table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coursemart.plans import stages
from coursemart.plans.feeds import Feeds
from coursemart.plans.runs import REPLAY_RETRY, REPLAY_RUN_ID, RetryPolicy, run_stages
from coursemart.plans.stages import RunTables
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, Warehouse
from coursemart.schemas import METRICS, REPORT, STUDENT_MONTH_KEY
from coursemart.session import run_in_parallel, new_work_folder
from coursemart.sources.services import RecordedService
from coursemart.sources.tables import read_files, read_table

log = logging.getLogger(__name__)

RUN_COUNTS = (
    "transacoes_extraidas",
    "engajamentos_extraidos",
    "registros_transformados",
    "ceps_em_cache",
    "anos_feriados_em_cache",
    "registros_carregados",
    "total_registros_destino",
    "ids_distintos",
)


@dataclass(frozen=True)
class Run:
    """A completed run, with its tables and the counts and locations reported by its stages."""

    warehouse: Warehouse
    tables: RunTables
    summary: dict

    @property
    def failed(self) -> bool:
        """Whether the target violated an audit rule. A violation does not roll back the load."""
        return self.summary["broken_rule"] is not None


def run_daily_job(
    feeds: Feeds,
    warehouse: Warehouse,
    run_id: str,
    run_instant: datetime | None = None,
    retry: RetryPolicy = RetryPolicy(),
    strict: bool = False,
    recover_dates: bool = False,
) -> Run:
    """Extract, transform, load and audit. Each delivery is loaded or rejected in full.

    A stage that exhausts its retries aborts the run. Rerunning with the same ``run_id`` resumes
    after the last completed stage. A new ID reruns every stage, which is idempotent for the same
    feeds except for the run timestamp (the current time by default).

    A ``strict`` run instead raises `FailedStageError` at the first stage that finds an error. With
    ``recover_dates``, dates that match no declared format fall back to free-form parsing.
    """
    tables = RunTables(warehouse.spark, warehouse.run_folder(run_id), feeds)
    run_timestamp = stages.resolve_run_timestamp(run_instant)
    steps = {
        "extract": lambda: stages.extract(feeds, tables, strict, recover_dates),
        "transform": lambda: stages.transform(tables, warehouse, run_timestamp, strict),
        "load": lambda: stages.load(tables, warehouse.target, strict),
        "audit": lambda: stages.audit_target(warehouse.target, tables.findings, strict),
    }
    return Run(warehouse, tables, run_stages(warehouse, run_id, steps, retry))


def _replay(feeds: Feeds, warehouse: Warehouse, run_id: str, **options: bool) -> Run:
    return run_daily_job(
        feeds, warehouse, run_id, REPLAY_TIMESTAMP, REPLAY_RETRY, **options
    )


def _replay_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    run_id: str,
    **options: bool
) -> Run:
    feeds, warehouse = _open_tables(
        spark, data_dir, work_dir or new_work_folder(spark, "daily")
    )
    return _replay(feeds, warehouse, run_id, **options)


def _open_tables(spark: SparkSession, data_dir: str, folder: str) -> list:
    return run_in_parallel(
        spark,
        lambda: Feeds.from_tables(spark, data_dir),
        lambda: Warehouse.from_tables(spark, data_dir, folder),
    )


def daily_sales_etl(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str = REPLAY_RUN_ID,
) -> DataFrame:
    """Run the daily job on the feed tables and a copy of the stored state; return the target."""
    return _replay_tables(spark, data_dir, work_dir, run_id).warehouse.target.read()


def etl_with_recovered_dates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str = REPLAY_RUN_ID,
) -> DataFrame:
    """Run like `daily_sales_etl`, also loading deliveries whose only errors are free-form dates."""
    run = _replay_tables(spark, data_dir, work_dir, run_id, recover_dates=True)
    return run.warehouse.target.read()


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str = REPLAY_RUN_ID,
) -> DataFrame:
    """Return the per-stage counts of a `daily_sales_etl` run, completing it first if needed."""
    summary = _replay_tables(spark, data_dir, work_dir, run_id).summary
    count_columns = (lit(summary[name]).cast("long").alias(name) for name in RUN_COUNTS)
    return spark.range(1, numPartitions=1).select(*count_columns)


def delivery_refusals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str = REPLAY_RUN_ID,
) -> DataFrame:
    """Return deliveries rejected by `daily_sales_etl`, with reason, bad row count and columns."""
    return _replay_tables(spark, data_dir, work_dir, run_id).tables.refusals()


def file_drop_etl(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str = REPLAY_RUN_ID,
) -> DataFrame:
    """Run the daily job as an initial load of delivered files into an empty warehouse."""
    warehouse = Warehouse.open(
        spark,
        work_dir or new_work_folder(spark, "file-drop"),
        RecordedService(read_table(spark, data_dir, "postal_responses")),
        RecordedService(read_table(spark, data_dir, "holiday_responses")),
    )
    feeds = Feeds.from_files(
        read_files(spark, data_dir, "transaction_files"),
        read_files(spark, data_dir, "engagement_files"),
    )
    return _replay(feeds, warehouse, run_id).warehouse.target.read()


def extract_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run only the extract stage; return the union of both staging tables, tagged by ``feed``."""
    feeds = Feeds.from_tables(spark, data_dir)
    tables = RunTables(spark, work_dir or new_work_folder(spark, "extract"), feeds)
    log.info("Extracted: %s", stages.extract(feeds, tables))
    sales_df = tables.sales.read().withColumn("feed", lit("transactions"))
    engagement_df = tables.engagement.read().withColumn("feed", lit("engagement"))
    sales_columns = ("id_transacao", "data_transacao", "valor", "curso", "cep_cobranca")
    return sales_df.unionByName(engagement_df, allowMissingColumns=True).select(
        "feed", "seq", *STUDENT_MONTH_KEY, *sales_columns, *METRICS
    )


def sales_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_instant: datetime = REPLAY_TIMESTAMP,
) -> DataFrame:
    """Extract and transform, without loading; return the report with each sale's ``seq``."""
    folder = work_dir or new_work_folder(spark, "report")
    feeds = Feeds.from_tables(spark, data_dir)
    tables = RunTables(spark, folder, feeds)
    _, warehouse = run_in_parallel(
        spark,
        lambda: stages.extract(feeds, tables),
        lambda: Warehouse.from_tables(spark, data_dir, folder),
    )
    log.info(
        "Report: %s",
        stages.transform(tables, warehouse, stages.resolve_run_timestamp(run_instant)),
    )
    return tables.report.read().select("seq", *REPORT.names)
