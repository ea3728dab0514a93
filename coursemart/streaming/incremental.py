"""Incremental load that runs the daily job's stages on each micro-batch of deliveries."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coursemart.operators.engagement import get_latest_engagement
from coursemart.operators.sales import validate_sales
from coursemart.operators.versions import keep_latest, newer_than_stored, anti_join_keys
from coursemart.plans import stages
from coursemart.plans.feeds import Feeds
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, FactTable, Warehouse
from coursemart.schemas import (
    FILE_STATUSES,
    REJECTIONS,
    SALE_KEY,
    SALES_FEED,
    STRING,
    build_schema,
)
from coursemart.session import checkpoint, materialize_as_parquet, new_work_folder
from coursemart.sources import delivered
from coursemart.sources.keyed import KeyedTable
from coursemart.sources.published import LogTable, PublishedTable
from coursemart.sources.tables import read_feed, repartition_if_needed, stream_table
from coursemart.streaming.job import StreamJob

log = logging.getLogger(__name__)


class _SequencedFactTable:
    """Fact table wrapper that tracks each sale's ``seq`` so replays cannot undo corrections."""

    def __init__(self, target: FactTable, positions: KeyedTable):
        self.name = target.name
        self._target = target
        self._positions = positions

    def read(self) -> DataFrame:
        return self._target.read()

    def upsert(self, df: DataFrame, *, latest_by: str | None = None) -> None:
        if self._positions.locations() or not latest_by:
            latest = keep_latest(df, SALE_KEY, latest_by) if latest_by else df
            df = materialize_as_parquet(
                newer_than_stored(latest, self._positions.find(df), SALE_KEY)
            )
            latest_by = None
        # Write the target first, so a failure between the two writes only repeats that upsert.
        self._target.upsert(df, latest_by=latest_by)
        self._positions.upsert(df, latest_by=latest_by)


class IncrementalLoad(StreamJob):
    """Loads a stream of complete deliveries into ``warehouse``, regardless of batching or order.

    The raw ``engagement`` is cleaned once, when the job is created. Each batch is timestamped with
    ``run_instant``, which defaults to the processing time. ``refusals`` lists the deliveries whose
    latest attempt was rejected. The audit scans the whole target, so it runs once per `catch_up`.
    When running the stream with `start`, call `audit` separately as needed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        engagement: DataFrame,
        run_instant: datetime | None = None,
    ):
        super().__init__(warehouse.spark, f"{warehouse.folder}/incremental")
        spark, folder = self.spark, self.folder
        self.refusals = PublishedTable(spark, f"{folder}/refusals", REJECTIONS)
        self.findings = stages.findings_table(spark, folder)
        self.last_summary: dict = {}
        self._warehouse = warehouse
        self._engagement = materialize_as_parquet(get_latest_engagement(engagement))
        self._run_instant = run_instant

    def raw_sales(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the raw sales in a micro-batch, including ``seq`` and ``delivery_id``."""
        return repartition_if_needed(batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sales = self.raw_sales(batch, batch_id)
        folder = f"{self.folder}/batches/{batch_id}"
        run = stages.RunTables(self.spark, folder, Feeds(sales, self._engagement))
        target = _SequencedFactTable(self._warehouse.target, self._positions(sales))
        run_timestamp = stages.resolve_run_timestamp(self._run_instant)

        summary = stages.stage_sales(validate_sales(sales), run)
        summary |= stages.build_report(
            run, self._engagement, self._warehouse, run_timestamp
        )
        self.last_summary = summary | stages.load(run, target)
        delivery_ids = run.checked.read().select("delivery_id").distinct()
        still_rejected = anti_join_keys(
            self.refusals.read(), delivery_ids, ["delivery_id"]
        )
        self.refusals.replace(still_rejected.union(run.refusals()))
        log.info("Batch %d: %s", batch_id, self.last_summary)

    def audit(self) -> dict:
        """Audit the target table, record the findings and return the audit result."""
        return stages.audit_target(self._warehouse.target, self.findings)

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self.last_summary |= self.audit()

    def _positions(self, sales: DataFrame) -> KeyedTable:
        seq_type = sales.schema["seq"].dataType
        schema = build_schema(id_transacao=STRING, mes_referencia=STRING, seq=seq_type)
        return KeyedTable(self.spark, f"{self.folder}/positions", schema, SALE_KEY)


class FileDropLoad(IncrementalLoad):
    """`IncrementalLoad` for `stream_delivered_files`: each sales CSV is one delivery.

    Each file's name and validation status are appended to ``files``.
    """

    @property
    def files(self) -> LogTable:
        return LogTable(self.spark, f"{self.folder}/files", FILE_STATUSES)

    def raw_sales(self, batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = checkpoint(delivered.parse_sales_files(batch))
        self.files.append(delivered.get_file_statuses(parsed, "transactions"), batch_id)
        return delivered.as_sales_feed(parsed, delivered.ARRIVAL_ORDER)

    def catch_up_with_folder(self, path: str) -> None:
        """Run `catch_up` on ``path``, then record the status of empty files, which streams skip."""
        self.catch_up(delivered.stream_delivered_files(self.spark, path))
        empty_files = delivered.list_empty_files(self.spark, path)
        new_empty_files = checkpoint(
            empty_files.join(self.files.read(), "file_id", "left_anti")
        )
        if not new_empty_files.isEmpty():
            parsed = delivered.parse_sales_files(new_empty_files)
            self.files.append(delivered.get_file_statuses(parsed, "transactions"))


def incremental_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the sales feed into a copy of the stored warehouse and return the target table."""
    folder = work_dir or new_work_folder(spark, "incremental")
    warehouse = Warehouse.from_tables(spark, data_dir, folder)
    job = IncrementalLoad(
        warehouse, read_feed(spark, data_dir, "engagement_feed"), REPLAY_TIMESTAMP
    )
    job.catch_up(stream_table(spark, data_dir, "transaction_feed", SALES_FEED))
    return warehouse.target.read()
