"""A variant of the daily job that quarantines bad rows instead of rejecting whole deliveries."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from coursemart.errors import DataError
from coursemart.operators import refusals
from coursemart.operators.conform import conform_typed
from coursemart.operators.engagement import get_latest_engagement
from coursemart.operators.enrichment import (
    enrich_sales,
    select_lookup_keys,
    mark_unresolved,
)
from coursemart.operators.joins import broadcast_if_small, join_lookup
from coursemart.operators.sales import validate_sales, filter_valid_sales
from coursemart.operators.sieve import KeyBloomFilter
from coursemart.operators.versions import (
    keep_latest,
    newer_than_stored,
    semi_join_keys,
    anti_join_keys,
)
from coursemart.plans import stages
from coursemart.plans.feeds import Feeds
from coursemart.plans.runs import REPLAY_RETRY, REPLAY_RUN_ID, RetryPolicy, run_stages
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, Warehouse
from coursemart.schemas import FACT, FILE_STATUSES, SALE_KEY, STAGED_SALES
from coursemart.session import run_in_parallel, materialize_as_parquet, new_work_folder
from coursemart.sources.lookups import RefreshResult
from coursemart.sources.published import PublishedTable, publish, read_published
from coursemart.sources.records import JsonRecordStore

log = logging.getLogger(__name__)

# Processing timestamp for follow-up jobs, one day after the replayed run.
FOLLOW_UP_TIMESTAMP = datetime(2025, 1, 3, tzinfo=UTC)

_PROCESSED_AT_COLUMN = "data_processamento_utc"


class QuarantineRun:
    """A run that validates sales row by row and stores its quarantine in ``runs/<run_id>``."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.run_id = run_id
        self._spark = warehouse.spark
        self._folder = warehouse.run_folder(run_id)

    def quarantine(self) -> DataFrame:
        """Return the quarantined sales with their ``seq``, raw values and ``reason``."""
        return self._read("quarantine")

    def files(self) -> PublishedTable:
        """Return the table holding the validation status of each delivered file."""
        return PublishedTable(self._spark, f"{self._folder}/files", FILE_STATUSES)

    def run(
        self,
        feeds: Feeds,
        run_instant: datetime | None = None,
        retry: RetryPolicy = RetryPolicy(),
        recover_dates: bool = False,
    ) -> dict:
        """Upsert valid sales, and quarantine the rest with the first applicable reason.

        Stages are retried and resumed as in `run_daily_job`.
        """
        run_timestamp = stages.resolve_run_timestamp(run_instant)
        steps = {
            "extract_rows": lambda: self._extract(feeds, recover_dates),
            "judge_rows": lambda: self._transform(run_timestamp),
            "load_rows": self._load,
            "audit_rows": self._audit,
        }
        return run_stages(self.warehouse, self.run_id, steps, retry)

    def release(
        self, run_instant: datetime | None = None, max_attempts: int = 3
    ) -> dict:
        """Retry failed lookups up to ``max_attempts`` times, and load the sales that now pass.

        A released sale never overwrites a later version from this run or a row from a later run.
        It leaves the quarantine only after the upsert, so an interrupted release is safe to rerun.
        """
        run_timestamp = stages.resolve_run_timestamp(run_instant)
        quarantine = self.quarantine()
        has_failed_lookup = col("reason") == refusals.LOOKUP_FAILED
        pending = materialize_as_parquet(
            validate_sales(quarantine.where(has_failed_lookup).drop("reason"))
        )
        for prior_attempts in range(1, max(1, max_attempts) + 1):
            lookups = stages.refresh_lookups(
                self.warehouse, select_lookup_keys(pending), prior_attempts
            )
            if not any(lookup.failures for lookup in lookups):
                break
        classified = materialize_as_parquet(
            self._judge(pending, *lookups, run_timestamp)
        )
        released = _select_accepted_sales(classified)
        versions = self._versions()
        candidate_versions, unaffected_versions = KeyBloomFilter.of(
            released, SALE_KEY
        ).split(versions)
        latest_loaded = materialize_as_parquet(
            keep_latest(candidate_versions, SALE_KEY)
        )
        newer_sales = newer_than_stored(
            keep_latest(released, SALE_KEY), latest_loaded, SALE_KEY
        )
        superseding_rows = self._stored_since(newer_sales, latest_loaded, run_timestamp)
        upserts = materialize_as_parquet(
            anti_join_keys(newer_sales, superseding_rows, SALE_KEY)
        )

        self.warehouse.target.upsert(upserts)
        updated_versions = latest_loaded.union(upserts.select(*versions.columns))
        self._publish(
            "versions",
            keep_latest(updated_versions, SALE_KEY).union(unaffected_versions),
        )
        still_quarantined = _build_quarantine_rows(pending, classified, *lookups)
        remaining = self._publish(
            "quarantine", quarantine.where(~has_failed_lookup).union(still_quarantined)
        )
        return {
            "released": released.count(),
            "quarantined": remaining.count(),
        } | self._audit()

    def _extract(self, feeds: Feeds, recover_dates: bool) -> dict:
        engagement = get_latest_engagement(feeds.engagement)
        validated = stages.validate_feed(feeds.sales, recover_dates)
        sales = validated.select(*STAGED_SALES.names, "bad_fields", "raw")
        skipped_count, *_ = run_in_parallel(
            self._spark,
            lambda: stages.record_file_statuses(feeds, self.files()),
            lambda: self._publish("sales", sales),
            lambda: self._publish("stage_engagement", engagement),
        )
        return {"skipped_files": skipped_count}

    def _transform(self, run_timestamp: datetime) -> dict:
        validated = self._read("sales")
        postal, holidays = stages.refresh_lookups(
            self.warehouse, select_lookup_keys(filter_valid_sales(validated))
        )
        classified = self._publish(
            "judged", self._judge(validated, postal, holidays, run_timestamp)
        )
        self._publish(
            "quarantine",
            _build_quarantine_rows(validated, classified, postal, holidays),
        )
        return {
            "run_instant": run_timestamp.isoformat(),
            "ceps_em_cache": postal.size,
            "anos_feriados_em_cache": holidays.size,
        }

    def _load(self) -> dict:
        accepted = _select_accepted_sales(self._read("judged"))
        target = self.warehouse.target
        quarantined_count, _ = run_in_parallel(
            self._spark,
            lambda: self.quarantine().count(),
            lambda: target.upsert(accepted, latest_by="seq"),
        )
        return {"quarantined": quarantined_count, "tabela_destino": target.name}

    def _audit(self) -> dict:
        findings = stages.findings_table(self._spark, self._folder)
        return stages.audit_target(self.warehouse.target, findings)

    def _judge(
        self,
        validated: DataFrame,
        postal: RefreshResult,
        holidays: RefreshResult,
        run_timestamp: datetime,
    ) -> DataFrame:
        """Enrich the sales and assign quarantine reasons. The joins exclude the ``raw`` column."""
        engagement = self._read("stage_engagement")
        enriched = enrich_sales(
            validated, engagement, postal.entries, holidays.entries, run_timestamp
        )
        classified = judge_rows(enriched, postal, holidays)
        return classified.select("seq", *FACT.names, "reason")

    def _versions(self) -> DataFrame:
        """Return the sale versions loaded by this run; the latest per id is the current one.

        They are derived from the ``judged`` table until a release publishes them together with
        the versions it loaded.
        """
        if self._finished("load_rows") is None:
            raise DataError(f"Run {self.run_id} has not finished its load")
        loaded = _select_accepted_sales(self._read("judged")).select(
            *SALE_KEY, "seq", _PROCESSED_AT_COLUMN
        )
        return PublishedTable(
            self._spark, f"{self._folder}/versions", loaded.schema, loaded
        ).read()

    def _finished(self, stage: str) -> dict | None:
        return JsonRecordStore(self._spark, f"{self._folder}/finished").read(stage)

    def _stored_since(
        self, sales: DataFrame, versions: DataFrame, now: datetime
    ) -> DataFrame:
        """Return target rows for these sales that another run wrote between this run and ``now``."""
        started_at = datetime.fromisoformat(self._finished("judge_rows")["run_instant"])
        later_rows = self.warehouse.target.read().where(
            (col(_PROCESSED_AT_COLUMN) > started_at) & (col(_PROCESSED_AT_COLUMN) < now)
        )
        return anti_join_keys(
            semi_join_keys(later_rows, sales, SALE_KEY),
            versions,
            [*SALE_KEY, _PROCESSED_AT_COLUMN],
        )

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        return publish(df, f"{self._folder}/{name}")

    def _read(self, name: str) -> DataFrame:
        return read_published(self._spark, f"{self._folder}/{name}")


def judge_rows(
    enriched: DataFrame, postal: RefreshResult, holidays: RefreshResult
) -> DataFrame:
    """Conform sales to the fact schema and add the first applicable quarantine ``reason``, if any."""
    marked = mark_unresolved(enriched, postal.failed, holidays.failed)
    return conform_typed(marked).withColumn(
        "reason", _quarantine_reason(col("bad_columns") != "")
    )


def _quarantine_reason(is_too_large: Column) -> Column:
    return (
        when(col("bad_fields") != "", refusals.INVALID)
        .when(col("unresolved") != "", refusals.LOOKUP_FAILED)
        .when(is_too_large, refusals.TOO_LARGE)
    )


def _select_accepted_sales(classified: DataFrame) -> DataFrame:
    return classified.where(col("reason").isNull()).select("seq", *FACT.names)


def _build_quarantine_rows(
    validated: DataFrame,
    classified: DataFrame,
    postal: RefreshResult,
    holidays: RefreshResult,
) -> DataFrame:
    """Return the rejected sales with their raw values and quarantine reason.

    Only oversized values can come from enrichment, so only those rows of ``classified`` are joined.
    """
    oversized = classified.where(col("reason") == refusals.TOO_LARGE).select(
        "seq", "reason"
    )
    oversized = broadcast_if_small(oversized.distinct(), oversized.count())
    return (
        join_lookup(
            mark_unresolved(validated, postal.failed, holidays.failed),
            oversized,
            ["seq"],
        )
        .withColumn("reason", _quarantine_reason(col("reason").isNotNull()))
        .where(col("reason").isNotNull())
        .select("seq", "delivery_id", "raw.*", "reason")
    )


def _replay(spark: SparkSession, data_dir: str, work_dir: str | None) -> QuarantineRun:
    folder = work_dir or new_work_folder(spark, "quarantine")
    run = QuarantineRun(Warehouse.from_tables(spark, data_dir, folder), REPLAY_RUN_ID)
    run.run(Feeds.from_tables(spark, data_dir), REPLAY_TIMESTAMP, REPLAY_RETRY)
    return run


def etl_with_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the feeds into a copy of the stored state, quarantining bad rows; return the target."""
    return _replay(spark, data_dir, work_dir).warehouse.target.read()


def quarantined_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the same load as `etl_with_quarantine`; return the quarantined rows for senders to fix."""
    return _replay(spark, data_dir, work_dir).quarantine()


def release_quarantined_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_instant: datetime = FOLLOW_UP_TIMESTAMP,
) -> DataFrame:
    """After `etl_with_quarantine`, load the sales whose lookups now succeed; return the target."""
    run = _replay(spark, data_dir, work_dir)
    log.info("Released: %s", run.release(run_instant))
    return run.warehouse.target.read()
