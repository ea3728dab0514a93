"""Update previously loaded sales with late-arriving engagement data."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, equal_null, greatest, lit, when

from coursemart.operators.engagement import (
    get_valid_observations,
    with_engagement_on_arrival,
)
from coursemart.operators.enrichment import (
    add_holiday_flag,
    add_location,
    select_lookup_keys,
    mask_and_add_timestamp,
)
from coursemart.operators.sales import validate_sales
from coursemart.operators.sieve import KeyBloomFilter
from coursemart.operators.versions import keep_latest
from coursemart.plans import stages
from coursemart.plans.feeds import Feeds
from coursemart.plans.quarantine import FOLLOW_UP_TIMESTAMP, judge_rows
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, FactTable, Warehouse
from coursemart.schemas import FACT, METRICS, SALE_KEY
from coursemart.session import materialize_as_parquet, new_work_folder
from coursemart.sources.published import publish

log = logging.getLogger(__name__)


def reload_engagement(
    target: FactTable,
    sales: DataFrame,
    versions: DataFrame,
    folder: str,
    run_instant: datetime | None = None,
) -> dict:
    """Update stored sales whose final metrics differ from those known at arrival.

    ``sales`` holds the current versions from `with_engagement_on_arrival`, and ``versions`` holds
    the source ``seq`` of each stored sale. If a different version is stored or a new metric
    overflows its column type, the sale is skipped and recorded in ``folder`` with the reason.
    No lookup services are called.
    """

    def metrics_array(struct_name: str) -> Column:
        return array(*(f"{struct_name}.{name}" for name in METRICS))

    cast_metrics = {
        name: col(f"final.{name}").try_cast(FACT[name].dataType) for name in METRICS
    }
    overflow_checks = [
        col(name).isNull() & col(f"final.{name}").isNotNull() for name in METRICS
    ]
    skip_reason = when(~equal_null("seq", "stored_seq"), "version_not_stored").when(
        greatest(*overflow_checks), "too_large"
    )
    stale_sales = materialize_as_parquet(
        sales.where(metrics_array("known") != metrics_array("final"))
        .join(
            versions.select(*SALE_KEY, col("seq").alias("stored_seq")),
            list(SALE_KEY),
            "left",
        )
        .withColumns(cast_metrics)
        .select(*SALE_KEY, *METRICS, skip_reason.alias("reason"))
    )
    is_skipped = col("reason").isNotNull()
    skipped = publish(
        stale_sales.where(is_skipped).drop(*METRICS), f"{folder}/skipped_reloads"
    )
    updates = stale_sales.where(~is_skipped)
    candidates, _ = KeyBloomFilter.of(updates, SALE_KEY).split(target.read())
    reloaded = candidates.drop(*METRICS).join(updates, list(SALE_KEY))
    run_timestamp = lit(stages.resolve_run_timestamp(run_instant))
    target.upsert(reloaded.withColumn("data_processamento_utc", run_timestamp))
    audit_result = stages.audit_target(
        target, stages.findings_table(sales.sparkSession, folder)
    )
    return {"reloaded": updates.count(), "skipped": skipped.count()} | audit_result


def reload_late_engagement(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_instant: datetime = FOLLOW_UP_TIMESTAMP,
) -> DataFrame:
    """Load sales with engagement as of arrival, apply late updates, and return the target."""
    folder = work_dir or new_work_folder(spark, "reload")
    warehouse = Warehouse.from_tables(spark, data_dir, folder)
    feeds = Feeds.from_tables(spark, data_dir)
    valid_sales = validate_sales(feeds.sales).where(col("bad_fields") == "").drop("raw")
    sales = materialize_as_parquet(
        with_engagement_on_arrival(
            valid_sales, get_valid_observations(feeds.engagement)
        )
    )
    versions = _load_with_arrival_metrics(sales, warehouse)
    latest_sales = keep_latest(sales, SALE_KEY)
    summary = reload_engagement(
        warehouse.target, latest_sales, versions, folder, run_instant
    )
    log.info("Reloaded: %s", summary)
    return warehouse.target.read()


def _load_with_arrival_metrics(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the valid rows with their ``known`` metrics, and return the stored versions."""
    postal, holidays = stages.refresh_lookups(warehouse, select_lookup_keys(sales))
    sales_at_arrival = sales.withColumns(
        {name: col(f"known.{name}") for name in METRICS}
    )
    enriched = add_holiday_flag(
        add_location(sales_at_arrival, postal.entries), holidays.entries
    )
    classified = judge_rows(
        mask_and_add_timestamp(enriched, REPLAY_TIMESTAMP), postal, holidays
    )
    accepted = materialize_as_parquet(
        classified.where(col("reason").isNull()).select("seq", *FACT.names)
    )
    warehouse.target.upsert(accepted, latest_by="seq")
    return keep_latest(accepted.select(*SALE_KEY, "seq"), SALE_KEY)
