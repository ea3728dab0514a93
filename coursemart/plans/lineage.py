"""Row-level lineage for the masked fact table, excluding names and taxpayer ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, when

from coursemart.operators.enrichment import select_lookup_keys
from coursemart.operators.joins import (
    SaltedJoin,
    broadcast_if_small,
    join_lookup,
    broadcast_or_salted_join,
)
from coursemart.operators.versions import keep_latest
from coursemart.plans import stages
from coursemart.plans.daily import Run, run_daily_job
from coursemart.plans.feeds import Feeds
from coursemart.plans.runs import REPLAY_RETRY, REPLAY_RUN_ID
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, Warehouse
from coursemart.schemas import SALE_KEY, STUDENT_MONTH_KEY
from coursemart.session import materialize_as_parquet, new_work_folder
from coursemart.sources.published import publish
from coursemart.sources.tables import read_table

_SALE_JOIN_KEYS = list(SALE_KEY)


def build_run_lineage(
    run: Run, facts: DataFrame, postal_cache: DataFrame, holiday_cache: DataFrame
) -> DataFrame:
    """Return one lineage row per sale in the target after ``run``.

    ``facts`` and the two caches are snapshots from before the run. ``origin`` indicates whether the
    run inserted, replaced or kept the sale. For inserted and replaced sales, additional columns
    identify the latest accepted sale record, its engagement record, and whether each lookup was a
    cache hit. ``refused_since`` counts the sale's later records in rejected deliveries: if there
    are any, the stored row may be stale.
    """
    tables = run.tables
    accepted = stages.filter_accepted_rows(tables.report.read(), tables.too_large)
    latest_sales = keep_latest(
        _with_sources(accepted, postal_cache, holiday_cache), SALE_KEY, "sale_seq"
    )
    version_counts = accepted.groupBy(*SALE_KEY).agg(
        count("*").alias("versions_accepted")
    )
    lineage = materialize_as_parquet(latest_sales.join(version_counts, _SALE_JOIN_KEYS))

    rejected_deliveries = tables.refusals().select("delivery_id")
    rejected_deliveries = broadcast_if_small(
        rejected_deliveries, rejected_deliveries.count()
    )
    rejected_sales = join_lookup(
        tables.checked.read(), rejected_deliveries, ["delivery_id"], "left_semi"
    )
    rejected_sales = rejected_sales.select(*SALE_KEY, "seq").dropna()
    latest_accepted_seqs = lineage.select(*SALE_KEY, col("sale_seq").alias("won_at"))
    later_rejection_counts = (
        SaltedJoin.fitted_to(rejected_sales, SALE_KEY)
        .join(rejected_sales, latest_accepted_seqs)
        .where(col("won_at").isNull() | (col("seq") > col("won_at")))
        .groupBy(*SALE_KEY)
        .agg(count("*").alias("refused_since"))
    )
    origin = (
        when(col("sale_seq").isNull(), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        lineage.join(
            facts.select(*SALE_KEY, lit(True).alias("was_stored")),
            _SALE_JOIN_KEYS,
            "full",
        )
        .join(later_rejection_counts, _SALE_JOIN_KEYS, "left")
        .select(
            *SALE_KEY, origin.alias("origin"), *lineage.columns[1:], "refused_since"
        )
        .fillna(0, ["versions_accepted", "refused_since"])
    )


def fact_row_lineage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the daily job on a copy of the stored state, then publish and return its lineage."""
    folder = work_dir or new_work_folder(spark, "lineage")
    warehouse = Warehouse.from_tables(spark, data_dir, folder)
    feeds = Feeds.from_tables(spark, data_dir)
    run = run_daily_job(feeds, warehouse, REPLAY_RUN_ID, REPLAY_TIMESTAMP, REPLAY_RETRY)
    table_names = ("fato_vendas", "postal_cache", "holiday_cache")
    pre_run_tables = (read_table(spark, data_dir, name) for name in table_names)
    return publish(
        build_run_lineage(run, *pre_run_tables),
        f"{warehouse.run_folder(REPLAY_RUN_ID)}/lineage",
    )


def _with_sources(
    report: DataFrame, postal_cache: DataFrame, holiday_cache: DataFrame
) -> DataFrame:
    def cache_hit_marker(name: str) -> Column:
        return lit("cache").alias(name)

    cached_codes = postal_cache.select(
        col("cep").alias("cep_cobranca"), cache_hit_marker("postal_source")
    )
    cached_years = holiday_cache.where(col("ano").between(1, 9999)).select(
        "ano", cache_hit_marker("holiday_source")
    )
    columns = (*SALE_KEY, "sale_seq", "delivery_id", "engagement_seq", "postal_source")
    joined = broadcast_or_salted_join(report, cached_codes, ["cep_cobranca"])
    return (
        select_lookup_keys(joined.withColumnRenamed("seq", "sale_seq"), *columns)
        .join(broadcast(cached_years), "ano", "left")
        .select(*columns, "holiday_source")
        .fillna("service", ["postal_source", "holiday_source"])
    )
