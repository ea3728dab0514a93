"""Backlog processing equivalent to one strict run per delivery, in delivery ID order.

Running deliveries sequentially would scan the target once for each. Whether a delivery fails
depends only on its own rows and the service responses, so all are validated in one batch. The state
of the lookups and target for each run is then derived from running sums over the deliveries.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from coursemart.operators import refusals
from coursemart.operators.audit import has_unmasked_tax_id
from coursemart.operators.conform import conform_typed
from coursemart.operators.enrichment import enrich_sales, select_lookup_keys
from coursemart.operators.refusals import drop_rejected_deliveries
from coursemart.operators.sequences import Sequences
from coursemart.plans import stages
from coursemart.plans.feeds import Feeds
from coursemart.plans.stages import RunTables
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, TARGET_NAME, Warehouse
from coursemart.schemas import SALE_KEY
from coursemart.session import run_in_parallel, materialize_as_parquet, new_work_folder
from coursemart.sources.lookups import Lookup, RefreshResult
from coursemart.sources.published import publish

_STAGE_BY_REJECTION_REASON = {
    refusals.INVALID: "extract",
    refusals.LOOKUP_FAILED: "transform",
    refusals.TOO_LARGE: "load",
}
_RUNNING_TOTAL_COLUMNS = ("new_codes", "new_years", "new_sales", "newly_masked")


def run_each_delivery(
    feeds: Feeds, warehouse: Warehouse, run_id: str, run_instant: datetime | None = None
) -> DataFrame:
    """Update the lookups and target as strict runs would, then write and return the run history.

    A failed run does not stop later ones, and later deliveries overwrite earlier sale versions.
    """
    spark = warehouse.spark
    target = warehouse.target
    run_dir = warehouse.run_folder(run_id)
    tables = RunTables(spark, run_dir, feeds)
    run_timestamp = stages.resolve_run_timestamp(run_instant)
    is_unmasked = has_unmasked_tax_id().eqNullSafe(True).alias("exposed")
    stages.extract(feeds, tables)
    sales = tables.sales.read()
    lookup_keys_df = select_lookup_keys(sales, "delivery_id")
    postal, holidays, stored_df = run_in_parallel(
        spark,
        lambda: warehouse.postal.resolve(lookup_keys_df),
        lambda: warehouse.holidays.resolve(lookup_keys_df),
        lambda: materialize_as_parquet(target.read().select(*SALE_KEY, is_unmasked)),
    )
    rejection_count = stages.reject_unresolved_deliveries(tables, postal, holidays)
    unresolved_postal_df = tables.unresolved.read().where(
        col("bad_columns").contains("cep_cobranca")
    )
    resolved_sales_df = stages.filter_accepted_rows(sales, tables.unresolved)
    engagement_df = tables.engagement.read().withColumnRenamed("seq", "engagement_seq")
    (initial_code_count, new_codes_df), (initial_year_count, new_years_df), _ = (
        run_in_parallel(
            spark,
            lambda: _save(
                warehouse.postal,
                postal,
                drop_rejected_deliveries(
                    lookup_keys_df, unresolved_postal_df, rejection_count
                ),
            ),
            lambda: _save(
                warehouse.holidays,
                holidays,
                stages.filter_accepted_rows(lookup_keys_df, tables.unresolved),
            ),
            lambda: tables.report.replace(
                enrich_sales(
                    resolved_sales_df,
                    engagement_df,
                    postal.entries,
                    holidays.entries,
                    run_timestamp,
                )
            ),
        )
    )
    report_df = tables.report.read()
    conformed_df = conform_typed(report_df).withColumn(
        "seq", struct("delivery_id", "seq")
    )
    stages.load_conformed(conformed_df, target, tables.too_large, refusals.TOO_LARGE)

    loaded_df = stages.filter_accepted_rows(report_df, tables.too_large)
    initial_sale_count, initial_unmasked_count = stored_df.agg(
        count("*"), count_if("exposed")
    ).first()
    totals_df = _add_running_totals(
        tables, new_codes_df, new_years_df, _count_first_loads(loaded_df, stored_df)
    )
    history_df = totals_df.select(
        "delivery_id",
        _failed_stage(col("newly_masked") < initial_unmasked_count).alias(
            "failed_stage"
        ),
        zeroifnull("bad_rows").alias("bad_rows"),
        when(col("reason").isNull(), col("count"))
        .otherwise(0)
        .alias("registros_carregados"),
        (col("new_codes") + initial_code_count).alias("ceps_em_cache"),
        (col("new_years") + initial_year_count).alias("anos_feriados_em_cache"),
        (col("new_sales") + initial_sale_count).alias("total_registros_destino"),
        lit(target.name).alias("tabela_destino"),
    )
    return publish(history_df, f"{run_dir}/history")


def strict_daily_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_name: str = TARGET_NAME,
) -> DataFrame:
    """Run each delivery in strict mode on a copy of the stored state; return the run history."""
    output_dir = work_dir or new_work_folder(spark, "strict")
    warehouse = Warehouse.from_tables(spark, data_dir, output_dir, target_name)
    feeds = Feeds.from_tables(spark, data_dir)
    return run_each_delivery(feeds, warehouse, "backlog", REPLAY_TIMESTAMP)


def _save(
    lookup: Lookup, refresh_result: RefreshResult, keys_df: DataFrame
) -> tuple[int, DataFrame]:
    """Save new entries for ``keys_df``; return the prior lookup size and inserts per delivery."""
    first_delivery_df = keys_df.groupBy(lookup.key).agg(
        F.min("delivery_id").alias("delivery_id")
    )
    new_entries_df = materialize_as_parquet(
        refresh_result.new_entries.join(first_delivery_df, lookup.key)
    )
    return (
        lookup.add(new_entries_df) - new_entries_df.count(),
        new_entries_df.groupBy("delivery_id").count(),
    )


def _count_first_loads(loaded_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count inserted sales and replaced unmasked sales by the first delivery that loads each."""
    return (
        loaded_df.groupBy(*SALE_KEY)
        .agg(F.min("delivery_id").alias("delivery_id"))
        .join(stored_df, list(SALE_KEY), "left")
        .groupBy("delivery_id")
        .agg(
            count_if(col("exposed").isNull()).alias("new_sales"),
            count_if("exposed").alias("newly_masked"),
        )
    )


def _add_running_totals(
    tables: RunTables,
    new_codes_df: DataFrame,
    new_years_df: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    metric_dfs = (
        tables.checked.read()
        .groupBy("delivery_id")
        .count()
        .withColumn("backlog", lit(0)),
        tables.refusals(),
        new_codes_df.withColumnRenamed("count", "new_codes"),
        new_years_df.withColumnRenamed("count", "new_years"),
        sales,
    )
    deliveries_df = reduce(
        lambda left, right: left.join(right, "delivery_id", "left"), metric_dfs
    )
    sequences = Sequences.of(deliveries_df, ["backlog"], ["delivery_id"])
    for name in _RUNNING_TOTAL_COLUMNS:
        sequences = sequences.with_running_sum(name, zeroifnull(name))
    return sequences.rows()


def _failed_stage(audit_failed: Column) -> Column:
    rejection_stages = (
        when(col("reason") == reason, stage)
        for reason, stage in _STAGE_BY_REJECTION_REASON.items()
    )
    return coalesce(*rejection_stages, when(audit_failed, "audit"))
