"""The four stages of the daily job. Each reads the previous stage's output and is safe to rerun.

A stage returns the counts and locations that it adds to the run summary. In *strict* mode, a stage
that would reject a delivery records the reason and then fails, so that nothing is loaded.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from coursemart.errors import FailedStageError
from coursemart.functions.dates import parse_date
from coursemart.functions.free_dates import parse_or_recover_date
from coursemart.operators import refusals
from coursemart.operators.audit import audit, get_first_failed_rule
from coursemart.operators.conform import conform_typed
from coursemart.operators.engagement import get_latest_engagement
from coursemart.operators.enrichment import (
    enrich_sales,
    build_salted_joins,
    select_lookup_keys,
    mark_unresolved,
)
from coursemart.operators.ordering import sort_by_sale_id
from coursemart.operators.refusals import (
    find_rejected_deliveries,
    count_delivery_errors,
    drop_rejected_deliveries,
)
from coursemart.operators.sales import validate_sales, filter_valid_sales
from coursemart.plans.feeds import Feeds
from coursemart.plans.warehouse import FactTable, Warehouse
from coursemart.schemas import (
    AUDIT_FINDINGS,
    FACT,
    FILE_STATUSES,
    LONG,
    REJECTIONS,
    REPORT,
    STAGED_ENGAGEMENT,
    STAGED_SALES,
    STRING,
    build_schema,
)
from coursemart.session import run_in_parallel, observe_aggregate
from coursemart.sources.delivered import OK
from coursemart.sources.lookups import RefreshResult
from coursemart.sources.published import PublishedTable


class RunTables:
    """The tables that a single run over ``feeds`` stores in its ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, feeds: Feeds):
        def make_table(name, *base_schemas, **columns) -> PublishedTable:
            return PublishedTable(
                spark, f"{folder}/{name}", build_schema(*base_schemas, **columns)
            )

        sales_seq_type = feeds.sales.schema["seq"].dataType
        engagement_seq_type = feeds.engagement.schema["seq"].dataType
        self.checked = make_table(
            "checked_sales", STAGED_SALES, seq=sales_seq_type, bad_fields=STRING
        )
        self.sales = make_table("stage_sales", STAGED_SALES, seq=sales_seq_type)
        self.engagement = make_table(
            "stage_engagement", STAGED_ENGAGEMENT, seq=engagement_seq_type
        )
        self.report = make_table(
            "report",
            REPORT,
            seq=sales_seq_type,
            delivery_id=LONG,
            engagement_seq=engagement_seq_type,
        )
        self.files = make_table("files", FILE_STATUSES)
        self.invalid = make_table("refused_invalid", REJECTIONS)
        self.unresolved = make_table("refused_lookup_failed", REJECTIONS)
        self.too_large = make_table("refused_too_large", REJECTIONS)
        self.findings = findings_table(spark, folder)

    def refusals(self) -> DataFrame:
        """Return one row per delivery rejected by any stage, with the reason."""
        return (
            self.invalid.read()
            .union(self.unresolved.read())
            .union(self.too_large.read())
        )


def findings_table(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the audit findings table for the job running in ``folder``."""
    return PublishedTable(spark, f"{folder}/audit", AUDIT_FINDINGS)


def resolve_run_timestamp(run_instant: datetime | None) -> datetime:
    """Return the run's processing timestamp: ``run_instant`` if given, else the current time."""
    if run_instant and not run_instant.tzinfo:
        raise ValueError("The run instant needs a time zone")
    return run_instant or datetime.now(UTC)


def extract(
    feeds: Feeds, run: RunTables, strict: bool = False, recover_dates: bool = False
) -> dict:
    """Clean and stage both feeds, rejecting any delivery that contains an invalid sale."""
    engagement_df = get_latest_engagement(feeds.engagement)
    validated_df = validate_feed(feeds.sales, recover_dates)
    skipped_count = record_file_statuses(feeds, run.files)
    if strict and skipped_count:
        raise FailedStageError("extract", skipped_count, "unusable files")
    sales_summary, engagement_count = run_in_parallel(
        engagement_df.sparkSession,
        lambda: stage_sales(validated_df, run, strict),
        lambda: run.engagement.replace(engagement_df),
    )
    return sales_summary | {
        "engagement_location": run.engagement.locations()[0],
        "engajamentos_extraidos": engagement_count,
        "skipped_files": skipped_count,
    }


def validate_feed(sales: DataFrame, recover_dates: bool) -> DataFrame:
    """Run `validate_sales`, with optional fallback parsing for dates in undeclared formats."""
    return validate_sales(sales, parse_or_recover_date if recover_dates else parse_date)


def record_file_statuses(feeds: Feeds, status_table: PublishedTable) -> int:
    """Write each file's status and return the skipped count. File ids are also delivery ids."""
    if feeds.files is None:
        return 0
    status_table.replace(feeds.files)
    return status_table.read().where(col("verdict") != OK).count()


def stage_sales(validated_df: DataFrame, run: RunTables, strict: bool = False) -> dict:
    """Record deliveries that contain an invalid sale as rejected, and stage the rest.

    The feed is parsed once into a narrow intermediate table, reused for rejections and lookups.
    """
    run.checked.replace(validated_df)
    validated_df = run.checked.read()
    rejected_count = run.invalid.replace(
        find_rejected_deliveries(validated_df, "bad_fields", refusals.INVALID)
    )
    if strict:
        _require_no_rejections(run.invalid, "extract")
    staged_count = run.sales.replace(filter_accepted_rows(validated_df, run.invalid))
    return {
        "sales_location": run.sales.locations()[0],
        "transacoes_extraidas": staged_count,
        "refused_invalid": rejected_count,
    }


def refresh_lookups(
    warehouse: Warehouse, needed: DataFrame, earlier_rounds: int = 0
) -> list[RefreshResult]:
    """Refresh the postal and holiday lookups with the ``needed`` keys."""
    return run_in_parallel(
        warehouse.spark,
        lambda: warehouse.postal.refresh(needed, earlier_rounds),
        lambda: warehouse.holidays.refresh(needed, earlier_rounds),
    )


def transform(
    run: RunTables, warehouse: Warehouse, run_instant: datetime, strict: bool = False
) -> dict:
    """Run `build_report` on the staging tables and export the result as sorted CSV."""
    summary = build_report(run, run.engagement.read(), warehouse, run_instant, strict)
    warehouse.report_export.replace(
        sort_by_sale_id(run.report.read(), warehouse.postal.entries())
    )
    return summary | {"report_location": warehouse.report_export.locations()[0]}


def build_report(
    run: RunTables,
    engagement: DataFrame,
    warehouse: Warehouse,
    run_instant: datetime,
    strict: bool = False,
) -> dict:
    """Enrich and mask staged sales into the report, excluding deliveries with failed lookups."""
    # Include valid sales from rejected deliveries: they will be resent with the same keys.
    lookup_keys_df = select_lookup_keys(filter_valid_sales(run.checked.read()))
    sales_df = run.sales.read()
    refresh = _refresh_lookups_strict if strict else refresh_lookups
    (postal, holidays), salted_joins = run_in_parallel(
        warehouse.spark,
        lambda: refresh(warehouse, lookup_keys_df),
        lambda: build_salted_joins(sales_df),
    )
    rejected_count = reject_unresolved_deliveries(run, postal, holidays)
    if strict:
        _require_no_rejections(run.unresolved, "transform")
    accepted_df = filter_accepted_rows(sales_df, run.unresolved)
    engagement_with_lineage = engagement.withColumnRenamed("seq", "engagement_seq")
    report_count = run.report.replace(
        enrich_sales(
            accepted_df,
            engagement_with_lineage,
            postal.entries,
            holidays.entries,
            run_instant,
            salted_joins,
        )
    )
    return {
        "registros_transformados": report_count,
        "ceps_em_cache": postal.size,
        "anos_feriados_em_cache": holidays.size,
        "refused_lookup_failed": rejected_count,
    }


def reject_unresolved_deliveries(
    run: RunTables, postal: RefreshResult, holidays: RefreshResult
) -> int:
    """Record staged deliveries with a failed lookup key as rejected, and return their count."""
    if not (postal.failures or holidays.failures):
        run.unresolved.clear()
        return 0
    flagged_df = mark_unresolved(run.sales.read(), postal.failed, holidays.failed)
    return run.unresolved.replace(
        find_rejected_deliveries(flagged_df, "unresolved", refusals.LOOKUP_FAILED)
    )


def load(run: RunTables, target: FactTable, strict: bool = False) -> dict:
    """Upsert the report, rejecting any delivery with a value that exceeds the target's limits."""
    conformed_df = conform_typed(run.report.read())
    summary = load_conformed(
        conformed_df, target, run.too_large, refusals.TOO_LARGE, strict
    )
    return summary | {"tabela_destino": target.name}


def load_conformed(
    conformed_df: DataFrame,
    target: FactTable,
    rejections: PublishedTable,
    reason: str,
    strict: bool = False,
) -> dict:
    """Reject deliveries with ``bad_columns`` and upsert the latest remaining row per sale id."""
    is_rejected = col("bad_rows") > 0
    error_counts_df, get_loaded_count = observe_aggregate(
        count_delivery_errors(conformed_df, "bad_columns", reason),
        F.sum(when(~is_rejected, col("total_rows"))),
    )
    rejected_count = rejections.replace(error_counts_df.where(is_rejected))
    if strict:
        _require_no_rejections(rejections, "load")
    accepted_df = filter_accepted_rows(conformed_df, rejections).select(
        "seq", *FACT.names
    )
    target.upsert(accepted_df, latest_by="seq")
    return {
        "registros_carregados": get_loaded_count() or 0,
        f"refused_{reason}": rejected_count,
    }


def audit_target(
    target: FactTable, findings: PublishedTable, strict: bool = False
) -> dict:
    """Audit the whole target and record the findings. A failed rule does not roll back the load."""
    findings.replace(audit(target.read()))
    audit_rows = findings.read().collect()
    failed_rule = get_first_failed_rule(audit_rows)
    if strict and failed_rule:
        raise FailedStageError(
            "audit", failed_rule.violations, f"violations of {failed_rule.rule_name}"
        )
    return {
        "total_registros_destino": audit_rows[0].total_rows,
        "ids_distintos": audit_rows[0].distinct_ids,
        "broken_rule": failed_rule.rule_name if failed_rule else None,
    }


def filter_accepted_rows(df: DataFrame, rejections: PublishedTable) -> DataFrame:
    """Return the rows whose delivery is not listed in ``rejections``."""
    rejected_count = rejections.stored_rows()
    return (
        drop_rejected_deliveries(df, rejections.read(), rejected_count)
        if rejected_count
        else df
    )


def _refresh_lookups_strict(
    warehouse: Warehouse, needed: DataFrame
) -> list[RefreshResult]:
    """Refresh both lookups, discarding new entries on failure.

    A postal failure discards all new entries; a holiday failure discards only the new holidays.
    """
    postal, holidays = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.postal.resolve(needed),
        lambda: warehouse.holidays.resolve(needed),
    )
    if not postal.failures:
        postal = warehouse.postal.save(postal)
        if not holidays.failures:
            holidays = warehouse.holidays.save(holidays)
    return [postal, holidays]


def _require_no_rejections(rejections: PublishedTable, stage: str) -> None:
    if rejections.stored_rows():
        raise FailedStageError(
            stage, rejections.read().agg(F.sum("bad_rows")).first()[0]
        )
