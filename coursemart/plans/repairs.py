"""Repair jobs for stored sales.

Each repair is idempotent and upserts only the rows it changes, so it works on any `FactTable`.
In a Parquet target, the old values remain only in superseded locations, until those are expired.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from coursemart.functions.identifiers import mask_tax_id, redact_tax_ids
from coursemart.operators.audit import has_unmasked_tax_id, find_incorrect_holiday_flags
from coursemart.operators.joins import SaltedJoin
from coursemart.plans import stages
from coursemart.plans.loading import load_reports
from coursemart.plans.warehouse import FactTable, cached_postal_lookup, copy_fact_table
from coursemart.schemas import FACT, FREE_TEXT, LOCATION, SALE_KEY
from coursemart.session import checkpoint, new_work_folder
from coursemart.sources.lookups import Lookup
from coursemart.sources.services import Service
from coursemart.sources.tables import read_feed, read_table

log = logging.getLogger(__name__)


def repair_masks(target: FactTable) -> DataFrame:
    """Mask exposed taxpayer ids, nulling any that cannot be masked; return the updated rows."""
    unmasked_rows = target.read().where(has_unmasked_tax_id())
    return _apply_repairs(
        target, unmasked_rows.withColumn("cpf_aluno", mask_tax_id(col("cpf_aluno")))
    )


def redact_free_text(target: FactTable) -> DataFrame:
    """Redact plaintext taxpayer ids in free-text columns; return the updated rows."""
    redacted_columns = {name: redact_tax_ids(col(name)) for name in FREE_TEXT}
    unredacted_rows = target.read().where(
        array(*redacted_columns.values()) != array(*FREE_TEXT)
    )
    return _apply_repairs(target, unredacted_rows.withColumns(redacted_columns))


def backfill_locations(target: FactTable, postal: Lookup) -> DataFrame:
    """Backfill stored sales whose location columns are all null; return the updated rows."""
    sales_without_location = (
        target.read().where(coalesce(*LOCATION).isNull()).drop(*LOCATION)
    )
    entries = postal.refresh(
        sales_without_location.select(col("cep_cobranca").alias("cep"))
    ).entries
    locations = entries.dropna("all", subset=LOCATION).withColumnRenamed(
        "cep", "cep_cobranca"
    )
    salted_join = SaltedJoin.fitted_to(sales_without_location, ["cep_cobranca"])
    return _apply_repairs(
        target,
        salted_join.join(
            sales_without_location, locations, "inner", row_id="id_transacao"
        ),
    )


def correct_holiday_flags(target: FactTable, holidays: DataFrame) -> DataFrame:
    """Fix flags that are missing or contradict the ``holidays`` lookup; return the updated rows."""
    incorrect_rows = find_incorrect_holiday_flags(target.read(), holidays)
    return _apply_repairs(
        target, incorrect_rows.withColumn("venda_em_feriado", col("correct_flag"))
    )


def _apply_repairs(target: FactTable, repaired: DataFrame) -> DataFrame:
    # Checkpoint first: recomputing ``repaired`` after a database upsert would return no rows.
    repaired = checkpoint(repaired.select(*FACT.names))
    target.upsert(repaired)
    return repaired


def _flag_changed_rows(
    df: DataFrame, changed: DataFrame, flag_column: str
) -> DataFrame:
    flags = changed.select(*SALE_KEY, lit(True).alias(flag_column))
    return df.join(flags, list(SALE_KEY), "left").fillna({flag_column: False})


def repair_tax_id_masks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the pending reports, repair the masks and audit; return each sale's ``treatment``."""
    folder = work_dir or new_work_folder(spark, "repair")
    target = copy_fact_table(spark, data_dir, folder)
    load_reports(read_feed(spark, data_dir, "pending_report"), target, folder)
    repaired = repair_masks(target)
    log.info(
        "Audited: %s", stages.audit_target(target, stages.findings_table(spark, folder))
    )
    treatment = (
        when(~col("was_repaired"), "kept")
        .when(col("cpf_aluno").isNull(), "cleared")
        .otherwise("masked")
    )
    return _flag_changed_rows(target.read(), repaired, "was_repaired").select(
        *SALE_KEY, "cpf_aluno", treatment.alias("treatment")
    )


def redact_fact_free_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Redact taxpayer ids in a fact table copy; return free-text columns with ``was_redacted``."""
    target = copy_fact_table(
        spark, data_dir, work_dir or new_work_folder(spark, "redact")
    )
    redacted = redact_free_text(target)
    return _flag_changed_rows(
        target.read().select(*SALE_KEY, *FREE_TEXT), redacted, "was_redacted"
    )


def backfill_fact_locations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Backfill missing locations in a fact table copy; return all locations with ``was_filled``."""
    folder = work_dir or new_work_folder(spark, "backfill")
    target = copy_fact_table(spark, data_dir, folder)
    backfilled = backfill_locations(
        target, cached_postal_lookup(spark, data_dir, folder, service)
    )
    locations = target.read().select(*SALE_KEY, "cep_cobranca", *LOCATION)
    return _flag_changed_rows(locations, backfilled, "was_filled")


def repair_holiday_flags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Correct the holiday flags in a fact table copy; return all flags with ``was_corrected``."""
    target = copy_fact_table(
        spark, data_dir, work_dir or new_work_folder(spark, "holidays")
    )
    corrected = correct_holiday_flags(
        target, read_table(spark, data_dir, "holiday_cache")
    )
    flags = target.read().select(*SALE_KEY, "data_transacao", "venda_em_feriado")
    return _flag_changed_rows(flags, corrected, "was_corrected")
