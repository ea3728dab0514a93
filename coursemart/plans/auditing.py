"""Data quality audits of stored tables, and queries for investigating the findings."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coursemart.operators.audit import (
    audit,
    has_unmasked_tax_id,
    find_leaked_tax_ids,
    find_incorrect_holiday_flags,
)
from coursemart.operators.profile import profile_columns
from coursemart.operators.versions import repeated_keys
from coursemart.schemas import SALE_KEY
from coursemart.sources.tables import read_table

MASKED_TABLES = ("fato_vendas", "pending_report")
SALES_TABLES = (*MASKED_TABLES, "transaction_feed")

_Check = Callable[[DataFrame], DataFrame]


def _for_each_table(
    spark: SparkSession, data_dir: str, names: Sequence[str], check: _Check
) -> DataFrame:
    results = (
        check(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in names
    )
    return reduce(DataFrame.union, results)


def audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit findings for the fact table, pending reports and raw sales feed."""
    return _for_each_table(spark, data_dir, SALES_TABLES, audit)


def list_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate sale IDs within each audited table."""
    return _for_each_table(
        spark, data_dir, SALES_TABLES, partial(repeated_keys, keys=SALE_KEY)
    )


def list_unmasked_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table and pending report rows whose tax ID is not properly masked."""

    def filter_unmasked(df: DataFrame) -> DataFrame:
        return df.where(has_unmasked_tax_id()).select("id_transacao", "cpf_aluno")

    return _for_each_table(spark, data_dir, MASKED_TABLES, filter_unmasked)


def profile_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact table column: position, type, null and distinct counts, and max length."""
    return profile_columns(read_table(spark, data_dir, "fato_vendas"))


def tax_ids_in_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's free-text values with unmasked tax IDs, and their redacted forms."""
    return find_leaked_tax_ids(read_table(spark, data_dir, "fato_vendas"))


def recheck_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sales whose holiday flag is missing or does not match the cached calendar."""
    mismatched_df = find_incorrect_holiday_flags(
        read_table(spark, data_dir, "fato_vendas"),
        read_table(spark, data_dir, "holiday_cache"),
    )
    stored_flag = col("venda_em_feriado").alias("stored_flag")
    return mismatched_df.select(
        *SALE_KEY, "data_transacao", stored_flag, "correct_flag"
    )
