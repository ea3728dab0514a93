"""Anomaly detection for sales that pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from coursemart.functions.identifiers import mask_standard_tax_id
from coursemart.operators.joins import SaltedJoin
from coursemart.operators.medians import compute_medians
from coursemart.session import checkpoint, materialize_as_parquet

# Combinations of published columns that could be used to re-identify a student.
QUASI_IDENTIFIER_SETS = {
    "mask": ("mask",),
    "mask_postal": ("mask", "cep_cobranca"),
    "postal_month_course": ("cep_cobranca", "mes_referencia", "curso"),
}


def _get_valid_charges(sales: DataFrame, *columns: str) -> DataFrame:
    """Return sales with a positive amount and a non-null course, checkpointed for reuse."""
    valid_charges = sales.where((col("valor") > 0) & col("curso").isNotNull())
    return checkpoint(valid_charges.select("id_transacao", *columns))


def find_duplicate_charges(sales: DataFrame) -> DataFrame:
    """Find sales with the same student, date, course and amount as a sale with a lower ID."""
    dedup_keys = ["cpf_padronizado", "data_transacao", "curso", "valor"]
    charges = _get_valid_charges(sales, *dedup_keys)
    duplicate_groups = (
        charges.groupBy(*dedup_keys)
        .agg(F.min("id_transacao").alias("first_id"), count("*").alias("group_size"))
        .where(col("group_size") > 1)
    )
    return (
        SaltedJoin.fitted_to(charges, dedup_keys)
        .join(charges, duplicate_groups, "inner", row_id="id_transacao")
        .where(col("id_transacao") != col("first_id"))
        .select("id_transacao", "first_id", "group_size", "data_transacao", "valor")
    )


def find_amount_outliers(sales: DataFrame, factor: int) -> DataFrame:
    """Find sales whose amount is more than ``factor`` times below or above the course median."""
    charges = _get_valid_charges(sales, "curso", "valor")
    course_medians = compute_medians(charges, ["curso"], "valor").select(
        "curso", col("lower_median").alias("median_valor")
    )
    amount = col("valor")
    median = col("median_valor")
    direction = when(amount * factor < median, "low").when(
        amount > median * factor, "high"
    )
    course_join = SaltedJoin.fitted_to(charges, ["curso"])
    with_median = course_join.join(
        charges, materialize_as_parquet(course_medians), row_id="id_transacao"
    )
    return with_median.withColumn("direction", direction).dropna(subset="direction")


def count_anonymity_groups(sales: DataFrame) -> DataFrame:
    """Count groups and sales by distinct student count for each of the `QUASI_IDENTIFIER_SETS`."""
    quasi_identifiers = [
        struct(lit(name).alias("exposed"), array(*columns).alias("published"))
        for name, columns in QUASI_IDENTIFIER_SETS.items()
    ]
    return (
        sales.withColumn("mask", mask_standard_tax_id(col("cpf_padronizado")))
        .select("cpf_padronizado", inline(array(*quasi_identifiers)))
        .groupBy("exposed", "published")
        .agg(
            count_distinct("cpf_padronizado").alias("students"),
            count("*").alias("sales"),
        )
        .groupBy("exposed", "students")
        .agg(count("*").alias("group_count"), F.sum("sales").alias("sale_count"))
    )
