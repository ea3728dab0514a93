"""Data quality and PII checks for a published sales table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from coursemart.errors import AuditError
from coursemart.functions.identifiers import (
    count_unmasked_tax_ids,
    is_masked,
    redact_tax_ids,
)
from coursemart.operators.enrichment import add_holiday_flag
from coursemart.schemas import FREE_TEXT

FORBIDDEN_COLUMN = "nome_aluno"


def has_unmasked_tax_id() -> Column:
    """Return whether a row's ``cpf_aluno`` is present and not properly masked."""
    return ~is_masked(col("cpf_aluno"))


def audit(table: DataFrame) -> DataFrame:
    """Evaluate all audit rules in a single pass over ``table`` and return one row per rule.

    The rules, in order: sale ids are unique and not null, there is no student name column,
    and every taxpayer id is masked. ``first_failure`` flags the first rule that fails.
    """
    counts_df = table.agg(
        F.count("*").alias("total_rows"),
        count_distinct("id_transacao").alias("distinct_ids"),
        count_if(has_unmasked_tax_id()).alias("exposed"),
    )
    violations = {
        "unique_id": col("total_rows") - col("distinct_ids"),
        "no_name_column": lit(FORBIDDEN_COLUMN in table.columns).cast("long"),
        "masked_tax_id": col("exposed"),
    }
    first_failed = coalesce(
        *(when(count > 0, rule) for rule, count in violations.items())
    )
    results = [
        struct(
            lit(rule).alias("rule_name"),
            count.alias("violations"),
            (count == 0).alias("passed"),
            first_failed.eqNullSafe(rule).alias("first_failure"),
        )
        for rule, count in violations.items()
    ]
    return counts_df.select(inline(array(*results)), "total_rows", "distinct_ids")


def get_first_failed_rule(results: Iterable[Row]) -> Row | None:
    """Return the audit result of the first failed rule, or None if all rules passed."""
    return next((result for result in results if result.first_failure), None)


def require_audit_passed(table: DataFrame) -> None:
    """Audit ``table`` and raise `AuditError` for the first failed rule."""
    failure = get_first_failed_rule(audit(table).collect())
    if failure:
        raise AuditError(
            f"Rule {failure.rule_name} has {failure.violations} violations"
        )


def find_leaked_tax_ids(facts: DataFrame) -> DataFrame:
    """Return ``column_name``, ``hits`` and ``redacted`` for free text with unmasked tax ids."""
    text = col("text")
    return (
        facts.unpivot("id_transacao", list(FREE_TEXT), "column_name", "text")
        .withColumn("hits", count_unmasked_tax_ids(text))
        .where(col("hits") > 0)
        .withColumn("redacted", redact_tax_ids(text))
        .drop("text")
    )


def find_incorrect_holiday_flags(
    facts: DataFrame, holiday_lookup: DataFrame
) -> DataFrame:
    """Return sales in known years with a null or wrong holiday flag, adding ``correct_flag``."""
    expected_flag = col("correct_flag")
    return add_holiday_flag(facts, holiday_lookup, "correct_flag").where(
        expected_flag.isNotNull() & ~expected_flag.eqNullSafe(col("venda_em_feriado"))
    )
