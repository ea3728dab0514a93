"""K-anonymous sales totals for external publication."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coursemart.functions.numbers import total
from coursemart.operators.joins import SaltedJoin
from coursemart.session import materialize_as_parquet

GROUPING_COLUMNS = ("mes_referencia", "curso", "uf", "cidade", "bairro")


def generalize_small_groups(
    facts: DataFrame, min_students: int, group_columns: Sequence[str] = GROUPING_COLUMNS
) -> tuple[DataFrame, int]:
    """Return totals for groups with at least ``min_students``, and the suppressed sale count.

    Sales are first grouped by all ``group_columns``. Undersized groups are repeatedly regrouped
    without the last column, so each sale is counted in at most one group. Rows are pre-aggregated
    by group and student to avoid skew from high-volume resellers.
    """
    sum_exprs = (
        F.sum("sale_count").alias("sale_count"),
        total("revenue").alias("revenue"),
    )
    remaining = facts.withColumns({"sale_count": lit(1), "revenue": col("valor")})
    level_totals = []
    for depth in range(len(group_columns), 0, -1):
        keys = list(group_columns[:depth])
        student_totals = materialize_as_parquet(
            remaining.groupBy(*keys, "cpf_aluno").agg(*sum_exprs)
        )
        groups = student_totals.groupBy(*keys).agg(
            count("cpf_aluno").alias("students"), *sum_exprs
        )
        is_k_anonymous = col("students") >= min_students
        generalized_columns = {
            name: lit(None).cast("string") for name in group_columns[depth:]
        }
        level_totals.append(
            groups.where(is_k_anonymous)
            .withColumns(generalized_columns | {"detail_level": lit(keys[-1])})
            .select("detail_level", *group_columns, "students", "sale_count", "revenue")
        )
        small_groups = groups.where(~is_k_anonymous).select(*keys)
        group_join = SaltedJoin.fitted_to(student_totals, keys)
        remaining = group_join.join(
            student_totals, small_groups, "left_semi", row_id="cpf_aluno"
        )
    return (
        reduce(DataFrame.union, level_totals),
        remaining.agg(F.sum("sale_count")).first()[0] or 0,
    )
