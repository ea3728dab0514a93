"""Sales enrichment with engagement, location and holiday data, and taxpayer id masking."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
    year,
)

from coursemart.functions.dates import parse_iso_date
from coursemart.functions.identifiers import mask_standard_tax_id
from coursemart.functions.text import concat_matching_names
from coursemart.operators.joins import (
    SaltedJoin,
    fits_broadcast,
    join_lookup,
    select_most_used_entries,
)
from coursemart.schemas import LOCATION, METRICS, STUDENT_MONTH_KEY


def _sale_year() -> Column:
    return year("data_transacao").cast("long")


def select_lookup_keys(sales: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select each sale's postal code (``cep``) and year (``ano``) keys, plus ``extra_cols``."""
    return sales.select(
        col("cep_cobranca").alias("cep"), _sale_year().alias("ano"), *extra_cols
    )


def add_engagement(
    sales: DataFrame, engagement: DataFrame, by_student: SaltedJoin | None = None
) -> DataFrame:
    """Left join the metrics from ``engagement``, which must have one row per student and month.

    If ``engagement`` has an ``engagement_seq`` column, it is included for lineage.
    """
    by_student = by_student or SaltedJoin.fitted_to(sales, STUDENT_MONTH_KEY)
    lineage_cols = [name for name in engagement.columns if name == "engagement_seq"]
    return by_student.join(
        sales, engagement.select(*STUDENT_MONTH_KEY, *METRICS, *lineage_cols)
    )


def add_location(
    sales: DataFrame, postal_lookup: DataFrame, by_code: SaltedJoin | None = None
) -> DataFrame:
    """Left join the city, state and district on the billing postal code.

    The sales are shuffled only if the lookup is too large to broadcast.
    """
    locations_df = postal_lookup.select(col("cep").alias("cep_cobranca"), *LOCATION)
    if fits_broadcast(locations_df):
        return join_lookup(sales, broadcast(locations_df), ["cep_cobranca"])
    by_code = by_code or SaltedJoin.fitted_to(sales, ["cep_cobranca"])
    return by_code.join(sales, locations_df)


def merge_location(
    sales: DataFrame,
    small_lookup: DataFrame,
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply ``merge_fn`` to each location column and its lookup value or null, with no shuffle."""
    postal_code = col("cep").alias("cep_cobranca")
    locations_df = small_lookup.select(postal_code, struct(*LOCATION).alias("_at"))
    merged_cols = {name: merge_fn(col(name), col("_at")[name]) for name in LOCATION}
    joined_df = join_lookup(sales, broadcast(locations_df), ["cep_cobranca"])
    return joined_df.withColumns(merged_cols).drop("_at")


def build_holiday_calendar(holiday_lookup: DataFrame) -> DataFrame:
    """Return the distinct ``holidays`` for each year (``ano``), excluding dates from other years.

    Regardless of the lookup's contents, the result has at most 9,999 rows of at most 366 dates.
    """
    dates = transform("datas", lambda raw_date: parse_iso_date(raw_date.cast("string")))
    dates_in_year = F.filter(dates, lambda day: year(day) == col("ano"))
    return holiday_lookup.where(col("ano").between(1, 9999)).select(
        "ano", array_distinct(dates_in_year).alias("holidays")
    )


def add_holiday_flag(
    sales: DataFrame, holiday_lookup: DataFrame, flag_col: str = "venda_em_feriado"
) -> DataFrame:
    """Flag sales made on a holiday. The flag is null if the year is missing from the lookup."""
    calendar_df = broadcast(build_holiday_calendar(holiday_lookup))
    return (
        sales.join(calendar_df, year("data_transacao") == col("ano"), "left")
        .withColumn(flag_col, array_contains("holidays", col("data_transacao")))
        .drop("ano", "holidays")
    )


def mark_unresolved(
    sales: DataFrame, failed_codes: DataFrame, failed_years: DataFrame
) -> DataFrame:
    """Add ``unresolved``, which lists the columns whose key a lookup service failed to resolve."""
    codes_df = failed_codes.select(
        col("cep").alias("cep_cobranca"), lit(True).alias("_no_code")
    )
    years_df = failed_years.select(
        col("ano").alias("_year"), lit(True).alias("_no_year")
    )
    flagged_df = sales.withColumn("_year", _sale_year()).join(years_df, "_year", "left")
    unresolved_flags = {
        "data_transacao": col("_no_year"),
        "cep_cobranca": col("_no_code"),
    }
    return (
        join_lookup(flagged_df, codes_df, ["cep_cobranca"])
        .withColumn("unresolved", concat_matching_names(unresolved_flags))
        .drop("_year", "_no_year", "_no_code")
    )


def mask_and_add_timestamp(sales: DataFrame, run_instant: datetime) -> DataFrame:
    """Mask the taxpayer id and add the same processing timestamp to every row."""
    output_cols = {
        "cpf_aluno": mask_standard_tax_id(col("cpf_padronizado")),
        "data_processamento_utc": lit(run_instant),
    }
    return sales.withColumns(output_cols).drop("cpf_padronizado")


def build_salted_joins(sales: DataFrame) -> list[SaltedJoin]:
    """Build the student-month and postal code joins for materialized or checkpointed ``sales``."""
    return SaltedJoin.fitted_to_each(sales, STUDENT_MONTH_KEY, ["cep_cobranca"])


def enrich_sales(
    sales: DataFrame,
    engagement: DataFrame,
    postal_lookup: DataFrame,
    holiday_lookup: DataFrame,
    run_instant: datetime,
    joins: list[SaltedJoin] | None = None,
) -> DataFrame:
    """Build exactly one report row per cleaned sale. ``joins`` defaults to `build_salted_joins`.

    If the postal lookup is too large to broadcast, its most frequently used entries are broadcast
    instead. Only sales with other postal codes are then shuffled for the location join.
    """
    by_student, by_code = joins or build_salted_joins(sales)
    if fits_broadcast(postal_lookup):
        with_engagement_df = add_engagement(sales, engagement, by_student)
        enriched_df = add_location(with_engagement_df, postal_lookup, by_code)
    else:
        small_lookup_df = select_most_used_entries(
            postal_lookup, select_lookup_keys(sales), ["cep"]
        )
        codes_df = broadcast(small_lookup_df.select(col("cep").alias("cep_cobranca")))
        frequent_df, rare_df = (
            sales.join(codes_df, "cep_cobranca", how)
            for how in ("left_semi", "left_anti")
        )
        rare_df = add_location(rare_df, postal_lookup, by_code)
        combined_df = rare_df.unionByName(frequent_df, allowMissingColumns=True)
        enriched_df = merge_location(
            add_engagement(combined_df, engagement, by_student),
            small_lookup_df,
            coalesce,
        )
    return mask_and_add_timestamp(
        add_holiday_flag(enriched_df, holiday_lookup), run_instant
    )
