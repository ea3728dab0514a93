"""Revenue reports on the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    grouping,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from coursemart.functions.numbers import safe_divide, total
from coursemart.operators.enrichment import add_holiday_flag
from coursemart.operators.joins import SaltedJoin, join_lookup
from coursemart.operators.medians import compute_medians
from coursemart.session import materialize_as_parquet


def aggregate_by_month_and_course(facts: DataFrame) -> DataFrame:
    """Compute sale count, revenue, average amount and monthly revenue share by month and course."""
    course_totals = materialize_as_parquet(
        facts.groupBy("mes_referencia", "curso").agg(
            count("*").alias("sale_count"),
            count("valor").alias("priced_count"),
            total("valor").alias("revenue"),
        )
    )
    # Course names are free text, so their cardinality is too high for a window partitioned by month.
    monthly_totals = course_totals.groupBy("mes_referencia").agg(
        total("revenue").alias("month_revenue")
    )
    month_join = SaltedJoin.fitted_to(course_totals, ["mes_referencia"])
    return month_join.join(course_totals, monthly_totals, row_id="curso").select(
        *course_totals.columns,
        safe_divide(col("revenue"), col("priced_count")).alias("average_valor"),
        safe_divide(col("revenue"), col("month_revenue")).alias("month_share"),
    )


def aggregate_by_location(facts: DataFrame) -> DataFrame:
    """Roll up sales, revenue and distinct postal codes by district, city, state and grand total."""
    geo_columns = ("uf", "cidade", "bairro")
    levels_finest_first = (
        when(grouping(name) == 0, name) for name in reversed(geo_columns)
    )
    geo_level = coalesce(*levels_finest_first, lit("total"))
    return (
        facts.groupBy(*geo_columns, "cep_cobranca")
        .agg(count("*").alias("sales"), F.sum("valor").alias("valor"))
        .rollup(*geo_columns)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("sales").alias("sale_count"),
            total("valor").alias("revenue"),
            count_distinct("cep_cobranca").alias("postal_codes"),
        )
        .select("geo_level", *geo_columns, "sale_count", "revenue", "postal_codes")
    )


def compute_holiday_effect(facts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare average holiday and non-holiday daily sales per state, using the holiday lookup."""
    is_holiday = col("is_holiday")
    date_range = facts.agg(
        sequence(F.min("data_transacao"), F.max("data_transacao")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("data_transacao"))
    count_exprs = (
        count_if(is_holiday).alias("holiday_days"),
        count_if(~is_holiday).alias("other_days"),
    )
    day_counts = add_holiday_flag(calendar, holidays, "is_holiday").agg(
        struct(*count_exprs)
    )
    daily_sales = facts.groupBy("uf", "data_transacao").count()
    holiday_avg = safe_divide(col("holiday_sales"), col("holiday_days"))
    non_holiday_avg = safe_divide(col("other_sales"), col("other_days"))
    return (
        add_holiday_flag(daily_sales, holidays, "is_holiday")
        .dropna(subset="is_holiday")
        .groupBy("uf")
        .agg(
            F.sum(when(is_holiday, col("count")).otherwise(0)).alias("holiday_sales"),
            F.sum(when(is_holiday, 0).otherwise(col("count"))).alias("other_sales"),
        )
        .withColumn("days", day_counts.scalar())
        .select("uf", "days.*", "holiday_sales", "other_sales")
        .withColumn("uplift", safe_divide(holiday_avg, non_holiday_avg))
    )


def rank_top_courses(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` courses by revenue per state and year, breaking ties by ascending name."""
    # Spark applies the rank limit in every task before the window's shuffle.
    rank_window = Window.partitionBy("ano", "uf").orderBy(desc("revenue"), "curso")
    return (
        facts.where(
            "data_transacao IS NOT NULL AND uf IS NOT NULL AND curso IS NOT NULL"
        )
        .where(col("valor").isNotNull())
        .groupBy(year("data_transacao").alias("ano"), "uf", "curso")
        .agg(total("valor").alias("revenue"), count("*").alias("sale_count"))
        .withColumn("course_rank", row_number().over(rank_window))
        .where(col("course_rank") <= top_n)
        .select("ano", "uf", "course_rank", "curso", "revenue", "sale_count")
    )


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per state, with rolling 7-day and month-to-date totals.

    The windows run over one row per state and day, so the date range bounds the partition size.
    """
    sale_date = col("data_transacao")
    next_sale_date = lead(sale_date).over(Window.partitionBy("uf").orderBy(sale_date))
    expanded_days = (
        facts.where(sale_date.isNotNull())
        .groupBy("uf", sale_date)
        .agg(count("*").alias("sales"), total("valor").alias("valor"))
        .withColumn("until", coalesce(date_sub(next_sale_date, 1), sale_date))
        .withColumn("sale_day", explode(sequence(sale_date, "until")))
    )
    has_sales = col("sale_day") == sale_date
    daily_totals = expanded_days.select(
        "uf",
        "sale_day",
        when(has_sales, col("sales")).otherwise(0).alias("sale_count"),
        when(has_sales, col("valor")).otherwise(0).alias("revenue"),
    )
    week_window = (
        Window.partitionBy("uf").orderBy("sale_day").rowsBetween(-6, Window.currentRow)
    )
    month_window = Window.partitionBy("uf", trunc("sale_day", "month")).orderBy(
        "sale_day"
    )
    return daily_totals.withColumns(
        {
            "week_revenue": F.sum("revenue").over(week_window),
            "month_to_date": F.sum("revenue").over(month_window),
        }
    )


def aggregate_engagement_by_course(facts: DataFrame) -> DataFrame:
    """Aggregate purchase-month engagement and revenue from inactive buyers by course."""
    hours = col("horas_assistidas")
    course_metrics = facts.groupBy("curso").agg(
        count("*").alias("sale_count"),
        count(hours).alias("measured_count"),
        safe_divide(F.sum(hours), count(hours)).alias("mean_hours"),
        total(when(hours.isNull() | (hours <= 0), col("valor"))).alias("idle_revenue"),
    )
    median = (col("lower_median") + col("upper_median")) / 2
    completion_medians = compute_medians(facts, ["curso"], "percentual_conclusao")
    return join_lookup(course_metrics, completion_medians, ["curso"]).select(
        "curso",
        "sale_count",
        "measured_count",
        "mean_hours",
        median.cast("double").alias("median_completion"),
        "idle_revenue",
    )
