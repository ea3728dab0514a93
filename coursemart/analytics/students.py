"""Student purchase and engagement analytics.

Cleaned engagement has one row per student and month, so the number of months bounds each student's
window partition. Sales per student are unbounded because a reseller buys under a single tax ID.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from coursemart.functions.dates import is_valid_month, to_month_index, to_year_month
from coursemart.functions.numbers import safe_divide, total
from coursemart.operators.as_of import as_of_join
from coursemart.operators.engagement import filter_valid_months, filter_active_months
from coursemart.operators.joins import SaltedJoin
from coursemart.operators.sequences import Sequences
from coursemart.schemas import METRICS, STUDENT_ID, STUDENT_MONTH_KEY
from coursemart.session import checkpoint


def compute_join_coverage(sales: DataFrame, observations: DataFrame) -> DataFrame:
    """Count matched and unmatched students and sales in the engagement join, by month string."""
    sale_keys = sales.select(*STUDENT_MONTH_KEY, lit(True).alias("is_sale"))
    engagement_keys = observations.select(
        *STUDENT_MONTH_KEY, lit(False).alias("is_sale")
    )
    has_sales = col("sales") > 0
    has_engagement = col("studied")
    return (
        sale_keys.union(engagement_keys)
        .groupBy(*STUDENT_MONTH_KEY)
        .agg(
            count_if("is_sale").alias("sales"),
            bool_or(~col("is_sale")).alias("studied"),
        )
        .groupBy("mes_referencia")
        .agg(
            is_valid_month(col("mes_referencia")).alias("well_formed"),
            count_if(has_sales & has_engagement).alias("matched_students"),
            count_if(~has_engagement).alias("sales_only_students"),
            count_if(~has_sales).alias("engagement_only_students"),
            F.sum("sales").alias("sale_count"),
            F.sum(when(has_engagement, col("sales")).otherwise(0)).alias(
                "matched_sales"
            ),
        )
    )


def join_latest_engagement(sales: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each sale to the student's latest engagement in or before the sale month."""
    sale_months = sales.select(
        "id_transacao",
        STUDENT_ID,
        "seq",
        to_month_index(col("mes_referencia")).alias("month_no"),
    )
    state = struct("month_no", "seq", "mes_referencia", *METRICS)
    return as_of_join(
        sale_months, filter_valid_months(observations), [STUDENT_ID], "month_no", state
    ).select(
        "id_transacao",
        col("known.mes_referencia").alias("engagement_month"),
        (col("month_no") - col("known.month_no")).alias("months_back"),
        *(f"known.{metric}" for metric in METRICS),
    )


def compute_lifetime_metrics(sales: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return one row of lifetime metrics per student with purchases or study activity."""
    purchase_metrics = sales.groupBy(STUDENT_ID).agg(
        count("*").alias("sale_count"),
        count_distinct("curso").alias("course_count"),
        total("valor").alias("total_spent"),
        F.min("data_transacao").alias("first_sale"),
        F.max("data_transacao").alias("last_sale"),
    )
    engagement_metrics = (
        filter_active_months(engagement)
        .groupBy(STUDENT_ID)
        .agg(
            count("*").alias("study_months"),
            F.sum("horas_assistidas").alias("total_hours"),
            F.max("mes_referencia").alias("last_study_month"),
        )
    )
    return purchase_metrics.join(engagement_metrics, STUDENT_ID, "full").fillna(0)


def compute_cohort_retention(sales: DataFrame, engagement: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase cohort that is active 0, 1, 2, ... months later."""
    cohorts = checkpoint(
        sales.groupBy(STUDENT_ID).agg(
            to_year_month(F.min("data_transacao")).alias("cohort_month")
        )
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        filter_active_months(engagement)
        .join(cohorts, STUDENT_ID)
        .withColumn(
            "months_since", col("month_no") - to_month_index(col("cohort_month"))
        )
        .where(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_students"))
        .join(cohort_sizes, "cohort_month")
        .withColumn(
            "retention", safe_divide(col("active_students"), col("cohort_size"))
        )
    )


def find_study_streaks(engagement: DataFrame) -> DataFrame:
    """Find each student's streaks of consecutive active months and the gap before each streak."""
    student_window = Window.partitionBy(STUDENT_ID).orderBy("month_no")
    # Gaps and islands: month minus row number is constant in a streak and grows by each gap's length.
    streak_id = col("run")
    gap_months = streak_id - lag(streak_id).over(
        Window.partitionBy(STUDENT_ID).orderBy(streak_id)
    )
    return (
        filter_active_months(engagement)
        .withColumn("run", col("month_no") - row_number().over(student_window))
        .groupBy(STUDENT_ID, streak_id)
        .agg(
            F.min("mes_referencia").alias("first_month"),
            F.max("mes_referencia").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("horas_assistidas").alias("total_hours"),
        )
        .withColumn("pause_before", gap_months)
        .drop("run")
    )


def compute_course_transitions(sales: DataFrame) -> DataFrame:
    """Compute the frequency and mean interval for each pair of consecutively purchased courses."""
    order_columns = ["data_transacao", "id_transacao"]
    purchases = sales.select(STUDENT_ID, *order_columns, "curso").dropna(subset="curso")
    sequences = Sequences.of(purchases, [STUDENT_ID], order_columns).with_previous(
        "last", ["curso", "data_transacao"]
    )
    transitions = checkpoint(
        sequences.rows()
        .where(col("last").isNotNull())
        .groupBy(
            col("last.curso").alias("from_course"), col("curso").alias("to_course")
        )
        .agg(
            count("*").alias("step_count"),
            count_distinct(STUDENT_ID).alias("students"),
            avg(datediff("data_transacao", "last.data_transacao")).alias("mean_days"),
        )
    )
    outgoing_counts = transitions.groupBy("from_course").agg(
        F.sum("step_count").alias("departures")
    )
    course_join = SaltedJoin.fitted_to(transitions, ["from_course"])
    return course_join.join(transitions, outgoing_counts, row_id="to_course").select(
        *transitions.columns,
        safe_divide(col("step_count"), col("departures")).alias("next_share"),
    )
