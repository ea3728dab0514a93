"""Predict student dropout and repurchase.

Both models are logistic regressions on a student's monthly activity. Sales are pre-aggregated by
month, so each student has at most one row per month, even for high-volume buyers such as resellers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    log1p,
    when,
)

from coursemart.functions.dates import to_month_index
from coursemart.models.scoring import feature_vector, train_and_score, new_model_folder
from coursemart.operators.engagement import filter_active_months
from coursemart.plans.cleaning import clean_engagement, read_current_sales
from coursemart.schemas import STUDENT_ID, STUDENT_MONTH_KEY
from coursemart.session import checkpoint

_MAX_HOURS_PER_MONTH = 744.0
_MONTHS_PER_QUARTER = 3
_TRAINING_QUARTERS = 2


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def build_monthly_activity(sales: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return ``purchases``, ``hours`` and ``percent`` for each month a student bought or studied.

    Out-of-range hours are clipped and out-of-range percentages nulled to avoid distorting a model.
    """
    percent = col("percentual_conclusao")
    active_months = filter_active_months(engagement).select(
        *STUDENT_MONTH_KEY,
        least("horas_assistidas", lit(_MAX_HOURS_PER_MONTH)).alias("hours"),
        when(percent.between(0, 100), percent).alias("percent"),
    )
    return (
        sales.groupBy(*STUDENT_MONTH_KEY)
        .agg(count("*").alias("purchases"))
        .join(active_months, list(STUDENT_MONTH_KEY), "full")
        .fillna(0, ["purchases", "hours"])
        .withColumn("month_no", to_month_index(col("mes_referencia")))
    )


def build_dropout_examples(activity: DataFrame) -> DataFrame:
    """Build point-in-time ``features`` and a ``dropped_out`` label for each study month."""
    student_window = Window.partitionBy(STUDENT_ID).orderBy("month_no")
    cumulative_window = student_window.rangeBetween(Window.unboundedPreceding, 0)
    is_active = col("hours") > 0
    log_hours = log1p("hours")
    features = [
        log_hours,
        col("percent") / 100,
        col("percent").isNull(),
        F.max(log_hours).over(student_window.rangeBetween(-1, -1)),
        avg(when(is_active, log_hours)).over(cumulative_window),
        log1p(count_if(is_active).over(cumulative_window)),
        log1p("purchases"),
        log1p(F.sum("purchases").over(cumulative_window)),
    ]
    dropped_out = count_if(is_active).over(student_window.rangeBetween(1, 1)) == 0
    return (
        activity.select("*", feature_vector(features), dropped_out.alias("dropped_out"))
        .where(is_active)
        .select(*STUDENT_MONTH_KEY, "month_no", "features", "dropped_out")
    )


def build_repurchase_examples(activity: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Build pre-cutoff ``features`` and a ``bought_again`` label per buyer and ``cutoff`` month."""
    months_ago = col("cutoff") - col("month_no")
    purchases = col("purchases")
    hours = col("hours")
    before_cutoff = months_ago > 0

    def log_sum(value: Column, condition: Column) -> Column:
        return log1p(F.sum(when(condition, value)))

    def recency(condition: Column) -> Column:
        return 1 / F.min(when(before_cutoff & condition, months_ago))

    tenure = F.max(months_ago)
    features = [
        log_sum(purchases, before_cutoff),
        log_sum(purchases, months_ago.between(1, _MONTHS_PER_QUARTER)),
        log_sum(hours, before_cutoff),
        log_sum(hours, months_ago.between(1, _MONTHS_PER_QUARTER)),
        log_sum(hours, months_ago == 1),
        recency(purchases > 0),
        recency(hours > 0),
        log(tenure),
    ]
    return (
        activity.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy(STUDENT_ID, "cutoff")
        .agg(
            feature_vector(features),
            bool_or((purchases > 0) & before_cutoff).alias("is_buyer"),
            bool_or(
                (purchases > 0) & months_ago.between(1 - _MONTHS_PER_QUARTER, 0)
            ).alias("bought_again"),
        )
        .where("is_buyer")
        .drop("is_buyer")
    )


def _read_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_activity(
        read_current_sales(spark, data_dir), clean_engagement(spark, data_dir)
    )


def predict_dropout(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_month: date = date(2024, 7, 1),
    last_month: date = date(2024, 11, 1),
) -> DataFrame:
    """Predict the ``risk`` of not studying the next month, for each study month in the range.

    The model is trained on study months before ``first_month``.
    """
    examples = checkpoint(
        build_dropout_examples(_read_monthly_activity(spark, data_dir))
    )
    month = col("month_no")
    return train_and_score(
        examples.where(month < _month_index(first_month)),
        examples.where(
            month.between(_month_index(first_month), _month_index(last_month))
        ),
        outcome="dropped_out",
        score="risk",
        folder=new_model_folder(spark, "dropout", work_dir),
    ).select(*STUDENT_MONTH_KEY, "dropped_out", "risk")


def predict_repurchase(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_month: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict each existing buyer's ``chance`` of buying in the quarter from ``first_month``.

    The model is trained on outcomes from the two preceding quarters.
    """
    cutoff = _month_index(first_month)
    cutoffs = [
        cutoff - lag * _MONTHS_PER_QUARTER for lag in range(_TRAINING_QUARTERS + 1)
    ]
    examples = checkpoint(
        build_repurchase_examples(_read_monthly_activity(spark, data_dir), cutoffs)
    )
    return train_and_score(
        examples.where(col("cutoff") < cutoff),
        examples.where(col("cutoff") == cutoff),
        outcome="bought_again",
        score="chance",
        folder=new_model_folder(spark, "repurchase", work_dir),
    ).select(STUDENT_ID, "bought_again", "chance")
