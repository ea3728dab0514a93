"""Impute completion percentage from hours watched.

The model fits an isotonic regression to the median percentage in narrow bins of hours, and
interpolates between bins. Medians minimize absolute error and are robust to outliers.
"""

from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log1p,
    percentile_approx,
    when,
)

from coursemart.functions.numbers import safe_divide
from coursemart.models.scoring import new_model_folder, record_evaluation
from coursemart.operators.engagement import filter_valid_months
from coursemart.plans.cleaning import clean_engagement
from coursemart.schemas import STUDENT_MONTH_KEY
from coursemart.session import checkpoint

# On the log scale used here, all finite doubles fit in about 7,100 bins of this width.
_BIN_WIDTH = 0.1
_FALLBACK_PERCENT = 50.0


def impute_percent(
    engagement: DataFrame, held_out_from: date, folder: str
) -> DataFrame:
    """Return the ``observed``, ``predicted`` and ``completed`` percent for months with known hours.

    Months from ``held_out_from`` onward form the holdout set; its metrics are saved to ``folder``.
    """
    percent = col("percentual_conclusao")
    observed = col("observed")
    examples = checkpoint(
        filter_valid_months(engagement)
        .where(col("horas_assistidas") >= 0)
        .select(
            *STUDENT_MONTH_KEY,
            log1p("horas_assistidas").alias("effort"),
            when(percent.between(0, 100), percent).alias("observed"),
        )
    )
    is_training = col("mes_referencia") < f"{held_out_from:%Y-%m}"
    bins = checkpoint(
        examples.where(is_training & observed.isNotNull())
        .groupBy(ceil(col("effort") / _BIN_WIDTH).alias("band"))
        .agg(
            avg("effort").alias("effort"),
            percentile_approx(observed, 0.5).alias("median"),
            F.sum(observed).alias("sum"),
            count("*").alias("rows"),
        )
    )
    imputed = _with_prediction(examples, bins).select(
        *STUDENT_MONTH_KEY,
        observed,
        "predicted",
        coalesce(observed, "predicted").alias("completed"),
    )
    training_mean = bins.agg(safe_divide(F.sum("sum"), F.sum("rows"))).scalar()
    errors = imputed.where(~is_training).agg(
        avg(F.abs(observed - col("predicted"))).alias("mean_error"),
        avg(F.abs(observed - training_mean)).alias("mean_error_of_average"),
    )
    record_evaluation(examples.sparkSession, folder, errors.first().asDict())
    return imputed


def _with_prediction(examples: DataFrame, bins: DataFrame) -> DataFrame:
    if bins.isEmpty():
        return examples.withColumn("predicted", lit(_FALLBACK_PERCENT))
    regression = IsotonicRegression(
        featuresCol="effort",
        labelCol="median",
        weightCol="rows",
        predictionCol="predicted",
    )
    return regression.fit(bins).transform(examples)


def impute_completion(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    held_out_from: date = date(2024, 10, 1),
) -> DataFrame:
    """Run `impute_percent` on the cleaned engagement feed."""
    folder = new_model_folder(spark, "completion", work_dir)
    return impute_percent(clean_engagement(spark, data_dir), held_out_from, folder)
