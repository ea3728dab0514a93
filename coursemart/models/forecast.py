"""Forecast daily sales per state.

Daily sales in most states are too sparse to model individually. A single Poisson regression fits
weekday, month, holiday and trend effects to the national series, and the forecast is allocated by
each state's share of sales. Both use the full history with exponentially decaying weights. Facts
are pre-aggregated by state and day, so downstream row counts are bounded by the calendar.
"""

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from coursemart.functions.numbers import safe_divide
from coursemart.models.scoring import (
    feature_vector,
    new_model_folder,
    record_evaluation,
)
from coursemart.operators.enrichment import add_holiday_flag
from coursemart.session import checkpoint
from coursemart.sources.tables import read_table

_DAYS_PER_YEAR = 365
_BASELINE_DAYS = 28
# Longer gaps (e.g. caused by a mistyped year) are treated as missing data rather than zero demand.
_MAX_GAP_DAYS = 28
_SHARE_HALF_LIFE_DAYS = _DAYS_PER_YEAR
_SEASONALITY_HALF_LIFE_DAYS = 2 * _DAYS_PER_YEAR
_REG_PARAM = 0.01


def forecast_sales_by_state(
    facts: DataFrame, holidays: DataFrame, start: date, days: int
) -> DataFrame:
    """Return ``actual_sales``, ``baseline`` and ``forecast`` per state for ``days`` from ``start``.

    Training uses only sales before ``start``. The baseline is the daily mean of the preceding four
    weeks.
    """
    day = col("data_transacao")
    sales = col("count")
    daily_sales = checkpoint(
        facts.where(col("uf").isNotNull() & day.isNotNull()).groupBy("uf", day).count()
    )
    history = daily_sales.where(day < start)
    days_ago = datediff(lit(start), day)
    weighted_sales = F.sum(sales * _recency_weight(start, _SHARE_HALF_LIFE_DAYS))
    recent_sales = F.sum(when(days_ago <= _BASELINE_DAYS, sales).otherwise(0))
    end = start + timedelta(days - 1)
    state_shares = (
        history.groupBy("uf")
        .agg(
            weighted_sales.alias("weighted"),
            (recent_sales / _BASELINE_DAYS).alias("baseline"),
        )
        .withColumn(
            "share", safe_divide(col("weighted"), history.agg(weighted_sales).scalar())
        )
        .withColumn("data_transacao", explode(sequence(lit(start), lit(end))))
    )
    return (
        state_shares.join(
            _forecast_national_sales(history, holidays, start, end), "data_transacao"
        )
        .join(daily_sales, ["uf", "data_transacao"], "left")
        .select(
            "uf",
            day.alias("sale_day"),
            zeroifnull(sales).alias("actual_sales"),
            "baseline",
            zeroifnull(col("share") * col("national")).alias("forecast"),
        )
    )


def _recency_weight(start: date, half_life_days: int) -> Column:
    return F.pow(0.5, datediff(lit(start), "data_transacao") / half_life_days)


def _forecast_national_sales(
    history: DataFrame, holidays: DataFrame, start: date, end: date
) -> DataFrame:
    day = col("data_transacao")
    national_sales = history.groupBy(day).agg(F.sum("count").alias("sales"))

    def fill_date_gap(sale_date: Column, index: Column) -> Column:
        next_date = coalesce(get("days", index + 1), lit(start))
        is_short_gap = datediff(next_date, sale_date) <= _MAX_GAP_DAYS
        return sequence(
            sale_date, when(is_short_gap, date_sub(next_date, 1)).otherwise(sale_date)
        )

    history_dates = flatten(transform("days", fill_date_gap))
    forecast_dates = when(size("days") > 0, sequence(lit(start), lit(end)))
    calendar = national_sales.agg(sort_array(collect_list(day)).alias("days")).select(
        explode(concat(history_dates, forecast_dates)).alias("data_transacao")
    )
    features = [
        datediff(day, lit(start)) / _DAYS_PER_YEAR,
        col("is_holiday"),
        *(F.weekday(day) == weekday for weekday in range(7)),
        *(F.month(day) == month for month in range(1, 13)),
    ]
    series = checkpoint(
        add_holiday_flag(calendar, holidays, "is_holiday")
        .join(national_sales, "data_transacao", "left")
        .select(day, feature_vector(features), zeroifnull("sales").alias("label"))
        .withColumn("weight", _recency_weight(start, _SEASONALITY_HALF_LIFE_DAYS))
    )
    if series.isEmpty():
        return series.select(day, lit(0.0).alias("national"))
    regression = GeneralizedLinearRegression(
        family="poisson",
        regParam=_REG_PARAM,
        tol=1e-3,
        weightCol="weight",
        predictionCol="national",
    )
    model = regression.fit(series.where(day < start))
    return model.transform(series.where(day >= start)).select(day, "national")


def forecast_daily_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: date = date(2022, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Run `forecast_sales_by_state` on the fact table.

    Records the total absolute error of both the forecast and the baseline.
    """
    facts = read_table(spark, data_dir, "fato_vendas")
    holidays = read_table(spark, data_dir, "holiday_cache")
    forecast = checkpoint(forecast_sales_by_state(facts, holidays, start, days))
    errors = (
        F.sum(F.abs(col("actual_sales") - col(name))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    folder = new_model_folder(spark, "forecast", work_dir)
    record_evaluation(spark, folder, forecast.agg(*errors).first().asDict())
    return forecast
