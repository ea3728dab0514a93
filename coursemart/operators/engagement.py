"""Cleaning and deduplication of monthly engagement observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from coursemart.functions.dates import is_valid_month, to_month_index, to_year_month
from coursemart.functions.identifiers import standard_tax_id
from coursemart.functions.numbers import parse_metric
from coursemart.operators.as_of import as_of_join
from coursemart.operators.columns import (
    add_missing_columns,
    require_columns,
    with_columns_no_pushdown,
)
from coursemart.operators.joins import SaltedJoin
from coursemart.operators.versions import keep_latest
from coursemart.schemas import METRICS, STAGED_ENGAGEMENT, STUDENT_MONTH_KEY
from coursemart.session import checkpoint

REQUIRED = ("cpf_aluno", "mes_referencia")


def standardize_engagement(feed: DataFrame) -> DataFrame:
    """Standardize each observation's student id, month and metrics; other columns pass through.

    The month is truncated to seven characters but not validated: a malformed one just never joins.
    """
    feed = add_missing_columns(require_columns(feed, REQUIRED, "engagement"), METRICS)
    keyed_df = with_columns_no_pushdown(
        feed, {"cpf_padronizado": standard_tax_id(col("cpf_aluno"))}
    )
    metrics = {name: parse_metric(col(name)) for name in METRICS}
    return keyed_df.withColumns(
        {"mes_referencia": to_year_month(col("mes_referencia")), **metrics}
    )


def get_valid_observations(feed: DataFrame) -> DataFrame:
    """Return the standardized observations with a non-null student id and month."""
    return standardize_engagement(feed).dropna(subset=STUDENT_MONTH_KEY)


def get_latest_engagement(feed: DataFrame) -> DataFrame:
    """Return the latest observation per student and month, even if its metrics are null."""
    return keep_latest(
        get_valid_observations(feed).select(*STAGED_ENGAGEMENT.names), STUDENT_MONTH_KEY
    )


def with_engagement_on_arrival(sales: DataFrame, observations: DataFrame) -> DataFrame:
    """Add structs of the metrics ``known`` as of each sale's arrival and the ``final`` metrics."""
    return as_of_join(
        sales, observations, STUDENT_MONTH_KEY, "received_at", struct("seq", *METRICS)
    )


def get_discarded_observations(feed: DataFrame) -> DataFrame:
    """Return ``seq``, ``reason`` and ``kept_seq`` for each row `get_latest_engagement` drops."""
    observations_df = checkpoint(
        standardize_engagement(feed).select("seq", *STUDENT_MONTH_KEY)
    )
    latest_df = (
        observations_df.dropna()
        .groupBy(*STUDENT_MONTH_KEY)
        .agg(F.max("seq").alias("kept_seq"))
    )
    reason = (
        when(col("cpf_padronizado").isNull(), "bad_tax_id")
        .when(col("mes_referencia").isNull(), "no_month")
        .otherwise("superseded")
    )
    return (
        SaltedJoin.fitted_to(observations_df, STUDENT_MONTH_KEY)
        .join(observations_df, latest_df)
        .where(~col("seq").eqNullSafe(col("kept_seq")))
        .select("seq", reason.alias("reason"), "kept_seq")
    )


def filter_valid_months(engagement: DataFrame) -> DataFrame:
    """Keep rows with a valid month and add its numeric index as ``month_no``."""
    month = col("mes_referencia")
    return engagement.where(is_valid_month(month)).withColumn(
        "month_no", to_month_index(month)
    )


def filter_active_months(engagement: DataFrame) -> DataFrame:
    """Filter `get_latest_engagement` output to valid months with positive hours watched."""
    return filter_valid_months(engagement).where(col("horas_assistidas") > 0)
