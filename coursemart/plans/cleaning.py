"""Per-field and end-to-end cleaning of both feeds, with reports on the dropped records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, datediff, when

from coursemart.functions import dates, identifiers
from coursemart.functions.free_dates import parse_free_form_date
from coursemart.functions.numbers import parse_amount
from coursemart.functions.text import digits_of
from coursemart.operators import sales
from coursemart.operators.columns import rename_aliases, with_columns_no_pushdown
from coursemart.operators.engagement import (
    get_discarded_observations,
    get_latest_engagement,
)
from coursemart.operators.versions import keep_latest
from coursemart.schemas import SALE_KEY
from coursemart.session import (
    materialize_as_parquet,
    new_work_folder,
    observe_aggregate,
)
from coursemart.sources.published import publish
from coursemart.sources.tables import read_feed

log = logging.getLogger(__name__)

_SALE_COLUMNS = (
    "cpf_padronizado",
    "data_transacao",
    "mes_referencia",
    "valor",
    "curso",
    "cep_cobranca",
)


def _read_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "transaction_feed")


def standardize_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's tax ID in digits-only, standardized and masked form."""
    raw_tax_id = col("cpf_aluno")
    standardized_df = _read_sales_feed(spark, data_dir).select(
        "seq",
        digits_of(raw_tax_id).alias("digits"),
        identifiers.standard_tax_id(raw_tax_id).alias("cpf_padronizado"),
    )
    masked_tax_id = identifiers.mask_standard_tax_id(col("cpf_padronizado"))
    return standardized_df.withColumn("cpf_mascarado", masked_tax_id)


def standardize_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's eight-digit postal code and the ``treatment`` applied to it."""
    raw_postal_code = col("cep_cobranca")
    return _read_sales_feed(spark, data_dir).select(
        "seq",
        identifiers.standard_postal_code(raw_postal_code).alias("cep_cobranca"),
        identifiers.postal_code_treatment(raw_postal_code).alias("treatment"),
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's date, month and matching parse mode (strict, loose or none)."""
    raw_date = col("data_transacao")
    strict_date = col("strict")
    parsed_date = col("date")
    parse_mode = (
        when(strict_date.isNotNull(), "strict")
        .when(parsed_date.isNotNull(), "loose")
        .otherwise("none")
    )
    return (
        _read_sales_feed(spark, data_dir)
        .withColumn("strict", dates.parse_strict_date(raw_date))
        .withColumn(
            "date",
            coalesce(
                strict_date, dates.parse_by_formats(raw_date, dates.LENIENT_FORMATS)
            ),
        )
        .select(
            "seq",
            parsed_date.alias("data_transacao"),
            dates.to_year_month(parsed_date).alias("mes_referencia"),
            parse_mode.alias("reading"),
        )
    )


def recover_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a date for each sale whose date matches no known format; null if unrecoverable.

    ``days_before_arrival`` helps reviewers verify a suggestion: most sales arrive the next day.
    """
    raw_date = col("data_transacao")
    unparsed_df = _read_sales_feed(spark, data_dir).where(
        raw_date.isNotNull() & dates.parse_date(raw_date).isNull()
    )
    recovered_date = col("recovered")
    return with_columns_no_pushdown(
        unparsed_df, {"recovered": parse_free_form_date(raw_date)}
    ).select(
        "seq",
        raw_date.alias("raw_text"),
        recovered_date.alias("data_transacao"),
        dates.to_year_month(recovered_date).alias("mes_referencia"),
        datediff(dates.to_utc_date(col("received_at")), recovered_date).alias(
            "days_before_arrival"
        ),
    )


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's amount as an exact decimal."""
    raw_df = rename_aliases(_read_sales_feed(spark, data_dir), sales.ALIASES)
    return raw_df.select("seq", parse_amount(col("valor")).alias("valor"))


def sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records of the sales feed, including all versions of each sale."""
    return sales.clean_sales(_read_sales_feed(spark, data_dir))


def read_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per sale from `sale_records`, as the input for feed reports."""
    return keep_latest(sale_records(spark, data_dir), SALE_KEY)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rows of `sale_records` in one pass and log the number of invalid rows."""
    validated_df = sales.validate_sales(_read_sales_feed(spark, data_dir)).drop("raw")
    validated_df, get_invalid_count = observe_aggregate(
        validated_df, count_if(col("bad_fields") != "")
    )
    columns = ("seq", "delivery_id", "received_at", "id_transacao", *_SALE_COLUMNS)
    cleaned_df = materialize_as_parquet(
        sales.filter_valid_sales(validated_df).select(*columns)
    )
    invalid_count = get_invalid_count()
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "%d invalid sales",
        invalid_count,
    )
    return cleaned_df


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each sale and the number of times it was sent."""
    latest_df = sales.get_latest_sales(sale_records(spark, data_dir))
    return latest_df.select(
        "id_transacao", "seq", "received_at", *_SALE_COLUMNS, "times_sent"
    )


def invalid_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid sales, with their raw values and ``bad_fields``."""
    validated_df = sales.validate_sales(_read_sales_feed(spark, data_dir))
    invalid_df = validated_df.where(col("bad_fields") != "").select(
        "seq",
        "delivery_id",
        *(f"raw.{field}" for field in sales.ESSENTIAL),
        "bad_fields",
    )
    output_dir = work_dir or new_work_folder(spark, "invalid-sales")
    return publish(invalid_df, f"{output_dir}/invalid_sales")


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error counts and acceptance status per delivery; enforce with `require_accepted`."""
    return sales.validate_deliveries(
        sales.validate_sales(_read_sales_feed(spark, data_dir))
    )


def clean_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each student and month, with numeric metrics."""
    return get_latest_engagement(read_feed(spark, data_dir, "engagement_feed"))


def engagement_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that `clean_engagement` drops, with the reason for each."""
    return get_discarded_observations(read_feed(spark, data_dir, "engagement_feed"))
