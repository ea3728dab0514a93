"""Cleaning and validation of raw sales."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct

from coursemart.errors import RejectedDeliveryError
from coursemart.functions.dates import to_year_month, parse_date
from coursemart.functions.identifiers import standard_postal_code, standard_tax_id
from coursemart.functions.numbers import parse_amount
from coursemart.functions.text import concat_matching_names, null_if_missing
from coursemart.operators.columns import (
    rename_aliases,
    require_columns,
    with_columns_no_pushdown,
)
from coursemart.schemas import SALE_KEY

# Aliases that exports use for the amount and course columns, and the columns they must contain.
ALIASES = {"valor_brl": "valor", "plano_adquirido": "curso"}
REQUIRED = (
    "id_transacao",
    "cpf_aluno",
    "data_transacao",
    "valor",
    "curso",
    "cep_cobranca",
)

# Raw fields required for a sale to be valid, mapped to their cleaned column names.
ESSENTIAL = {
    "id_transacao": "id_transacao",
    "cpf_aluno": "cpf_padronizado",
    "data_transacao": "data_transacao",
    "cep_cobranca": "cep_cobranca",
}
_NAME_COLUMN = "nome_aluno"


def validate_sales(
    raw_df: DataFrame, date_parser: Callable[[Column], Column] = parse_date
) -> DataFrame:
    """Return every raw sale with its cleaned values and validation result.

    ``bad_fields`` lists the missing or invalid essential fields and is empty for a valid sale.
    ``raw`` holds the original strings. The student's name is dropped; other columns pass through.
    """
    raw_df = require_columns(rename_aliases(raw_df, ALIASES), REQUIRED, "sales")
    passthrough_columns = [
        f"`{name}`" for name in raw_df.columns if name not in (*REQUIRED, _NAME_COLUMN)
    ]
    cleaned_df = with_columns_no_pushdown(
        raw_df.withColumns({f"_raw_{name}": col(name) for name in REQUIRED}),
        {
            "id_transacao": null_if_missing(col("id_transacao")),
            "cpf_padronizado": standard_tax_id(col("cpf_aluno")),
            "data_transacao": date_parser(col("data_transacao")),
            "cep_cobranca": standard_postal_code(col("cep_cobranca")),
        },
    )
    null_checks = {
        field: col(cleaned_name).isNull() for field, cleaned_name in ESSENTIAL.items()
    }
    return cleaned_df.select(
        *passthrough_columns,
        "id_transacao",
        "cpf_padronizado",
        "data_transacao",
        to_year_month(col("data_transacao")).alias("mes_referencia"),
        parse_amount(col("valor")).alias("valor"),
        null_if_missing(col("curso")).alias("curso"),
        "cep_cobranca",
        concat_matching_names(null_checks).alias("bad_fields"),
        struct(*(col(f"_raw_{name}").alias(name) for name in REQUIRED)).alias("raw"),
    )


def filter_valid_sales(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_sales`, without ``bad_fields`` and ``raw``."""
    return validated_df.where(col("bad_fields") == "").drop("bad_fields", "raw")


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Return valid, typed sales from a raw feed, without deduplicating resends or corrections."""
    return filter_valid_sales(validate_sales(raw_df))


def get_latest_sales(sales_df: DataFrame) -> DataFrame:
    """Return the latest version of each cleaned sale, with its record count in ``times_sent``."""
    latest_record = max_by(struct(*sales_df.drop(*SALE_KEY).columns), "seq").alias(
        "last"
    )
    latest_df = sales_df.groupBy(*SALE_KEY).agg(
        latest_record, count("*").alias("times_sent")
    )
    return latest_df.select(*SALE_KEY, "last.*", "times_sent")


def validate_deliveries(validated_df: DataFrame) -> DataFrame:
    """Count errors per delivery. A delivery is ``accepted`` only if all its rows are valid."""
    invalid_count = count_if(col("bad_fields") != "")
    return validated_df.groupBy("delivery_id").agg(
        count("*").alias("total_rows"),
        invalid_count.alias("invalid_rows"),
        count_if(col("id_transacao").isNull()).alias("bad_ids"),
        count_if(col("cpf_padronizado").isNull()).alias("bad_tax_ids"),
        count_if(col("data_transacao").isNull()).alias("bad_dates"),
        count_if(col("cep_cobranca").isNull()).alias("bad_postal_codes"),
        (invalid_count == 0).alias("accepted"),
    )


def require_accepted(deliveries_df: DataFrame) -> None:
    """Raise an error with invalid row counts if `validate_deliveries` rejected any delivery."""
    rejected = (
        deliveries_df.where(~col("accepted"))
        .agg(
            count("*").alias("deliveries"),
            F.sum("invalid_rows").alias("rows"),
            F.min(struct("delivery_id", "invalid_rows")).alias("earliest"),
        )
        .first()
    )
    if rejected.deliveries:
        raise RejectedDeliveryError(
            f"Delivery {rejected.earliest.delivery_id} has {rejected.earliest.invalid_rows} invalid "
            f"rows; in all, {rejected.deliveries} refused deliveries have {rejected.rows}"
        )
