"""Parsing of the lookup services' final responses into lookup entries.

Each function takes rows with a key, ``requests``, ``http_status`` and ``response_body``, and
returns the key, an ``outcome``, ``requests`` and the parsed values.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    forall,
    lit,
    nullif,
    sort_array,
    transform,
    when,
)

from coursemart.functions.json_text import (
    parse_object,
    parse_object_list,
    get_string_value,
)

FOUND = "found"
NOT_FOUND = "not_found"
FAILED = "failed"

# JSON keys the postal service may use for each address field, in order of precedence.
ADDRESS_KEYS = {
    "cidade": ("city", "cidade"),
    "uf": ("state", "uf"),
    "bairro": ("neighborhood", "bairro"),
}


def _has_status(status: HTTPStatus) -> Column:
    return col("http_status") == status.value


def flatten_postal_answers(answers: DataFrame) -> DataFrame:
    """Extract city, state and district per postal code. A 404 means no such code, not a failure."""
    json_keys = [key for aliases in ADDRESS_KEYS.values() for key in aliases]
    body = when(
        _has_status(HTTPStatus.OK), parse_object(col("response_body"), *json_keys)
    )
    address = col("address")
    outcome = (
        when(address.isNotNull(), FOUND)
        .when(_has_status(HTTPStatus.NOT_FOUND), NOT_FOUND)
        .otherwise(FAILED)
    )
    values_by_key = {
        key: nullif(get_string_value(address[key]), lit("")) for key in json_keys
    }
    address_cols = [
        coalesce(*(values_by_key[key] for key in aliases)).alias(name)
        for name, aliases in ADDRESS_KEYS.items()
    ]
    return answers.withColumn("address", body).select(
        "cep", outcome.alias("outcome"), "requests", *address_cols
    )


def flatten_holiday_answers(answers: DataFrame) -> DataFrame:
    """Extract distinct, sorted ``datas`` per year. A 404 or an undated holiday fails the year."""
    body = when(
        _has_status(HTTPStatus.OK), parse_object_list(col("response_body"), "date")
    )
    dates = transform(body, lambda holiday: get_string_value(holiday["date"]))
    is_complete = forall("listed", lambda date: date.isNotNull())
    return answers.withColumn("listed", dates).select(
        "ano",
        when(is_complete, FOUND).otherwise(FAILED).alias("outcome"),
        "requests",
        when(is_complete, sort_array(array_distinct("listed"))).alias("datas"),
    )
