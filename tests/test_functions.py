"""Unit tests for the column expressions. All taxpayer IDs are synthetic."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import unix_micros

from coursemart.functions import dates, identifiers, numbers, text
from coursemart.functions.free_dates import parse_free_form_date, parse_or_recover_date
from coursemart.functions.json_text import parse_object, get_string_value
from tests.support import evaluate


@pytest.fixture
def check(spark):
    def check_cases(function, cases: dict) -> None:
        assert evaluate(spark, function, cases) == cases

    return check_cases


def test_digits(check):
    check(text.digits_of, {"a1-2": "12", None: "", "sem": "", "１2٣4": "24"})


def test_missing_tokens_match_exactly(check):
    unchanged = {raw: raw for raw in ("na", " NA", "Null", "-", " ")}
    check(
        text.null_if_missing,
        dict.fromkeys(("", "NA", "#N/A N/A", "-nan", None)) | unchanged,
    )


def test_standard_tax_id(check):
    check(
        identifiers.standard_tax_id,
        {
            "11122233344": "111.222.333-44",
            "111.222.333-44": "111.222.333-44",
            "111.222.333-44\n": "111.222.333-44",
            " nº 111 222 333/44": "111.222.333-44",
            "1122233344": "011.222.333-44",
            "00000000000": "000.000.000-00",
            "111222333": None,
            "111222333445": None,
            "***.222.333-**": None,
            None: None,
        },
    )


def test_masking_requires_exactly_eleven_digits(check):
    check(
        identifiers.mask_tax_id,
        {
            "x11122233344": "***.222.333-**",
            "1122233344": None,
            "***.222.333-**": None,
            None: None,
        },
    )
    check(
        identifiers.mask_standard_tax_id,
        {"111.222.333-44": "***.222.333-**", None: None},
    )


def test_is_masked_requires_full_match(check):
    invalid_masks = (
        "***.222.333-**\n",
        " ***.222.333-**",
        "xxx.222.333-xx",
        "***.２22.333-**",
        "",
    )
    base_cases = {"***.222.333-**": True, None: None}
    check(identifiers.is_masked, base_cases | dict.fromkeys(invalid_masks, False))


def test_redaction_ignores_longer_numbers(check):
    unchanged = ("111222333445", "9111.222.333-44", "111.222333-44")
    check(
        identifiers.redact_tax_ids,
        {"a111.222.333-44,\n55566677788.": "a***.222.333-**,\n***.666.777-**."}
        | {raw: raw for raw in unchanged},
    )


def test_postal_codes(check):
    cases = {
        "04000-001": ("04000001", "kept"),
        "4000001": ("04000001", "padded"),
        "0": ("00000000", "padded"),
        "123456789": ("23456789", "cut"),
        "_____-___": (None, "missing"),
        None: (None, "missing"),
    }
    check(
        identifiers.standard_postal_code,
        {raw: code for raw, (code, _) in cases.items()},
    )
    check(
        identifiers.postal_code_treatment,
        {raw: treatment for raw, (_, treatment) in cases.items()},
    )


def test_dates_are_parsed_day_first(check):
    third_of_april = (
        "2024-04-03",
        "2024/4/3",
        "03/04/2024",
        "3-4-2024",
        "\t03.04.2024\xa0　",
        "3/4/2024 7:05",
        "2024-4-3T23:59:59",
        "2024-04-03 00:00",
        "20240403",
        "03/04/24",
        "3 aPR 2024",
    )
    check(dates.parse_date, dict.fromkeys(third_of_april, date(2024, 4, 3)))


def test_parse_date_falls_back_to_month_first(check):
    check(
        dates.parse_date, {"04/13/2024": date(2024, 4, 13), "1/1/99": date(2099, 1, 1)}
    )


def test_invalid_dates_become_null(check):
    invalid_dates = (
        "31/02/2024",
        "29/02/2023",
        "0999-01-01",
        "03/04/2024 24:00",
        "03/04/2024T10:00",
        "2024-04-03T10:00:00Z",
        "2024/04-03",
        "3 Abr 2024",
        "３/4/2024",
        "2024-04",
        "",
        None,
    )
    check(dates.parse_date, dict.fromkeys(invalid_dates))


def test_parse_date_accepts_extra_formats(check):
    check(
        lambda raw: dates.parse_date(raw, ["dd_MM_yyyy"]),
        {"03_04_2024": date(2024, 4, 3)},
    )


def test_free_form_dates(check):
    first_of_march = (
        "1 Mar. 2024",
        "sexta-feira, 1º de MARÇO de 2024",
        "March 1st, 2024 10:30 PM",
        "Fri Mar  1 10:30:00 2024",
        "the 1st of March 24",
        "01mar2024",
        "2024-Mar-01",
        "2024.03.01",
        "2024-03-01T23:30:00.123-03:00",
        "pago em 01-03-24 às 10h30",
        "1 / 3 / 2024",
        "20240301103000",
        "01032024",
    )
    invalid_dates = (
        "pendente",
        "março de 2024",
        "1 de março",
        "31 Fev 2024",
        "31/02/2024",
        "1.2.3.2024",
    )
    check(
        parse_free_form_date,
        dict.fromkeys(first_of_march, date(2024, 3, 1))
        | {"7 Fev 2024": date(2024, 2, 7), "12-25-2024": date(2024, 12, 25)}
        | dict.fromkeys(invalid_dates),
    )


def test_iso_timestamps_require_utc_offset(check):
    noon_micros = int(datetime(2023, 1, 5, 12, tzinfo=UTC).timestamp()) * 1_000_000
    check(
        lambda raw: unix_micros(dates.parse_iso_instant(raw)),
        {
            "2023-01-05T12:00:00Z": noon_micros,
            "2023-01-05T09:00:00.000001-03:00": noon_micros + 1,
            "2023-01-06T11:30:00.5+23:30": noon_micros + 500_000,
            "2023-01-05T12:00:00": None,
            "2023-01-05 12:00:00Z": None,
            "2023-01-05T12:00:00.1234567Z": None,
            "2023-02-29T12:00:00Z": None,
        },
    )


def test_amounts(check):
    amounts = {
        "R$ 7.300,15": "7300.15",
        "-R$ 5,00": "-5.00",
        " R$1 422,90 ": "1422.90",
        "R$\xa051,12": "51.12",
        "1.234": "1.23",
        "1,234.56": "1.23",
        "2,675": "2.68",
        "-0,125": "-0.13",
        "1e3": "1000.00",
        "1e-999999999": "0.00",
        "0e999": "0.00",
        "9999999999999999,994": "9999999999999999.99",
    }
    invalid_amounts = (
        "1.234.567",
        "1,2,3",
        "r$ 5",
        "-R$\xa068,86",
        "inf",
        "NaN",
        "12d",
        "1e16",
        "R$ -",
        "",
        None,
    )
    check(
        numbers.parse_amount,
        {raw: Decimal(amount) for raw, amount in amounts.items()}
        | dict.fromkeys(invalid_amounts),
    )


def test_amount_rounding_matches_decimal_half_up(check):
    rng = random.Random(3)
    amounts = [
        Decimal(rng.randint(-(10**14), 10**14)).scaleb(-rng.randint(1, 5))
        for _ in range(500)
    ]
    cent = Decimal("0.01")
    to_brazilian = str.maketrans(",.", ".,")
    check(
        numbers.parse_amount,
        {
            f"R$ {amount:,f}".translate(to_brazilian): amount.quantize(
                cent, ROUND_HALF_UP
            )
            for amount in amounts
        },
    )


def test_metrics(check):
    invalid_metrics = (
        "10,5",
        "80%",
        "12d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "\xa05",
        ".",
        "",
        None,
    )
    check(
        numbers.parse_metric,
        {" 11.9\t": 11.9, "-1": -1.0, "92E-2": 0.92, "5.": 5.0, "+.5": 0.5}
        | dict.fromkeys(invalid_metrics),
    )


def test_nan_becomes_null(check):
    check(
        lambda raw: numbers.nan_to_null(raw.cast("double")),
        {"NaN": None, "1": 1.0, None: None},
    )


def test_json_parsing_is_strict(check):
    invalid_objects = (
        '{"a": "x"} y',
        '{"a": "x"},{}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        '{"a":',
        "null",
        "",
    )
    check(
        lambda raw: parse_object(raw, "a").isNotNull(),
        {" {}\n": True, '{"b": [1]}': True}
        | dict.fromkeys((*invalid_objects, None), False),
    )
    check(
        lambda raw: get_string_value(parse_object(raw, "a")["a"]),
        {
            '{"a": "\\u00e3"}': "ã",
            '{"a": 5}': None,
            '{"a": null}': None,
            '{"b": {"a": "x"}}': None,
        },
    )


def test_date_recovery_uses_only_leftmost_complete_date(spark):
    expected = {
        "05/03/24": date(2024, 3, 5),
        "7 Fev 2024": date(2024, 2, 7),
        "14/03/2024 25:10": date(2024, 3, 14),
        "sexta, 1 de MARÇO de 2024h": date(2024, 3, 1),
        "(December 3, 2024)": date(2024, 12, 3),
        "é2024 - dez . 9": date(2024, 12, 9),
        "2024 1 2 ou 3/4/2025": date(2024, 1, 2),
        **dict.fromkeys(
            ("30/02/2024 ou 1/3/2024", "x7 Fev 2024", "7 Fev 20245", "7 Fev 24")
        ),
        **dict.fromkeys(
            ("7 sept 2024", "1 marco 2024", "em 12/25/2024", "7 Fev 0999", "", None)
        ),
    }
    assert evaluate(spark, parse_or_recover_date, expected) == expected
