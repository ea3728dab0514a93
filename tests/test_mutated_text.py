"""Fuzz the parsers against Python reference implementations using mutated synthetic strings."""

import json
import math
import random
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import unix_micros

from coursemart.functions import dates, identifiers, numbers
from coursemart.operators.answers import flatten_holiday_answers, flatten_postal_answers
from coursemart.operators.sales import REQUIRED
from coursemart.plans import files
from coursemart.plans.loading import export_fact_sorted
from tests.odd_tables import make_delivered_files, make_fact_row, write_tables
from tests.support import evaluate, to_sorted_tuples

NOISE = [*"0123456789" * 2, *"./-,:+ eET\t\n\xa0 ٣x", "R$", ""]
JSON_NOISE = [
    *"{}[],:\"'\\ \n0x",
    "null",
    "true",
    '""',
    "{}",
    ',"city":"C"',
    ',"date":"d"',
    "",
]
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
DATE_PART_PATTERNS = {
    "Y": r"(?P<year>[1-9]\d{3})",
    "M": r"(?P<month>\d\d?)",
    "D": r"(?P<day>\d\d?)",
    "time": r"([01]?\d|2[0-3])(:[0-5]\d){1,2}",
}
DATE_FORMATS = (
    "{Y}-{M}-{D}([ T]{time})?",
    "{D}/{M}/{Y}( {time})?",
    "{Y}/{M}/{D}",
    "{D}-{M}-{Y}",
    r"{D}\.{M}\.{Y}",
    r"{Y}(?P<month>\d\d)(?P<day>\d\d)",
    r"{D}/{M}/(?P<year>\d\d)",
    "{M}/{D}/{Y}",
    "{D} (?P<month>[A-Za-z]+) {Y}",
)


def _normalize_tax_id(text: str) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if len(digits) not in (10, 11):
        return None
    return "{}{}{}.{}{}{}.{}{}{}-{}{}".format(*digits.rjust(11, "0"))


def _normalize_postal_code(text: str) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    return f"{int(digits) % 10**8:08d}" if digits else None


def _parse_date(text: str) -> date | None:
    for pattern in DATE_FORMATS:
        if match := re.fullmatch(
            pattern.format_map(DATE_PART_PATTERNS), text.strip(), re.ASCII
        ):
            year, month, day = match.group("year", "month", "day")
            try:
                month_number = (
                    int(month) if month.isdigit() else MONTHS.index(month.lower()) + 1
                )
                return date(
                    int(year if len(year) == 4 else f"20{year}"), month_number, int(day)
                )
            except ValueError:
                continue
    return None


def _parse_amount(text: str) -> Decimal | None:
    separator_map = {".": "", ",": "."} if "," in text else {}
    number = "".join(text.split("R$")).translate(str.maketrans({" ": ""})).strip()
    number = number.translate(str.maketrans(separator_map))
    if not re.fullmatch(NUMBER_PATTERN, number, re.ASCII) or abs(float(number)) > 1e20:
        return None
    amount = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def _parse_metric(text: str) -> float | None:
    is_number = re.fullmatch(rf"\s*{NUMBER_PATTERN}\s*", text, re.ASCII)
    return float(text) if is_number and math.isfinite(float(text)) else None


def _parse_timestamp_micros(text: str) -> int | None:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    if not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def _generate_mutations(seeds: str, noise: Sequence[str] = NOISE) -> set[str]:
    rng, mutations = random.Random(7), set()
    for _ in range(20_000):
        chars = list(rng.choice(seeds.split("|")))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 2)] = rng.choice(noise)
        mutations.add("".join(chars))
    return mutations


@pytest.mark.parametrize(
    ("function", "in_python", "seeds"),
    [
        (identifiers.standard_tax_id, _normalize_tax_id, "111.222.333-44|11122233344"),
        (
            identifiers.standard_postal_code,
            _normalize_postal_code,
            "04000-001|04000001|7",
        ),
        (
            dates.parse_date,
            _parse_date,
            "29/02/2024|2024-02-29|10/10/1582|3-4-2024|2024/4/3|20240403",
        ),
        (
            dates.parse_date,
            _parse_date,
            "3/4/2024 7:05|2024-4-3T23:59:59|3.4.2024|3/4/24|3 May 2024",
        ),
        (
            numbers.parse_amount,
            _parse_amount,
            "R$ 80,00|80.00|-R$ 1.234,565|1e3|999999999999999,99",
        ),
        (numbers.parse_metric, _parse_metric, "6.5|-1e308|40"),
        (
            lambda text: unix_micros(dates.parse_iso_instant(text)),
            _parse_timestamp_micros,
            "2024-02-29T23:59:59.12345-03:30|0001-01-01T00:00:00Z|1582-10-10T02:00:00+13:00",
        ),
    ],
    ids=[
        "tax_id",
        "postal_code",
        "plain_date",
        "loose_date",
        "amount",
        "metric",
        "instant",
    ],
)
def test_value_parsers_match_reference(spark, function, in_python, seeds):
    actual = evaluate(spark, function, _generate_mutations(seeds))
    assert {
        text: value for text, value in actual.items() if value != in_python(text)
    } == {}


def _parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse semicolon-delimited CSV one character at a time; return None on an unclosed quote."""
    records = [[""]]
    is_quoted = False
    at_field_start = True
    is_blank = True
    remaining = list(reversed(text + "\n"))
    while remaining:
        char = remaining.pop()
        next_char = remaining[-1] if len(remaining) > 1 else None
        if not is_quoted and (char, next_char) == ("\r", "\n"):
            continue
        if not is_quoted and char == "\n":
            records += [] if is_blank else [[""]]
        elif not is_quoted and char == ";":
            records[-1].append("")
        elif is_quoted and char == next_char == '"':
            records[-1][-1] += remaining.pop()
        elif char == '"' and (is_quoted or at_field_start):
            is_quoted = not is_quoted
        else:
            records[-1][-1] += char
        at_field_start = not is_quoted and char in ";\n"
        is_blank = not is_quoted and char == "\n"
    return None if is_quoted else records[:-1]


def test_sales_file_parsing_matches_reference(spark, tmp_path):
    rng = random.Random(8)
    tokens = ("a", "é", " ", ";", ";", ";", '"', '"', "\n", "\r\n", "\r")
    bodies = ["".join(rng.choices(tokens, k=rng.randint(0, 25))) for _ in range(3000)]
    expected = []
    for file_id, records in enumerate(map(_parse_csv_records, bodies), 1):
        if records and max(map(len, records)) <= len(REQUIRED):
            for record_no, fields in enumerate(records, 1):
                padded = fields + [""] * (len(REQUIRED) - len(fields))
                expected.append(
                    (file_id, record_no, *(field or None for field in padded))
                )

    contents = (f"{';'.join(REQUIRED)}\n{body}".encode("latin-1") for body in bodies)
    data_dir = write_tables(tmp_path, transaction_files=make_delivered_files(*contents))
    actual_df = files.read_transaction_files(spark, data_dir)
    assert to_sorted_tuples(actual_df, "file_id", "record_no", *REQUIRED) == expected


def _try_parse_json(body: str) -> object:
    try:
        return json.loads(body)
    except ValueError:
        return None


def _parse_city_response(body: str) -> tuple:
    address = _try_parse_json(body)
    if not isinstance(address, dict):
        return "failed", None
    names = (address.get(key) for key in ("city", "cidade"))
    return "found", next(
        (name for name in names if name and isinstance(name, str)), None
    )


def _parse_holidays_response(body: str) -> tuple:
    holidays = _try_parse_json(body)
    if not isinstance(holidays, list):
        return "failed", None
    days = [
        holiday.get("date") if isinstance(holiday, dict) else None
        for holiday in holidays
    ]
    if not all(isinstance(day, str) for day in days):
        return "failed", None
    return "found", sorted(set(days))


@pytest.mark.parametrize(
    ("flatten", "in_python", "seeds"),
    [
        (
            flatten_postal_answers,
            _parse_city_response,
            '{"city":"A","cidade":"B","x":{"city":[1]}}|{"city":7}',
        ),
        (
            flatten_holiday_answers,
            _parse_holidays_response,
            '[{"date":"b","x":[1]},{"date":"a"}]|[]',
        ),
    ],
    ids=["postal", "holiday"],
)
def test_api_response_parsing_matches_reference(spark, flatten, in_python, seeds):
    rows = [
        (body, body, 1, 200, body) for body in _generate_mutations(seeds, JSON_NOISE)
    ]
    schema = (
        "cep string, ano string, requests int, http_status int, response_body string"
    )
    responses = flatten(spark.createDataFrame(rows, schema)).drop("requests").collect()
    assert {
        row[0]: row[1:3] for row in responses if row[1:3] != in_python(row[0])
    } == {}


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(9)
    tokens = (
        *"a ,\"\\#'\t\n\r\x00\x1a\x85\u2028\ufeff\uffff\U0001f393",
        "\r\n",
        "NA",
        '""',
    )
    texts = sorted(
        {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(8000)}
    )
    data_dir = write_tables(
        tmp_path, fato_vendas=[make_fact_row(text, curso=text) for text in texts]
    )
    exported = to_sorted_tuples(
        export_fact_sorted(spark, data_dir), "row_no", "id_transacao", "curso"
    )
    assert len(exported) == len(texts)
    assert {
        text: row for text, row in zip(texts, exported) if row[1:] != (text, text)
    } == {}
