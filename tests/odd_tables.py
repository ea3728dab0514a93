"""Small input tables covering edge cases. All values, including taxpayer ids, are synthetic.

The feed is skewed: a third of its rows share one sale id and a third share one student. Arrival
times are out of order relative to ``seq``, and strings include nulls, null sentinels, line breaks
and characters outside the Basic Multilingual Plane.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from coursemart import schemas
from coursemart.schemas import FACT, TIMESTAMP, INT, LONG, STRING, build_schema

_API_RESPONSE_FIELDS = {"attempt": LONG, "http_status": INT, "response_body": STRING}
SCHEMAS = {
    "transaction_feed": schemas.SALES_FEED,
    "engagement_feed": schemas.ENGAGEMENT_FEED,
    "transaction_files": schemas.DELIVERED_FILES,
    "engagement_files": schemas.DELIVERED_FILES,
    "postal_responses": build_schema(cep=STRING, **_API_RESPONSE_FIELDS),
    "holiday_responses": build_schema(ano=LONG, **_API_RESPONSE_FIELDS),
    "postal_cache": schemas.POSTAL_LOOKUP,
    "holiday_cache": schemas.HOLIDAY_CACHE,
    "cache_files": build_schema(
        file_id=LONG, cache_kind=STRING, saved_at=TIMESTAMP, file_bytes=BinaryType()
    ),
    "fato_vendas": FACT,
    "pending_report": build_schema(
        seq=LONG, report_id=LONG, **dict.fromkeys(FACT.names, STRING)
    ),
}
RECEIVED_AT = datetime(2024, 3, 6, 2, tzinfo=UTC)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder``, creating empty tables for any that are omitted."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write ``rows`` to a Parquet file using the named input table's schema."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def make_sale(seq: int, **overrides) -> dict:
    """Build a valid raw sale record."""
    return {
        "seq": seq,
        "delivery_id": 1,
        "received_at": RECEIVED_AT,
        "id_transacao": f"S{seq}",
        "cpf_aluno": "111.222.333-44",
        "nome_aluno": "Nome Inventado",
        "data_transacao": "05/03/2024",
        "valor_brl": "R$ 80,00",
        "plano_adquirido": "Redes",
        "cep_cobranca": "04000-001",
    } | overrides


def make_observation(seq: int, **overrides) -> dict:
    """Build a valid raw engagement record for the same student and month as `make_sale`."""
    return {
        "seq": seq,
        "received_at": RECEIVED_AT,
        "cpf_aluno": "11122233344",
        "mes_referencia": "2024-03",
        "horas_assistidas": "6.5",
        "percentual_conclusao": "40",
    } | overrides


def make_fact_row(id_transacao: str, **overrides) -> dict:
    """Build a row of the sales fact table."""
    return {
        "id_transacao": id_transacao,
        "cpf_aluno": "***.222.333-**",
        "data_transacao": date(2022, 5, 9),
        "mes_referencia": "2022-05",
        "valor": Decimal("80.00"),
        "curso": "Redes",
        "cep_cobranca": "04000001",
        "cidade": "Vila Alta",
        "uf": "ZA",
        "bairro": "Centro",
        "venda_em_feriado": False,
        "horas_assistidas": Decimal("6.50"),
        "percentual_conclusao": Decimal("40.00"),
        "data_processamento_utc": datetime(2022, 5, 10, 5, 0, 1, 234567, tzinfo=UTC),
    } | overrides


def make_report_row(seq: int, id_transacao: str | None, **overrides) -> dict:
    """Build a pending report row from the `make_fact_row` values, converted to strings."""
    string_fields = {name: str(value) for name, value in make_fact_row("").items()}
    return string_fields | {
        "seq": seq,
        "report_id": 1,
        "id_transacao": id_transacao,
        "data_processamento_utc": "2023-01-05T02:00:00.5-03:00",
        **overrides,
    }


def answers(
    key_column: str, key: object, *responses: tuple[int | None, object]
) -> list[dict]:
    """Build one API response row per attempt for a key, JSON-encoding non-null, non-string bodies."""
    return [
        {
            key_column: key,
            "attempt": attempt,
            "http_status": status,
            "response_body": (
                body if body is None or isinstance(body, str) else json.dumps(body)
            ),
        }
        for attempt, (status, body) in enumerate(responses, 1)
    ]


def make_delivered_files(*contents: bytes) -> list[dict]:
    """Build delivered file rows with sequential ids starting at 1."""
    return [
        {
            "file_id": file_id,
            "file_name": f"file-{file_id}",
            "received_at": RECEIVED_AT,
            "file_bytes": content,
        }
        for file_id, content in enumerate(contents, 1)
    ]


_NAMED_COURSES = (
    "Redes",
    "redes",
    "Redes ",
    'A "B", C;',
    "linha\r\n2",
    "Ａ",
    "\U0001f393",
)
_COURSE_VALUES = (*_NAMED_COURSES, "NA", "", None)
_AMOUNTS = ("R$ 80,00", "80", "8e1", "R$\xa01.200,505", "0,125", "-5", "0", "x", None)
_LOCATIONS = (
    ("Vila Alta", "ZA"),
    ("Vila Alta", "ZB"),
    ("11122233344", "za"),
    (None, None),
)
_POSTAL_CODES = [f"0400000{digit}" for digit in range(1, 7)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all input tables except those storing raw files."""
    rng = random.Random(11)
    return {
        "transaction_feed": [
            _random_sale(rng, seq) for seq in rng.sample(range(-50, 5000), 700)
        ],
        "engagement_feed": [
            _random_observation(rng, seq) for seq in rng.sample(range(5000), 500)
        ],
        "fato_vendas": [
            _random_fact_row(rng, transaction_id)
            for transaction_id in ("", "S1 ", "s1", "007", "Ａ", "\U0001f393", "L" * 51)
            + tuple(f"S{i}" for i in range(0, 300, 2))
        ],
        "pending_report": [_random_report_row(rng, seq) for seq in range(240)],
        **_make_lookup_tables(),
    }


def _maybe_inject_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.03 else default


def _random_student_cpf(rng: random.Random) -> str:
    student_index = 0 if rng.random() < 1 / 3 else rng.randrange(60)
    digits = f"0{student_index % 30:02d}222{student_index // 30:03d}44"
    formatted_cpf = rng.choice((digits, digits[1:], f"nº {digits[:9]}/{digits[9:]} "))
    return _maybe_inject_edge_case(
        rng, formatted_cpf, None, "123", "١" * 11, "***.222.333-**"
    )


def _random_received_at(rng: random.Random) -> datetime:
    midnight = datetime(2024, rng.randint(1, 5), rng.choice((1, 2, 15)), tzinfo=UTC)
    return midnight + timedelta(microseconds=rng.choice((-1, 0, 1)))


def _random_sale(rng: random.Random, seq: int) -> dict:
    sale_date = date(2023, 12, 25) + timedelta(7 * rng.randrange(16))
    formatted_date = sale_date.strftime(
        rng.choice(("%Y-%m-%d", "\xa0%d/%m/%Y 7:05", "%d %b %Y", "%Y%m%d"))
    )
    transaction_id = "S1" if rng.random() < 1 / 3 else f"S{rng.randrange(400)}"
    amount = rng.choice(_AMOUNTS)
    if rng.random() < 0.15:
        return make_sale(
            seq,
            id_transacao=transaction_id,
            delivery_id=seq // 15,
            received_at=_random_received_at(rng),
        )
    return make_sale(
        seq,
        delivery_id=seq // 15,
        received_at=_random_received_at(rng),
        id_transacao=_maybe_inject_edge_case(
            rng, transaction_id, None, "NULL", "S1 ", "007", "L" * 51, "\U0001f393" * 50
        ),
        cpf_aluno=_random_student_cpf(rng),
        data_transacao=_maybe_inject_edge_case(
            rng, formatted_date, None, "30/02/2024", "1/1/2030", "1/1/31", "1/1/2032"
        ),
        valor_brl=_maybe_inject_edge_case(
            rng, amount, "10000000000", "9999999999,994", "1e17"
        ),
        plano_adquirido=rng.choice(_COURSE_VALUES),
        cep_cobranca=_maybe_inject_edge_case(
            rng, rng.choice(_POSTAL_CODES), None, "-", "7", "8", "9", "104000001"
        ),
    )


def _random_observation(rng: random.Random, seq: int) -> dict:
    month = rng.choice(
        ("2023-11", "2023-12-31", "2024-01", "2024-02", "2024-03", "2024-05")
    )
    return make_observation(
        seq,
        received_at=_random_received_at(rng),
        cpf_aluno=_random_student_cpf(rng),
        mes_referencia=_maybe_inject_edge_case(
            rng, month, None, "", "2024-13", "03/2024", " 2024-03"
        ),
        horas_assistidas=_maybe_inject_edge_case(
            rng,
            rng.choice(("1.005", " 12 ", "3", ".5", "0", "-1", "7,5", None)),
            "1e9",
            "1e999",
        ),
        percentual_conclusao=_maybe_inject_edge_case(
            rng, rng.choice(("40", "2.675", "NaN", "9d")), "999.995"
        ),
    )


def _random_fact_row(rng: random.Random, transaction_id: str) -> dict:
    sale_date = date(2021, 12, 20) + timedelta(rng.randrange(45))
    cpf_like_texts = (
        "cpf 111.222.333-44 e\n11122233344",
        "111222333445",
        "9111.222.333-44",
    )
    location = rng.choice(_LOCATIONS)
    masked_cpf = f"***.222.{333 + sale_date.day % 9}-**"
    row = make_fact_row(
        transaction_id,
        cpf_aluno=_maybe_inject_edge_case(
            rng, masked_cpf, "", "***.222.333-**\n", "111.222.333-44"
        ),
        data_transacao=_maybe_inject_edge_case(rng, sale_date, date(2020, 12, 30)),
        mes_referencia=f"{sale_date:%Y-%m}",
        valor=Decimal(
            rng.choice(("80.00", "80.00", "-80.00", "0.00", "9999999999.99"))
        ),
        curso=rng.choice(_COURSE_VALUES + cpf_like_texts),
        cep_cobranca=rng.choice([*_POSTAL_CODES, "00000007"]),
        cidade=location[0],
        uf=location[1],
        bairro=rng.choice(("Centro", None)),
        venda_em_feriado=rng.random() < 0.2,
        horas_assistidas=Decimal(rng.randint(-100, 900)) / 100,
        percentual_conclusao=Decimal(rng.randint(0, 9999)) / 100,
    )
    return row | {rng.choice(FACT.names[1:]): None}


def _random_report_row(rng: random.Random, seq: int) -> dict:
    edge_case_overrides = rng.choice(
        (
            {"id_transacao": "nan"},
            {"uf": "ZAB"},
            {"valor": "1e10", "data_transacao": "2022-5-9"},
            {"venda_em_feriado": " true"},
            {"data_processamento_utc": "2023-02-29T00:00:00Z"},
            {"percentual_conclusao": "999.995", "horas_assistidas": "inf"},
        )
    )
    transaction_id = (
        "S2"
        if rng.random() < 1 / 3
        else rng.choice((f"S{rng.randrange(320)}", "S1 ", "S2 "))
    )
    base_row = make_report_row(
        seq,
        transaction_id,
        report_id=seq // 4,
        cpf_aluno=rng.choice(("***.222.333-**", "nº 11122233344", "1112223334", "NaN")),
        valor=rng.choice(("80.0", "79.995", "-.5e1", "", None)),
        curso=rng.choice(_COURSE_VALUES),
        venda_em_feriado=rng.choice(("True", "fAlSe", "None")),
    )
    return base_row | edge_case_overrides if rng.random() < 0.08 else base_row


def _make_lookup_tables() -> dict[str, list[dict]]:
    address = {
        "city": "",
        "cidade": "Vila Alta",
        "state": "ZA",
        "neighborhood": 5,
        "bairro": "Sul",
    }
    retryable_errors = [(503, None), (None, None), (429, "x")]
    christmas = date(2021, 12, 25)
    return {
        "postal_cache": [
            {
                "cep": _POSTAL_CODES[0],
                "cidade": "Vila Alta",
                "uf": "ZA",
                "bairro": "Centro",
            },
            {"cep": _POSTAL_CODES[1]},
            {"cep": "99999999", "cidade": "Extinta"},
        ],
        "postal_responses": [
            *answers("cep", _POSTAL_CODES[0], (200, address)),
            *answers("cep", _POSTAL_CODES[1], (500, None)),
            *answers("cep", _POSTAL_CODES[2], *retryable_errors, (200, address)) * 2,
            *answers("cep", _POSTAL_CODES[3], (404, address), (200, address)),
            *answers("cep", _POSTAL_CODES[4], (200, {})),
            *answers("cep", "00000007", *retryable_errors, (500, None), (200, address)),
            *answers("cep", "00000008", (200, '{"city": "Vila Alta"} e mais')),
            *answers("cep", "00000009", (200, {"state": "Zeta"})),
        ],
        "holiday_cache": [
            {"ano": 2021, "datas": [christmas, date(2022, 1, 3), None, christmas]},
            {"ano": 2022, "datas": [date(2022, 1, 20), date(2022, 1, 1)]},
            {"ano": 2023, "datas": [date(2023, 12, 25), date(2024, 1, 8)]},
        ],
        "holiday_responses": [
            *answers(
                "ano",
                2024,
                *retryable_errors,
                (200, [{"date": "2024-01-01"}] * 2 + [{"date": "x"}]),
            ),
            *answers("ano", 2030, (200, [])),
            *answers("ano", 2031, (200, [{"date": "2031-01-01"}, {"date": 20310102}])),
        ],
    }
