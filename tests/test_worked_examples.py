"""Edge-case tests for each report, with hand-computed expected results. All data is synthetic."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from coursemart.analytics import reports
from coursemart.plans import auditing, cleaning, lineage, loading, lookups
from tests.odd_tables import (
    RECEIVED_AT,
    answers,
    make_fact_row,
    make_observation,
    make_report_row,
    make_sale,
    write_tables,
)

# Tax IDs for three students. The first two have the same masked value.
ANA = "111.222.333-44"
BIA = "555.222.333-44"
CAIO = "777.888.999-00"
ONE_MICROSECOND = timedelta(microseconds=1)
MARCH_CUTOFF = datetime(2024, 4, 2, tzinfo=UTC)
EXAMPLES: dict[Callable, tuple[dict, list[str], list[tuple]]] = {}
_ids = count()


def register_example(
    query: Callable, columns: str, expected: list[tuple], **tables
) -> None:
    """Register the ``expected`` values of ``columns`` when ``query`` runs on ``tables``."""
    EXAMPLES[query] = (tables, columns.split(), expected)


def stored(valor: int | None = 80, **changes) -> dict:
    """Build a fact table row with a unique transaction ID."""
    return make_fact_row(
        f"F{next(_ids)}", valor=None if valor is None else Decimal(valor), **changes
    )


def make_study_observation(
    seq: int, month: str, hours: str | None = "1", student: str = ANA
) -> dict:
    return make_observation(
        seq, mes_referencia=month, horas_assistidas=hours, cpf_aluno=student
    )


register_example(
    reports.reidentification_risk,
    "exposed students group_count sale_count",
    [("mask", 2, 1, 3), ("mask_postal", 1, 2, 3), ("postal_month_course", 1, 3, 3)],
    transaction_feed=[
        make_sale(1),
        make_sale(2, plano_adquirido=None),
        make_sale(3, cpf_aluno=BIA, cep_cobranca="1"),
    ],
)
register_example(
    reports.publish_anonymous_sales,
    "detail_level curso uf bairro students sale_count revenue",
    [("bairro", "Redes", "ZA", None, 5, 6, 5), ("curso", "Redes", None, None, 5, 9, 0)],
    fato_vendas=[
        *(stored(1, cpf_aluno=student, bairro=None) for student in "abcde"),
        stored(None, cpf_aluno=None, bairro=None),
        *(stored(None, cpf_aluno=student) for student in "aaaaabcd"),
        stored(None, cpf_aluno="e", uf="ZB"),
        stored(9, curso="Withheld"),
    ],
)
register_example(
    reports.double_charge_suspects,
    "id_transacao first_id group_size",
    [("S9", "S10", 2)],
    transaction_feed=[
        *(make_sale(9), make_sale(10), make_sale(11, id_transacao="S10")),
        *(make_sale(seq, valor_brl="0") for seq in (1, 2)),
        *(make_sale(seq, plano_adquirido=None) for seq in (3, 4)),
    ],
)
register_example(
    reports.amount_outliers,
    "valor median_valor direction",
    [(Decimal("9.99"), 100, "low"), (Decimal("1000.01"), 100, "high")],
    transaction_feed=[
        make_sale(seq, valor_brl=amount)
        for seq, amount in enumerate(
            ("-5", "0", "9,99", "10", "100", "200", "1000", "1000,01")
        )
    ],
)
register_example(
    reports.sale_version_history,
    "version_no valor valid_from valid_to",
    [
        (1, 80, RECEIVED_AT, MARCH_CUTOFF),
        (2, None, *[MARCH_CUTOFF] * 2),
        (3, 80, MARCH_CUTOFF, None),
    ],
    transaction_feed=[
        make_sale(1),
        make_sale(
            2,
            id_transacao="S1",
            data_transacao="2024-03-05",
            received_at=RECEIVED_AT + ONE_MICROSECOND,
        ),
        make_sale(3, id_transacao="S1", valor_brl=None, received_at=MARCH_CUTOFF),
        make_sale(4, id_transacao="S1", received_at=MARCH_CUTOFF),
    ],
)
register_example(
    reports.late_engagement_updates,
    "id_transacao old_horas new_horas",
    [("S1", 6.5, None)],
    transaction_feed=[
        make_sale(1),
        make_sale(2, received_at=RECEIVED_AT + ONE_MICROSECOND),
        make_sale(3, cpf_aluno=BIA),
    ],
    engagement_feed=[
        *(
            make_observation(1),
            make_observation(
                2, received_at=RECEIVED_AT + ONE_MICROSECOND, horas_assistidas=None
            ),
        ),
        *(
            make_observation(3, cpf_aluno=BIA),
            make_observation(4, cpf_aluno=BIA, received_at=MARCH_CUTOFF),
        ),
    ],
)
register_example(
    reports.reconcile_feed_to_fact,
    "mes_referencia finding sale_count feed_amount fact_amount",
    [
        ("2024-03", "same", 1, 0, 0),
        ("2024-03", "different", 1, 80, 80),
        ("2024-03", "feed_only", 1, 80, 0),
        (None, "fact_only", 1, 0, 80),
    ],
    transaction_feed=[make_sale(1, valor_brl=None), make_sale(2), make_sale(3)],
    fato_vendas=[
        make_fact_row("S1", data_transacao=date(2024, 3, 5), valor=None),
        make_fact_row("S2"),
        make_fact_row("s3", mes_referencia=None),
    ],
)
register_example(
    reports.monthly_restatements,
    "mes_referencia closed_count closed_revenue latest_count latest_revenue restated_by",
    [("2024-03", 2, 81, 2, 3, -78), ("2024-04", 1, 80, 1, 80, 0)],
    transaction_feed=[
        make_sale(1, valor_brl="1", received_at=MARCH_CUTOFF - ONE_MICROSECOND),
        make_sale(2, valor_brl="2", received_at=MARCH_CUTOFF),
        make_sale(3),
        make_sale(
            4, id_transacao="S3", data_transacao="1/4/2024", received_at=MARCH_CUTOFF
        ),
    ],
)
register_example(
    reports.linked_tax_id_groups,
    "cpf_padronizado group_id group_size",
    [
        (ANA, ANA, 3),
        (BIA, ANA, 3),
        (CAIO, ANA, 3),
        ("000.000.000-01", "000.000.000-01", 1),
    ],
    transaction_feed=[
        *(make_sale(1), make_sale(2, id_transacao="S1", cpf_aluno=CAIO)),
        *(make_sale(3, cpf_aluno=CAIO), make_sale(4, id_transacao="S3", cpf_aluno=BIA)),
        make_sale(5, id_transacao="s1", cpf_aluno="00000000001"),
    ],
)
register_example(
    reports.monthly_course_revenue,
    "mes_referencia curso sale_count priced_count revenue average_valor month_share",
    [
        ("2022-05", "Redes", 3, 2, 60, 30.0, 0.75),
        ("2022-05", None, 1, 1, 20, 20.0, 0.25),
        (None, "Redes", 1, 0, 0, None, None),
    ],
    fato_vendas=[
        *map(stored, (80, -20, None)),
        stored(20, curso=None),
        stored(None, mes_referencia=None),
    ],
)
register_example(
    reports.revenue_by_location,
    "geo_level uf cidade bairro sale_count revenue postal_codes",
    [
        ("total", None, None, None, 3, 3, 1),
        *[("uf", "ZA", None, None, 2, 3, 1), ("uf", None, None, None, 1, 0, 1)],
        ("cidade", "ZA", "Vila Alta", None, 2, 3, 1),
        ("cidade", None, "Vila Alta", None, 1, 0, 1),
        ("bairro", "ZA", "Vila Alta", "Centro", 2, 3, 1),
        ("bairro", None, "Vila Alta", None, 1, 0, 1),
    ],
    fato_vendas=[
        stored(1),
        stored(2, cep_cobranca=None),
        stored(None, uf=None, bairro=None),
    ],
)
register_example(
    reports.holiday_sales_effect,
    "uf holiday_days other_days holiday_sales other_sales uplift",
    [("ZA", 1, 6, 2, 1, 12.0), (None, 1, 6, 1, 0, None)],
    fato_vendas=[
        *(stored(data_transacao=date(2022, 12, day)) for day in (25, 25, 27)),
        stored(data_transacao=date(2022, 12, 25), uf=None),
        stored(data_transacao=date(2023, 1, 1), uf="ZB"),
    ],
    holiday_cache=[
        {"ano": 2022, "datas": [*[date(2022, 12, 25)] * 2, date(2023, 1, 1)]}
    ],
)
register_example(
    reports.top_courses_by_state,
    "course_rank curso revenue",
    [(1, "z", 2), (2, "B", 1), (3, "a", 1), (4, "c", 1), (5, "d", 1)],
    fato_vendas=[
        *(stored(1, curso=course) for course in "édcaBzz"),
        *(
            stored(9, curso=None),
            stored(9, uf=None),
            stored(9, curso="é"),
            stored(-9, curso="é"),
        ),
    ],
)
register_example(
    reports.daily_revenue_trend,
    "sale_day sale_count week_revenue month_to_date",
    [
        (date(2022, 4, 30), 1, 1, 1),
        *((date(2022, 5, day), 0, 1, 0) for day in range(1, 6)),
        *[(date(2022, 5, 6), 1, 11, 10), (date(2022, 5, 7), 1, 10, 10)],
    ],
    fato_vendas=[
        stored(1, data_transacao=date(2022, 4, 30), uf=None),
        stored(10, data_transacao=date(2022, 5, 6), uf=None),
        stored(None, data_transacao=date(2022, 5, 7), uf=None),
    ],
)
register_example(
    reports.course_engagement_summary,
    "curso sale_count measured_count mean_hours median_completion idle_revenue",
    [("Redes", 3, 2, 1.5, 25.0, 3), (None, 1, 0, None, None, 0)],
    fato_vendas=[
        stored(1, horas_assistidas=Decimal(0), percentual_conclusao=Decimal(10)),
        stored(2, horas_assistidas=None),
        stored(4, horas_assistidas=Decimal(3), percentual_conclusao=None),
        stored(None, curso=None, horas_assistidas=None, percentual_conclusao=None),
    ],
)
register_example(
    reports.engagement_join_coverage,
    "mes_referencia well_formed matched_students sales_only_students engagement_only_students "
    "sale_count matched_sales",
    [("2024-03", True, 1, 1, 1, 3, 2), ("03/2024", False, 0, 0, 1, 0, 0)],
    transaction_feed=[make_sale(1), make_sale(2), make_sale(3, cpf_aluno=BIA)],
    engagement_feed=[
        make_observation(1, horas_assistidas=None, percentual_conclusao=None),
        *(
            make_study_observation(2, "03/2024", student=BIA),
            make_study_observation(3, "2024-03", student=CAIO),
        ),
    ],
)
register_example(
    reports.last_known_engagement,
    "id_transacao engagement_month months_back horas_assistidas",
    [("S1", "2023-12", 3, None), ("S2", "2024-04", 0, 1.0), ("S3", None, None, None)],
    transaction_feed=[
        make_sale(1),
        make_sale(2, data_transacao="1/4/2024"),
        make_sale(3, cpf_aluno=BIA),
    ],
    engagement_feed=[
        *(
            make_study_observation(1, "2023-12", None),
            make_study_observation(2, "2023-11"),
        ),
        *(make_study_observation(3, "2023-13"), make_study_observation(4, "2024-04")),
    ],
)
register_example(
    reports.student_lifetime_summary,
    "cpf_padronizado sale_count course_count total_spent first_sale study_months last_study_month",
    [(ANA, 2, 1, 75, date(2024, 3, 5), 0, None), (BIA, 0, 0, 0, None, 1, "2024-01")],
    transaction_feed=[make_sale(1), make_sale(2, valor_brl="-5", plano_adquirido=None)],
    engagement_feed=[
        *(
            make_study_observation(1, "2024-01", student=BIA),
            make_study_observation(2, "2024-13", student=BIA),
        ),
        make_study_observation(3, "2024-01", "0", CAIO),
    ],
)
register_example(
    reports.cohort_retention,
    "cohort_month months_since active_students cohort_size retention",
    [("2024-03", 0, 1, 2, 0.5), ("2024-03", 10, 1, 2, 0.5)],
    transaction_feed=[
        make_sale(1),
        make_sale(2, data_transacao="1/4/2024"),
        make_sale(3, cpf_aluno=BIA),
    ],
    engagement_feed=[
        *(
            make_study_observation(seq, month)
            for seq, month in enumerate(("2024-02", "2024-03", "2025-01"))
        ),
        make_study_observation(3, "2024-03", student=CAIO),
    ],
)
register_example(
    reports.study_streaks,
    "first_month last_month month_count total_hours pause_before",
    [("2023-12", "2024-01", 2, 2.0, None), ("2024-03", "2024-03", 1, 1.0, 1)],
    engagement_feed=[
        *(make_study_observation(seq, f"2024-0{seq}") for seq in (1, 2, 3)),
        *(
            make_study_observation(4, "2023-12"),
            make_study_observation(5, "2024-02", "0"),
        ),
    ],
)
register_example(
    reports.next_course_paths,
    "from_course to_course step_count students mean_days next_share",
    [("Redes", "Redes", 1, 1, 4.0, 0.5), ("Redes", "Dados", 1, 1, 0.0, 0.5)],
    transaction_feed=[
        *(make_sale(1, data_transacao="1/3/2024"), make_sale(2, plano_adquirido=None)),
        *(make_sale(9, plano_adquirido="Dados"), make_sale(10)),
    ],
)
register_example(
    auditing.profile_fact_columns,
    "column_no total_rows null_rows distinct_values max_length",
    [
        *[(1, 3, 0, 3, 2), (2, 3, 1, 2, 1), (5, 3, 1, 1, None)],
        *((column_no, 3, 3, 0, None) for column_no in (3, 4, *range(6, 15))),
    ],
    fato_vendas=[
        {"id_transacao": "a", "cpf_aluno": "", "valor": Decimal(1)},
        {"id_transacao": "A", "cpf_aluno": "\U0001f393", "valor": Decimal(1)},
        {"id_transacao": "a "},
    ],
)
register_example(
    auditing.list_duplicate_keys,
    "table_name id_transacao occurrences",
    [("transaction_feed", None, 2), ("pending_report", "NULL", 2)],
    transaction_feed=[
        make_sale(seq, id_transacao=key)
        for seq, key in enumerate((None, None, "7", "07"))
    ],
    pending_report=[
        make_report_row(seq, key) for seq, key in enumerate(("NULL", "NULL", None, "7"))
    ],
)
register_example(
    loading.upsert_change_log,
    "id_transacao change_type changed_columns old_valor new_valor",
    [
        ("a", "unchanged", "", 80, 80),
        ("b", "update", "valor,uf", 80, None),
        ("B", "insert", "", None, 80),
    ],
    fato_vendas=[make_fact_row("a"), make_fact_row("b"), make_fact_row("c")],
    pending_report=[
        *(make_report_row(1, "a", valor="1"), make_report_row(2, "a", valor="79.995")),
        *(make_report_row(3, "b", valor="NaN", uf="za"), make_report_row(4, "B")),
        make_report_row(5, "c", report_id=2, uf="ZAB"),
    ],
)
register_example(
    lookups.stale_postal_entries,
    "cep old_uf new_uf stored_sales",
    [("04000001", "ZA", None, 2), ("1", None, "ZB", 0)],
    postal_cache=[
        {"cep": cep, "uf": uf}
        for cep, uf in {"04000001": "ZA", "1": None, "2": "ZA", "3": None}.items()
    ],
    postal_responses=answers("cep", "1", (200, {"uf": "ZB"}))
    + answers("cep", "2", (500, None)),
    fato_vendas=[stored(), stored()],
)
register_example(
    lookups.find_lookup_misses,
    "lookup_name lookup_key sale_rows is_cached",
    [
        ("postal", "04000001", 2, True),
        ("postal", "00000001", 1, False),
        ("holiday", "2024", 3, True),
    ],
    transaction_feed=[
        *(
            make_sale(1),
            make_sale(2, id_transacao="S1"),
            make_sale(3, cep_cobranca="1"),
        ),
        make_sale(4, cep_cobranca="2", cpf_aluno="?"),
    ],
    postal_cache=[{"cep": "04000001"}, {"cep": "1"}],
    holiday_cache=[{"ano": 2024, "datas": []}],
)
register_example(
    cleaning.engagement_discards,
    "seq reason kept_seq",
    [(1, "superseded", 2), (3, "bad_tax_id", None), (4, "no_month", None)],
    engagement_feed=[
        *(
            make_observation(1),
            make_observation(2, mes_referencia="2024-03-01", horas_assistidas=None),
        ),
        *(
            make_observation(3, cpf_aluno="1", mes_referencia=None),
            make_observation(4, mes_referencia=None),
        ),
        make_observation(5, mes_referencia=""),
    ],
)
register_example(
    lineage.fact_row_lineage,
    "id_transacao origin sale_seq engagement_seq postal_source holiday_source versions_accepted "
    "refused_since",
    [
        ("S2", "replaced", 3, 7, "service", "cache", 2, 1),
        ("S5", "inserted", 5, None, "cache", "cache", 1, 0),
        ("S0", "kept", None, None, None, None, 0, 1),
    ],
    transaction_feed=[
        *(
            make_sale(2),
            make_sale(3, id_transacao="S2"),
            make_sale(5, cpf_aluno=BIA, cep_cobranca="1"),
        ),
        *(make_sale(seq, delivery_id=2, id_transacao="S2") for seq in (1, 4)),
        make_sale(0, delivery_id=2, cpf_aluno="?"),
    ],
    engagement_feed=[make_observation(7, horas_assistidas=None)],
    postal_cache=[{"cep": "00000001"}],
    holiday_cache=[{"ano": 2024, "datas": []}],
    fato_vendas=[make_fact_row("S2"), make_fact_row("S0")],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict:
    """Return a future per selected example. They run concurrently because one alone leaves cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    data_dirs = {
        item.callspec.params["query"]: tmp_path_factory.mktemp("example")
        for item in selected_tests
    }

    def run_example(query):
        return query(
            spark, write_tables(data_dirs[query], **EXAMPLES[query][0])
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_example, query) for query in data_dirs}


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    _, columns, expected = EXAMPLES[query]
    rows = [
        tuple(row.values())
        for row in results[query].result().select(columns).to_pylist()
    ]
    assert (set(rows), len(rows)) == (set(expected), len(expected))
