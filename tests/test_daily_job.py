"""Tests for the daily job's outputs and failure handling. All data is synthetic."""

import uuid
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from coursemart.errors import ColumnError, FailedStageError
from coursemart.plans import daily, files, runs, stages
from coursemart.plans.backlog import run_each_delivery
from coursemart.plans.cleaning import recover_free_form_dates
from coursemart.plans.daily import run_daily_job
from coursemart.plans.feeds import Feeds
from coursemart.plans.runs import RetryPolicy, read_run_history
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, Warehouse
from coursemart.schemas import FACT
from tests.odd_tables import (
    RECEIVED_AT,
    SCHEMAS,
    answers,
    make_fact_row,
    make_observation,
    make_sale,
    write_tables,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_reference,
    run_reference_query,
    fail_first_calls,
    stored_rows,
    to_sorted_tuples,
)

NO_WAIT_RETRY = RetryPolicy(wait_seconds=0)
EXPECTED_COUNTS = dict(zip(daily.RUN_COUNTS, (8, 1, 5, 2, 1, 3, 3, 3)))

TABLES = {
    "transaction_feed": [
        make_sale(1, id_transacao="old", plano_adquirido=None),
        make_sale(2, id_transacao="new", valor_brl="1"),
        make_sale(3, id_transacao="new", data_transacao="2024-04-21"),
        make_sale(4, delivery_id=2, id_transacao="new", cpf_aluno="?"),
        make_sale(5, delivery_id=2, cep_cobranca="404"),
        make_sale(6, delivery_id=3, cep_cobranca="500"),
        make_sale(7, delivery_id=3, data_transacao="1/1/2042"),
        make_sale(8, delivery_id=3),
        make_sale(9, delivery_id=4, valor_brl="1e10"),
        make_sale(10, delivery_id=4),
    ],
    "engagement_feed": [make_observation(2), make_observation(1, horas_assistidas="1")],
    "postal_responses": [
        *answers("cep", "04000001", (200, {"city": "Vila Alta", "uf": "ZA"})),
        *answers("cep", "00000500", (500, None)),
    ],
    "holiday_responses": answers("ano", 2024, (200, [{"date": "2024-04-21"}])),
    "fato_vendas": [make_fact_row("old"), make_fact_row("untouched")],
}


@pytest.fixture
def setup(spark, tmp_path):
    def create_feeds_and_warehouse(**overrides) -> tuple[Feeds, Warehouse]:
        data_dir = write_tables(tmp_path / "data", **TABLES | overrides)
        warehouse = Warehouse.from_tables(spark, data_dir, str(tmp_path / "warehouse"))
        return Feeds.from_tables(spark, data_dir), warehouse

    return create_feeds_and_warehouse


def _get_run_counts(run: daily.Run) -> dict:
    return {name: run.summary[name] for name in daily.RUN_COUNTS}


def test_run_loads_valid_deliveries_and_records_rejections(setup):
    feeds, warehouse = setup()
    run = run_daily_job(feeds, warehouse, "first", REPLAY_TIMESTAMP)

    columns = (
        "id_transacao",
        "cpf_aluno",
        "curso",
        "venda_em_feriado",
        "horas_assistidas",
    )
    assert to_sorted_tuples(warehouse.target.read(), *columns) == [
        ("new", "***.222.333-**", "Redes", True, None),
        ("old", "***.222.333-**", None, False, Decimal("6.50")),
        ("untouched", "***.222.333-**", "Redes", False, Decimal("6.50")),
    ]
    assert to_sorted_tuples(run.tables.refusals()) == [
        (2, "invalid", 1, "cpf_aluno"),
        (3, "lookup_failed", 2, "data_transacao,cep_cobranca"),
        (4, "too_large", 1, "valor"),
    ]
    assert to_sorted_tuples(warehouse.postal.entries(), "cep") == [
        ("00000404",),
        ("04000001",),
    ]
    assert to_sorted_tuples(warehouse.holidays.entries()) == [(2024, ["2024-04-21"])]
    assert to_sorted_tuples(run.tables.findings.read(), "passed") == [(True,)] * 3
    assert (_get_run_counts(run), run.failed) == (EXPECTED_COUNTS, False)
    assert run.summary["tabela_destino"] == "fato_vendas"
    assert [
        count for name, count in run.summary.items() if name.startswith("refused_")
    ] == [1] * 3

    (report_path,) = Path(run.summary["report_location"]).glob("*.csv")
    header, *lines = report_path.read_text().splitlines()
    assert header.split(",") == FACT.names
    # S9 and S10 are in the report because the overflow in their delivery is only detected at load.
    assert [line.partition(",")[0] for line in lines] == [
        "S10",
        "S9",
        "new",
        "new",
        "old",
    ]
    assert not any("111" in line or "Inventado" in line for line in lines)
    assert "nome_aluno" not in run.tables.sales.read().columns


def test_rerun_changes_only_processing_timestamp(setup):
    feeds, warehouse = setup()
    run_daily_job(feeds, warehouse, "first", REPLAY_TIMESTAMP)
    before_df = warehouse.target.read()
    assert _get_run_counts(run_daily_job(feeds, warehouse, "second")) == EXPECTED_COUNTS
    after_df = warehouse.target.read()
    timestamp_col = "data_processamento_utc"
    assert to_sorted_tuples(after_df.drop(timestamp_col)) == to_sorted_tuples(
        before_df.drop(timestamp_col)
    )
    assert after_df.where(after_df[timestamp_col] > REPLAY_TIMESTAMP).count() == 2


def test_stage_retries_three_times_without_double_counting(setup, monkeypatch):
    feeds, warehouse = setup()
    monkeypatch.setattr(
        warehouse.target, "upsert", fail_first_calls(warehouse.target.upsert, times=3)
    )
    run = run_daily_job(feeds, warehouse, "run", retry=NO_WAIT_RETRY)
    assert _get_run_counts(run) == EXPECTED_COUNTS
    assert run.tables.refusals().count() == 3


def test_crashed_run_resumes_after_last_completed_stage(setup, monkeypatch):
    feeds, warehouse = setup()
    monkeypatch.setattr(
        stages, "transform", fail_first_calls(stages.transform, times=4)
    )
    with pytest.raises(SimulatedCrash):
        run_daily_job(feeds, warehouse, "run", retry=NO_WAIT_RETRY)
    assert (
        to_sorted_tuples(warehouse.target.read(), "data_transacao")
        == [(date(2022, 5, 9),)] * 2
    )

    monkeypatch.setattr(stages, "extract", lambda *_: pytest.fail("extracted again"))
    assert (
        _get_run_counts(run_daily_job(feeds, warehouse, "run", retry=NO_WAIT_RETRY))
        == EXPECTED_COUNTS
    )


def test_missing_columns_fail_run_without_retry(setup, monkeypatch):
    feeds, warehouse = setup()
    monkeypatch.setattr(runs.time, "sleep", lambda _: pytest.fail("waited for a retry"))
    incomplete_feeds = replace(feeds, engagement=feeds.engagement.drop("cpf_aluno"))
    with pytest.raises(ColumnError, match="engagement: cpf_aluno"):
        run_daily_job(incomplete_feeds, warehouse, "run")
    assert not list(Path(warehouse.folder).glob("**/*.parquet"))


def test_naive_timestamp_fails_fast(setup):
    feeds, warehouse = setup()
    with pytest.raises(ValueError, match="time zone"):
        run_daily_job(feeds, warehouse, "run", datetime(2025, 1, 2), NO_WAIT_RETRY)
    assert not Path(warehouse.folder).exists()


def test_audit_failure_marks_run_failed_without_rollback(setup):
    feeds, warehouse = setup(
        fato_vendas=[make_fact_row("exposed", cpf_aluno="111.222.333-44")]
    )
    run = run_daily_job(feeds, warehouse, "run")
    assert (run.failed, run.summary["broken_rule"]) == (True, "masked_tax_id")
    assert to_sorted_tuples(warehouse.target.read(), "id_transacao") == [
        ("exposed",),
        ("new",),
        ("old",),
    ]


def test_strict_runs_raise_on_failure_and_match_backlog_run(spark, setup, tmp_path):
    extra_sales = [
        make_sale(0, delivery_id=6, id_transacao="new", plano_adquirido="Later run"),
        make_sale(11, delivery_id=5, cep_cobranca="404", data_transacao="1/1/2042"),
        make_sale(12, delivery_id=6, id_transacao="exposed"),
    ]
    feeds, warehouse = setup(
        transaction_feed=TABLES["transaction_feed"] + extra_sales,
        fato_vendas=[
            make_fact_row("old"),
            make_fact_row("exposed", cpf_aluno="111.222.333-44"),
        ],
    )
    failures = []
    for delivery_id in range(1, 7):
        delivery_feeds = replace(
            feeds, sales=feeds.sales.where(f"delivery_id = {delivery_id}")
        )
        try:
            run_daily_job(
                delivery_feeds,
                warehouse,
                str(delivery_id),
                REPLAY_TIMESTAMP,
                NO_WAIT_RETRY,
                strict=True,
            )
        except FailedStageError as error:
            failures.append((error.stage, error.count))
    assert failures == [
        ("audit", 1),
        ("extract", 1),
        ("transform", 2),
        ("load", 1),
        ("transform", 1),
    ]
    assert [
        (run["failed_stage"], run.get("faults")) for run in read_run_history(warehouse)
    ] == [
        *failures,
        (None, None),
    ]

    backlog_warehouse = Warehouse.from_tables(
        spark, f"{tmp_path}/data", f"{tmp_path}/at-once"
    )
    history_df = run_each_delivery(feeds, backlog_warehouse, "all", REPLAY_TIMESTAMP)
    assert to_sorted_tuples(history_df.drop("tabela_destino")) == [
        (1, "audit", 0, 3, 1, 1, 3),
        (2, "extract", 1, 0, 1, 1, 3),
        (3, "transform", 2, 0, 1, 1, 3),
        (4, "load", 1, 0, 1, 1, 3),
        (5, "transform", 1, 0, 2, 1, 3),
        (6, None, 0, 2, 2, 1, 3),
    ]
    assert to_sorted_tuples(backlog_warehouse.target.read()) == to_sorted_tuples(
        warehouse.target.read()
    )
    assert to_sorted_tuples(backlog_warehouse.postal.entries()) == to_sorted_tuples(
        warehouse.postal.entries()
    )


def test_delivery_loads_when_free_form_dates_are_recovered(spark, tmp_path):
    rows = [
        make_sale(1, data_transacao="pago em 21 de Abril de 2024, 25:10"),
        make_sale(2),
        make_sale(3, delivery_id=2, data_transacao="30/02/2024 ou 01/03/2024"),
        make_sale(4, delivery_id=2),
    ]
    data_dir = write_tables(
        tmp_path, **TABLES | {"transaction_feed": rows, "fato_vendas": []}
    )
    loaded_df = daily.etl_with_recovered_dates(spark, data_dir)
    columns = ("id_transacao", "data_transacao", "mes_referencia", "venda_em_feriado")
    assert to_sorted_tuples(loaded_df, *columns) == [
        ("S1", date(2024, 4, 21), "2024-04", True),
        ("S2", date(2024, 3, 5), "2024-03", False),
    ]
    assert daily.extract_job(spark, data_dir).where("feed = 'transactions'").isEmpty()


def test_recovered_dates_load_same_as_iso_dates(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    tables = {name: stored_rows(data_dir, name) for name in SCHEMAS}
    recovered_dates = dict(
        to_sorted_tuples(
            recover_free_form_dates(spark, data_dir), "seq", "data_transacao"
        )
    )
    for row in tables["transaction_feed"]:
        if recovered_date := recovered_dates.get(row["seq"]):
            row["data_transacao"] = recovered_date.isoformat()
    loaded_df = daily.etl_with_recovered_dates(spark, data_dir)
    row_count = assert_matches_reference(
        loaded_df, "daily_sales_etl", write_tables(tmp_path, **tables)
    )
    assert row_count > run_reference_query("daily_sales_etl", data_dir).num_rows


def test_file_drop_etl_matches_feed_etl(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"

    def to_feed_rows(records_df) -> list[dict]:
        sorted_rows = records_df.orderBy("file_id", "record_no").collect()
        return [
            row.asDict()
            | {"seq": seq, "delivery_id": row.file_id, "received_at": RECEIVED_AT}
            for seq, row in enumerate(sorted_rows)
        ]

    column_mapping = {"valor": "valor_brl", "curso": "plano_adquirido"}
    sales_df = files.read_transaction_files(spark, data_dir).withColumnsRenamed(
        column_mapping
    )
    reference_dir = write_tables(
        tmp_path,
        transaction_feed=to_feed_rows(sales_df),
        engagement_feed=to_feed_rows(files.read_engagement_files(spark, data_dir)),
        postal_responses=stored_rows(data_dir, "postal_responses"),
        holiday_responses=stored_rows(data_dir, "holiday_responses"),
    )
    loaded_df = daily.file_drop_etl(spark, data_dir)
    assert assert_matches_reference(loaded_df, "daily_sales_etl", reference_dir) > 1000
