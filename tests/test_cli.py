"""End-to-end CLI tests, from input files to the warehouse. All data is synthetic."""

import json

import pytest

from coursemart.cli import main
from coursemart.plans.warehouse import Warehouse, fact_table
from coursemart.schemas import FACT, FILE_STATUSES, HOLIDAY_LOOKUP
from coursemart.sources.published import LogTable
from tests.catalog import QUERY_NAMES
from tests.odd_tables import answers, make_fact_row, write_tables
from tests.support import assert_matches_reference, to_sorted_tuples

SALES_CSV = (
    "id_transacao;cpf_aluno;nome_aluno;data_transacao;valor_brl;plano_adquirido;cep_cobranca\n"
    "007;11122233344;Nome Inventado;21/04/2024;R$ 1.080,50;Automação;04000-001\n"
)
ENGAGEMENT_RECORDS = [
    {"cpf_aluno": 11122233344, "mes_referencia": "2024-04-30", "horas_assistidas": 6.5}
]


@pytest.fixture
def target(spark, tmp_path):
    return fact_table(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def run(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        postal_responses=answers("cep", "04000001", (200, {"city": "Vila Alta"})),
        holiday_responses=answers("ano", 2024, (200, [{"date": "2024-04-21"}])),
    )

    def run_command(
        command: str, *options: str, warehouse: str = "warehouse"
    ) -> tuple[int, dict]:
        exit_code = main(
            [
                command,
                f"--warehouse={tmp_path}/{warehouse}",
                f"--postal-service={data_dir}/postal_responses.parquet",
                f"--holiday-service={data_dir}/holiday_responses.parquet",
                *options,
            ]
        )
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_command


@pytest.fixture
def deliver(tmp_path):
    def write_input_files(sales_csv: str) -> list[str]:
        (tmp_path / "sales.csv").write_text(sales_csv, encoding="latin-1")
        (tmp_path / "engagement.json").write_text(json.dumps(ENGAGEMENT_RECORDS))
        return [
            f"--sales={tmp_path}/sales.csv",
            f"--engagement={tmp_path}/engagement.json",
        ]

    return write_input_files


@pytest.mark.parametrize(
    "mode", [[], ["--bulk"], ["--line-delimited"], ["--bulk", "--quarantine"]], ids=str
)
def test_daily_loads_fact_table(run, deliver, target, mode):
    exit_code, summary = run("daily", *deliver(SALES_CSV), *mode)
    assert (exit_code, summary["total_registros_destino"]) == (0, 1)
    (row,) = target.read().drop("data_processamento_utc").collect()
    assert ",".join("" if value is None else str(value) for value in row) == (
        "007,***.222.333-**,2024-04-21,2024-04,1080.50,Automação,04000001,Vila Alta,,,True,6.50,"
    )


def test_catch_up_loads_only_new_files(spark, run, target, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (tmp_path / "engagement.json").write_text(json.dumps(ENGAGEMENT_RECORDS))
    options = (f"--sales={landing_dir}", f"--engagement={tmp_path}/engagement.json")
    (landing_dir / "b.csv").write_text(SALES_CSV, encoding="latin-1")
    (landing_dir / "c.csv").write_text(
        SALES_CSV.replace("007", "008"), encoding="latin-1"
    )
    (landing_dir / "empty.csv").touch()
    assert run("catch-up", *options)[1]["registros_carregados"] == 2

    (landing_dir / "a.csv").write_text(
        SALES_CSV.replace("Automação", "Redes"), encoding="latin-1"
    )
    (landing_dir / "d.csv").write_text(
        SALES_CSV.replace("cep_cobranca", "cep"), encoding="latin-1"
    )
    assert run("catch-up", *options)[1]["registros_carregados"] == 1
    assert to_sorted_tuples(
        target.read(), "id_transacao", "curso", "horas_assistidas"
    ) == [
        ("007", "Redes", 6.5),
        ("008", "Automação", 6.5),
    ]
    statuses_df = LogTable(
        spark, f"{tmp_path}/warehouse/incremental/files", FILE_STATUSES
    ).read()
    statuses = [
        status for _, status in to_sorted_tuples(statuses_df, "file_name", "verdict")
    ]
    assert statuses == ["ok", "ok", "ok", "missing_columns", "unreadable"]


def test_report_loads_into_another_warehouse(spark, run, deliver, target, tmp_path):
    _, summary = run("daily", *deliver(SALES_CSV))
    exit_code, load_summary = run(
        "load", f"--reports={summary['report_location']}", warehouse="other"
    )
    assert (exit_code, load_summary["registros_carregados"]) == (0, 1)
    assert to_sorted_tuples(
        fact_table(spark, f"{tmp_path}/other").read()
    ) == to_sorted_tuples(target.read())


def test_bulk_run_fails_on_missing_column(run, deliver):
    assert run(
        "daily", "--bulk", *deliver(SALES_CSV.replace("cep_cobranca", "cep"))
    ) == (1, {})


def test_strict_run_fails_and_logs_invalid_row_count(run, deliver, target, caplog):
    assert run("daily", "--strict", *deliver(SALES_CSV + "008;?\n009;?\n")) == (1, {})
    assert "Stage extract failed with 2 bad rows" in caplog.text
    assert [entry["failed_stage"] for entry in run("history")[1]["runs"]] == ["extract"]
    assert target.read().isEmpty()


def test_load_fails_and_logs_missing_path(run, tmp_path, caplog):
    assert run("load", f"--reports={tmp_path}/nowhere") == (1, {})
    assert "nowhere" in caplog.text


def test_audit_repair_and_backfill(spark, run, target):
    invalid_row = make_fact_row(
        "a", cpf_aluno="111 222 333 44", cidade=None, uf=None, bairro=None
    )
    target.upsert(spark.createDataFrame([invalid_row], FACT))
    assert run("audit")[0] == 1
    assert run("repair-masks")[1]["repaired"] == 1
    assert run("audit")[0] == 0
    assert run("repair-masks")[1]["repaired"] == 0
    assert [run("backfill-locations") for _ in range(2)] == [
        (0, {"filled": 1}),
        (0, {"filled": 0}),
    ]
    assert to_sorted_tuples(target.read(), "cpf_aluno", "cidade") == [
        ("***.222.333-**", "Vila Alta")
    ]


def test_redact_text_masks_tax_id_in_current_files(
    spark, run, target, tmp_path, capsys
):
    rows = [make_fact_row(str(i)) for i in range(30)] + [
        make_fact_row("leak", curso="de 55566677788")
    ]
    target.upsert(spark.createDataFrame(rows, FACT))
    (unredacted_dir,) = target.locations()
    assert [run("redact-text")[1] for _ in range(2)] == [
        {"redacted": 1},
        {"redacted": 0},
    ]
    assert main(["locations", f"--warehouse={tmp_path}/warehouse"]) == 0
    locations = json.loads(capsys.readouterr().out)
    courses_df = spark.read.parquet(*locations["current"]).select("curso").distinct()
    assert to_sorted_tuples(courses_df) == [("Redes",), ("de ***.666.777-**",)]
    assert locations["superseded"] == [unredacted_dir.rpartition("/")[0]]


def test_holiday_flags_are_corrected_from_lookup(spark, run, target, tmp_path):
    target.upsert(spark.createDataFrame([make_fact_row("a")], FACT))
    holidays_df = spark.createDataFrame([(2022, ["2022-05-09"])], HOLIDAY_LOOKUP)
    Warehouse.open(spark, f"{tmp_path}/warehouse").holidays.add(holidays_df)
    assert run("correct-holidays") == (0, {"corrected": 1})
    assert to_sorted_tuples(target.read(), "venda_em_feriado") == [(True,)]


def test_lists_jobs_and_runs_job_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert {query.__name__ for query in QUERY_NAMES} <= json.loads(
        capsys.readouterr().out
    ).keys()

    options = [
        f"--tables={awkward_dir}",
        f"--output={tmp_path}/out",
        f"--work-dir={tmp_path}/work",
    ]
    assert main(["run", "invalid_sales", *options]) == 0
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/out"), "invalid_sales", awkward_dir
    )
    assert (tmp_path / "work" / "invalid_sales").is_dir()
