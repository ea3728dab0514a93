"""Tests for row-level quarantine, release and late-arriving data. All data is synthetic."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from coursemart.plans.feeds import Feeds
from coursemart.plans.quarantine import (
    FOLLOW_UP_TIMESTAMP,
    QuarantineRun,
    release_quarantined_sales,
)
from coursemart.plans.reloading import reload_late_engagement
from coursemart.plans.runs import REPLAY_RUN_ID, RetryPolicy
from coursemart.plans.warehouse import REPLAY_TIMESTAMP, Warehouse
from coursemart.schemas import FACT
from coursemart.sources.published import read_published
from tests.odd_tables import (
    RECEIVED_AT,
    answers,
    make_fact_row,
    make_observation,
    make_sale,
    write_tables,
)
from tests.support import SimulatedCrash, fail_first_calls, to_sorted_tuples
from tests.test_daily_job import TABLES

PROCESSED_AT_COLUMN = "data_processamento_utc"
BUSY = (503, None)
REFUSED = (400, None)
FOUND = (200, {"state": "ZA"})


def _open(spark, work_dir: Path, **tables) -> tuple[Feeds, Warehouse]:
    data_dir = write_tables(work_dir / "data", **TABLES | tables)
    return Feeds.from_tables(spark, data_dir), Warehouse.from_tables(
        spark, data_dir, str(work_dir)
    )


def test_each_run_retains_its_raw_quarantined_rows(spark, tmp_path):
    feeds, warehouse = _open(spark, tmp_path)
    first_run = QuarantineRun(warehouse, "first")
    summary = first_run.run(feeds)
    assert (summary["quarantined"], summary["total_registros_destino"]) == (4, 6)
    valid_feeds = replace(feeds, sales=feeds.sales.where("seq < 4"))
    summary = QuarantineRun(warehouse, "second").run(valid_feeds)
    assert (summary["quarantined"], summary["total_registros_destino"]) == (0, 6)
    assert to_sorted_tuples(
        first_run.quarantine(), "seq", "reason", "valor", "cep_cobranca"
    ) == [
        (4, "invalid", "R$ 80,00", "04000-001"),
        (6, "lookup_failed", "R$ 80,00", "500"),
        (7, "lookup_failed", "R$ 80,00", "04000-001"),
        (9, "too_large", "1e10", "04000-001"),
    ]


def test_unreadable_files_are_counted_and_failed_run_resumes(
    spark, tmp_path, monkeypatch
):
    valid_csv = "id_transacao;cpf_aluno;data_transacao;valor;curso;cep_cobranca\n"
    valid_csv += "7;11122233344;5/3/24;;;1"
    for name, content in {
        "a.csv": valid_csv,
        "b.csv": valid_csv + ";",
        "c.csv": "",
        "d.json": "[",
    }.items():
        (tmp_path / name).write_text(content)
    _, warehouse = _open(spark, tmp_path)
    feeds = Feeds.from_folders(spark, f"{tmp_path}/*.csv", f"{tmp_path}/*.json")
    run = QuarantineRun(warehouse, "run")
    monkeypatch.setattr(
        warehouse.target, "upsert", fail_first_calls(warehouse.target.upsert, times=2)
    )
    with pytest.raises(SimulatedCrash):
        run.run(feeds, retry=RetryPolicy(times=1, wait_seconds=0))

    monkeypatch.setattr(run, "_extract", lambda *_: pytest.fail("extracted again"))
    summary = run.run(feeds)
    assert (summary["skipped_files"], summary["total_registros_destino"]) == (3, 3)
    statuses = [
        status
        for _, status in to_sorted_tuples(run.files().read(), "file_name", "verdict")
    ]
    assert statuses == ["ok", "unreadable", "unreadable", "unreadable"]


def test_quarantined_sales_are_released_within_three_retry_rounds(spark, tmp_path):
    feed = [
        make_sale(1, id_transacao="old", cep_cobranca="1"),
        make_sale(2, id_transacao="corrected", cep_cobranca="1"),
        make_sale(3, id_transacao="corrected"),
        make_sale(4, cep_cobranca="2"),
        make_sale(5, cep_cobranca="3"),
        make_sale(6, cep_cobranca="1", valor_brl="1e10"),
        make_sale(7, data_transacao="1/1/2042"),
        make_sale(8, data_transacao="1/1/2043"),
        make_sale(9, cpf_aluno="?"),
    ]
    postal_responses = [
        *answers("cep", "00000001", *[BUSY] * 5, FOUND),
        *answers("cep", "00000002", REFUSED, *[BUSY] * 11, FOUND),
        *answers("cep", "00000003", *[REFUSED] * 4, FOUND),
    ]
    holiday_responses = TABLES["holiday_responses"] + answers(
        "ano", 2042, (404, None), (200, [])
    )
    _, warehouse = _open(
        spark,
        tmp_path,
        transaction_feed=feed,
        postal_responses=postal_responses,
        holiday_responses=holiday_responses,
    )
    target_df = release_quarantined_sales(spark, f"{tmp_path}/data", str(tmp_path))
    assert to_sorted_tuples(
        target_df, "id_transacao", "cep_cobranca", PROCESSED_AT_COLUMN
    ) == [
        ("S4", "00000002", _to_naive_local_time(FOLLOW_UP_TIMESTAMP)),
        ("S7", "04000001", _to_naive_local_time(FOLLOW_UP_TIMESTAMP)),
        ("corrected", "04000001", _to_naive_local_time(REPLAY_TIMESTAMP)),
        ("old", "00000001", _to_naive_local_time(FOLLOW_UP_TIMESTAMP)),
        (
            "untouched",
            "04000001",
            _to_naive_local_time(make_fact_row("")[PROCESSED_AT_COLUMN]),
        ),
    ]
    quarantined_df = QuarantineRun(warehouse, REPLAY_RUN_ID).quarantine()
    expected_reasons = {
        5: "lookup_failed",
        6: "too_large",
        8: "lookup_failed",
        9: "invalid",
    }
    assert dict(to_sorted_tuples(quarantined_df, "seq", "reason")) == expected_reasons
    assert to_sorted_tuples(warehouse.holidays.entries(), "ano") == [(2024,), (2042,)]


def test_release_does_not_overwrite_rows_from_later_run(spark, tmp_path):
    feeds, warehouse = _open(
        spark,
        tmp_path,
        transaction_feed=[make_sale(1), make_sale(2)],
        postal_responses=answers("cep", "04000001", REFUSED, FOUND),
        fato_vendas=[],
    )
    run = QuarantineRun(warehouse, "run")
    run.run(feeds, REPLAY_TIMESTAMP)
    newer_row = make_fact_row(
        "S1",
        curso="Later",
        **{PROCESSED_AT_COLUMN: REPLAY_TIMESTAMP + timedelta(hours=1)},
    )
    warehouse.target.upsert(spark.createDataFrame([newer_row], FACT))
    assert run.release()["quarantined"] == 0
    assert to_sorted_tuples(warehouse.target.read(), "id_transacao", "curso") == [
        ("S1", "Later"),
        ("S2", "Redes"),
    ]


def test_late_engagement_reload_skips_unstored_versions_and_overflows(spark, tmp_path):
    late_received_at = RECEIVED_AT + timedelta(microseconds=1)
    feed = [
        make_sale(1),
        make_sale(2),
        make_sale(3, id_transacao="S2", valor_brl="1e10"),
        make_sale(4, data_transacao="5/4/2024"),
        make_sale(5, received_at=late_received_at),
    ]
    observations = [
        make_observation(1),
        make_observation(2, received_at=late_received_at, horas_assistidas="6.501"),
        make_observation(
            3,
            received_at=late_received_at,
            mes_referencia="2024-04",
            percentual_conclusao="1000",
        ),
    ]
    _open(
        spark,
        tmp_path,
        transaction_feed=feed,
        engagement_feed=observations,
        fato_vendas=[],
    )
    target_df = reload_late_engagement(spark, f"{tmp_path}/data", str(tmp_path))
    assert to_sorted_tuples(
        target_df, "id_transacao", "horas_assistidas", PROCESSED_AT_COLUMN
    ) == [
        ("S1", Decimal("6.50"), _to_naive_local_time(FOLLOW_UP_TIMESTAMP)),
        ("S2", Decimal("6.50"), _to_naive_local_time(REPLAY_TIMESTAMP)),
        ("S4", None, _to_naive_local_time(REPLAY_TIMESTAMP)),
        ("S5", Decimal("6.50"), _to_naive_local_time(REPLAY_TIMESTAMP)),
    ]
    skipped_df = read_published(spark, f"{tmp_path}/skipped_reloads")
    assert to_sorted_tuples(skipped_df) == [
        ("S2", "version_not_stored"),
        ("S4", "too_large"),
    ]


def _to_naive_local_time(timestamp):
    """Convert a timestamp to naive local time, matching what Spark returns to Python."""
    return timestamp.astimezone().replace(tzinfo=None)
