"""Tests that jobs built on the daily load reuse its large-table join strategy. All data is synthetic."""

import pytest

from coursemart.plans import daily, quarantine
from coursemart.sources import keyed
from tests import support
from tests.odd_tables import make_sale, write_tables
from tests.test_daily_job import TABLES
from tests.traffic import record_written_plans, extract_shuffle_keys


@pytest.fixture
def run_as_if_large(spark, tmp_path, monkeypatch):
    def run_job(job, **tables):
        monkeypatch.setattr(keyed, "_MOST_GATHERED_ROWS", 0)
        plans = record_written_plans(monkeypatch)
        with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            result_df = job(spark, write_tables(tmp_path, **TABLES | tables))
        (enrichment_plan,) = (
            plans[path] for path in plans if path.split("/")[-2] in ("report", "judged")
        )
        assert "cep_cobranca" not in extract_shuffle_keys(enrichment_plan)
        return result_df

    return run_job


def test_correction_with_recovered_date_updates_sale_month(run_as_if_large):
    feed = [
        make_sale(1),
        make_sale(2),
        make_sale(3, id_transacao="S2", data_transacao="7 April 2024"),
    ]
    fact_df = run_as_if_large(
        daily.etl_with_recovered_dates, transaction_feed=feed, fato_vendas=[]
    )
    months = support.to_sorted_tuples(fact_df, "id_transacao", "mes_referencia")
    assert months == [("S1", "2024-03"), ("S2", "2024-04")]


def test_delivery_refusals(run_as_if_large, tmp_path):
    result_df = run_as_if_large(daily.delivery_refusals)
    assert support.assert_matches_reference(
        result_df, "delivery_refusals", str(tmp_path)
    )


def test_run_metrics(run_as_if_large, tmp_path):
    result_df = run_as_if_large(daily.run_metrics)
    assert support.assert_matches_reference(result_df, "run_metrics", str(tmp_path))


def test_quarantined_sales(run_as_if_large, tmp_path):
    result_df = run_as_if_large(quarantine.quarantined_sales)
    assert support.assert_matches_reference(
        result_df, "quarantined_sales", str(tmp_path)
    )
