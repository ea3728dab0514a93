"""Tests that a quarantine release does not reprocess unrelated sales. All data is synthetic."""

from coursemart.operators.versions import newer_than_stored
from coursemart.plans import quarantine
from coursemart.plans.runs import REPLAY_RUN_ID
from coursemart.sources import keyed
from coursemart.sources.published import read_published
from tests.odd_tables import answers, make_sale, write_tables
from tests.support import to_sorted_tuples
from tests.test_daily_job import TABLES


def test_only_versions_of_released_sales_are_compared(spark, tmp_path, monkeypatch):
    compared_ids = []

    def spy_newer_than_stored(incoming_df, stored_df, keys):
        compared_ids.extend(to_sorted_tuples(stored_df, "id_transacao"))
        return newer_than_stored(incoming_df, stored_df, keys)

    monkeypatch.setattr(quarantine, "newer_than_stored", spy_newer_than_stored)
    monkeypatch.setattr(keyed, "_MOST_GATHERED_ROWS", 0)
    tables = {
        "transaction_feed": [
            make_sale(1),
            make_sale(2),
            make_sale(3, id_transacao="S2", cep_cobranca="777"),
        ],
        "postal_responses": answers(
            "cep", "00000777", (400, None), (200, {"state": "ZA"})
        ),
        "fato_vendas": [],
    }
    data_dir = write_tables(tmp_path / "data", **TABLES | tables)
    fact_df = quarantine.release_quarantined_sales(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(fact_df, "id_transacao", "cep_cobranca") == [
        ("S1", "04000001"),
        ("S2", "00000777"),
    ]
    assert compared_ids == [("S2",)]
    versions_df = read_published(spark, f"{tmp_path}/runs/{REPLAY_RUN_ID}/versions")
    assert to_sorted_tuples(versions_df, "id_transacao", "seq") == [
        ("S1", 1),
        ("S2", 3),
    ]
