"""Test that a stream's first batch, possibly a full backlog, is not copied. Data is synthetic."""

from coursemart.sources import keyed
from coursemart.streaming.incremental import incremental_load
from tests.support import assert_matches_reference
from tests.traffic import record_checkpointed_columns


def test_sales_and_engagement_are_not_checkpointed(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(keyed, "_MOST_GATHERED_ROWS", 0)
    checkpointed_columns = record_checkpointed_columns(spark, monkeypatch)
    facts_df = incremental_load(spark, awkward_dir)
    assert assert_matches_reference(facts_df, "daily_sales_etl", awkward_dir)
    assert not checkpointed_columns & {"id_transacao", "horas_assistidas"}
