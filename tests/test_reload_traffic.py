"""Tests that reloading engagement avoids unnecessary I/O. All data is synthetic."""

from coursemart.plans.reloading import reload_late_engagement
from coursemart.sources import keyed
from tests.support import assert_matches_reference
from tests.traffic import record_checkpointed_columns


def test_reload_does_not_checkpoint_timeline(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(keyed, "_MOST_GATHERED_ROWS", 0)
    checkpointed_columns = record_checkpointed_columns(spark, monkeypatch)
    fact_df = reload_late_engagement(spark, awkward_dir)
    assert assert_matches_reference(fact_df, "reload_late_engagement", awkward_dir)
    assert "id_transacao" not in checkpointed_columns
