"""Test that the recommender keeps its intermediate tables small. Data is synthetic."""

from coursemart.models.offers import recommend_courses
from coursemart.operators.joins import LOOKUP_BYTES_SETTING
from tests.support import settings, to_sorted_tuples
from tests.traffic import record_checkpointed_columns


def test_purchases_are_not_checkpointed(spark, awkward_dir, monkeypatch):
    checkpointed_columns = record_checkpointed_columns(spark, monkeypatch)
    assert recommend_courses(spark, awkward_dir).count()
    assert "cpf_padronizado" not in checkpointed_columns


def test_recommendations_unchanged_when_rankings_exceed_broadcast_limit(
    spark, awkward_dir
):
    with settings(spark, {LOOKUP_BYTES_SETTING: 0}):
        shuffle_join_rows = to_sorted_tuples(recommend_courses(spark, awkward_dir))
    assert shuffle_join_rows == to_sorted_tuples(recommend_courses(spark, awkward_dir))
