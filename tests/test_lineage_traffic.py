"""Test that lineage tracing does not repeat a run's shuffle joins. Data is synthetic."""

from coursemart.plans.lineage import fact_row_lineage
from tests.support import assert_matches_reference, settings
from tests.traffic import record_written_plans, extract_shuffle_keys


def test_sales_and_engagement_are_joined_once(spark, awkward_dir, monkeypatch):
    plans = record_written_plans(monkeypatch)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lineage_df = fact_row_lineage(spark, awkward_dir)
    assert assert_matches_reference(lineage_df, "fact_row_lineage", awkward_dir)
    student_shuffle_paths = [
        path
        for path, plan in plans.items()
        if "cpf_padronizado" in extract_shuffle_keys(plan)
    ]
    assert [path.split("/")[-2] for path in student_shuffle_paths] == [
        "stage_engagement",
        "report",
    ]
