"""Tests for the query plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from coursemart.operators.enrichment import add_engagement
from coursemart.operators.joins import HOT_KEY_ROWS_SETTING
from coursemart.operators.refusals import drop_rejected_deliveries
from coursemart.operators.versions import keep_latest, newer_than_stored
from coursemart.plans import cleaning, loading
from coursemart.schemas import METRICS, STUDENT_MONTH_KEY
from tests.support import settings

# The JVM interprets larger methods instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000
NO_BROADCAST_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Lower the thresholds so AQE splits skewed partitions of only a few kilobytes.
AQE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
SALTING_ONLY_CONF = {HOT_KEY_ROWS_SETTING: 1000, "spark.sql.adaptive.enabled": False}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [cleaning.sale_records, cleaning.clean_engagement, loading.conform_report_rows],
    ids=lambda query: query.__name__,
)
def test_parsing_avoids_python_udfs_and_fits_jit_limit(
    spark, awkward_dir, plan_of, query
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        df = query(spark, awkward_dir)
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
    assert "Python" not in plan_of(df)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_delivery_gate_scans_only_required_columns(spark, awkward_dir, plan_of):
    plan = plan_of(cleaning.delivery_gate(spark, awkward_dir), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.sub(r":\w+", "", read_schema) == (
        "seq,delivery_id,id_transacao,cpf_aluno,data_transacao,cep_cobranca"
    )


def test_keep_latest_applies_window_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(1000).select(col("id").alias("seq"), (col("id") % 3).alias("key"))
    _, before_shuffle = plan_of(keep_latest(df, ["key"])).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(("count", "is_broadcast"), [(2, True), (10**7, False)])
def test_rejected_deliveries_are_broadcast_only_when_small(
    spark, plan_of, count, is_broadcast
):
    df, rejected_df = (spark.range(size).toDF("delivery_id") for size in (3, 2))
    with settings(spark, NO_BROADCAST_CONF):
        accepted_df = drop_rejected_deliveries(df, rejected_df, count)
        assert ("Broadcast" in plan_of(accepted_df)) == is_broadcast
        assert accepted_df.collect() == [(2,)]


@pytest.mark.parametrize(
    "splitting", [AQE_SKEW_JOIN_CONF, SALTING_ONLY_CONF], ids=["adaptive", "salted"]
)
def test_engagement_join_spreads_hot_key_across_tasks(spark, splitting):
    seq = col("id")
    sales_df = spark.range(90_000, numPartitions=8).select(
        seq.alias("seq"),
        when(seq % 3 == 0, 0).otherwise(seq).cast("string").alias("cpf_padronizado"),
        lit("2024-03").alias("mes_referencia"),
    )
    engagement_df = keep_latest(
        sales_df.withColumns(dict.fromkeys(METRICS, col("seq"))), STUDENT_MONTH_KEY
    )
    with settings(spark, NO_BROADCAST_CONF | splitting):
        joined_df = add_engagement(sales_df, engagement_df).withColumn(
            "task", spark_partition_id()
        )
        hot_key_pdf = joined_df.toPandas().query("cpf_padronizado == '0'")
    assert hot_key_pdf.horas_assistidas.tolist() == [89_997] * 30_000
    assert hot_key_pdf.task.value_counts().max() <= len(hot_key_pdf) / 4


def test_stored_version_join_spreads_hot_key_across_tasks(spark):
    seq = col("id")
    incoming_df = spark.range(90_000, numPartitions=8).select(
        seq.alias("seq"), when(seq % 3 == 0, 0).otherwise(seq).alias("sale")
    )
    stored_df = keep_latest(incoming_df.where("seq < 30000"), ["sale"])
    with settings(spark, NO_BROADCAST_CONF | SALTING_ONLY_CONF):
        newer_df = newer_than_stored(incoming_df, stored_df, ["sale"], keys_repeat=True)
        newer_pdf = newer_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(newer_pdf.seq) == list(range(30_000, 90_000))
    assert newer_pdf.query("sale == 0").task.value_counts().max() <= 20_000 / 4
