"""Tests for the JDBC target, using an in-memory Derby database embedded in the Spark JVM."""

import uuid
from datetime import date

import pytest

from coursemart.plans.loading import DATABASE_URL_SETTING, database_load_job
from coursemart.schemas import FACT
from tests.odd_tables import make_fact_row, make_report_row, write_tables
from tests.support import settings, to_sorted_tuples

USER_TABLES_SUBQUERY = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def facts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), FACT)


def test_repeated_load_reuses_target_table(spark, url, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fato_vendas=[make_fact_row("a")],
        pending_report=[make_report_row(1, "b")],
    )
    with settings(spark, {DATABASE_URL_SETTING: url}):
        for _ in range(2):
            assert to_sorted_tuples(
                database_load_job(spark, data_dir), "id_transacao"
            ) == [("a",), ("b",)]
    assert spark.read.jdbc(url, USER_TABLES_SUBQUERY).count() == 1
