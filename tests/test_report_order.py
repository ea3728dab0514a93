"""Tests that the exported report is complete and sorted after a column-pruned shuffle. All data is synthetic."""

import re

import pytest

from coursemart.operators.joins import LOOKUP_BYTES_SETTING
from coursemart.plans.daily import sales_report
from coursemart.schemas import REPORT
from coursemart.sources.report_csv import CsvExport
from tests.support import settings, to_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("lookup_bytes", [150, 10**6])
def test_month_and_location_columns_are_restored_after_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch, capsys, lookup_bytes
):
    original_save = CsvExport._save

    def explain_and_save(export, df, location):
        df.explain("formatted")
        original_save(export, df, location)

    monkeypatch.setattr(CsvExport, "_save", explain_and_save)
    with settings(spark, NO_COALESCE_CONF | {LOOKUP_BYTES_SETTING: lookup_bytes}):
        report_df = sales_report(spark, awkward_dir, str(tmp_path))
    expected = report_df.orderBy("id_transacao", "seq").drop("seq").collect()
    exported_df = CsvExport(spark, f"{tmp_path}/report_csv", REPORT).read_numbered()
    assert any(row.cidade for row in expected)
    assert to_sorted_tuples(exported_df) == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]
    (shuffle_input,) = re.findall(
        r"Input .*(?=\nArguments: rangepartitioning)", capsys.readouterr().out
    )
    assert "mes_referencia" not in shuffle_input
