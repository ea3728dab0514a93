"""Tests for bulk exports and report CSVs. All data is synthetic."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import spark_partition_id

from coursemart.operators.engagement import get_latest_engagement
from coursemart.plans.feeds import Feeds
from coursemart.plans.loading import load_reports, rejected_reports_table
from coursemart.plans.warehouse import fact_table
from coursemart.schemas import FACT
from coursemart.sources import report_csv
from coursemart.sources.exports import read_engagement_export, read_sales_export
from coursemart.sources.report_csv import CsvExport, read_report_files
from tests.odd_tables import make_fact_row, make_report_row
from tests.support import settings, to_sorted_tuples

EDGE_CASE_TEXTS = (
    " a ",
    "a,b",
    'a"b',
    '"',
    "\\",
    'a\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "ação",
    "\U0001f393",
)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.files.openCostInBytes": 0,
}


@pytest.fixture
def facts(spark):
    rows = [
        make_fact_row(f"{i:03d}", curso=text, uf=None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return spark.createDataFrame(
        rows + [make_fact_row(text) for text in EDGE_CASE_TEXTS], FACT
    )


def test_export_round_trip_preserves_order_and_values(
    spark, tmp_path, facts, monkeypatch
):
    monkeypatch.setattr(report_csv, "_RECORDS_PER_FILE", 3)
    export = CsvExport(spark, str(tmp_path), FACT)
    export.replace(facts.limit(1))
    export.replace(
        facts.repartitionByRange(3, "id_transacao").sortWithinPartitions("id_transacao")
    )
    expected = to_sorted_tuples(facts)
    assert to_sorted_tuples(export.read_numbered()) == [
        (i, *row) for i, row in enumerate(expected, 1)
    ]

    records = []
    for part_file in sorted(Path(export.locations()[0]).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    assert list(records[0]) == FACT.names
    actual = [(record["id_transacao"], record["curso"]) for record in records]
    assert actual == to_sorted_tuples(facts, "id_transacao", "curso")


def test_exported_reports_load_unchanged(spark, tmp_path, facts):
    export = CsvExport(spark, f"{tmp_path}/export", FACT)
    export.replace(facts)
    target = fact_table(spark, str(tmp_path))
    load_summary = load_reports(
        read_report_files(spark, export.locations()[0]), target, str(tmp_path)
    )
    assert load_summary == {
        "registros_carregados": 2 * len(EDGE_CASE_TEXTS),
        "refused_bad_value": 0,
    }
    assert to_sorted_tuples(target.read()) == to_sorted_tuples(facts)


def _write_reports(output_dir: Path, reports: dict[str, list[dict]]) -> None:
    for name, rows in reports.items():
        (output_dir / name).parent.mkdir(exist_ok=True)
        with (output_dir / name).open("w", newline="") as file:
            writer = csv.DictWriter(file, FACT.names, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)


def test_invalid_row_rejects_entire_multi_file_report(spark, tmp_path):
    reports = {
        "may/1.csv": [make_report_row(0, "a")],
        "june/1.csv": [make_report_row(0, "b")],
        "june/2.csv": [make_report_row(0, "c", uf="ZAB")],
    }
    _write_reports(tmp_path, reports)
    target = fact_table(spark, str(tmp_path))
    load_reports(
        read_report_files(spark, f"{tmp_path}/*", by_folder=True), target, str(tmp_path)
    )
    assert to_sorted_tuples(target.read(), "id_transacao") == [("a",)]


def test_report_files_are_upserted_as_batches_in_name_order(spark, tmp_path):
    reports = {
        "1.csv": [
            make_report_row(0, "007", curso="first"),
            make_report_row(0, "007", curso="second"),
        ],
        "2.csv": [
            make_report_row(0, "007", curso="refused"),
            make_report_row(0, "b", uf="ZAB"),
        ],
        "0.csv": [
            make_report_row(0, "007", curso="oldest"),
            make_report_row(0, "c", curso="a\nb"),
        ],
    }
    _write_reports(tmp_path, reports)
    warehouse_dir = f"{tmp_path}/warehouse"
    target = fact_table(spark, warehouse_dir)
    load_reports(read_report_files(spark, f"{tmp_path}/*.csv"), target, warehouse_dir)
    assert to_sorted_tuples(target.read(), "id_transacao", "curso") == [
        ("007", "second"),
        ("c", "a\nb"),
    ]
    rejected_df = rejected_reports_table(spark, warehouse_dir).read()
    assert to_sorted_tuples(rejected_df, "reason", "bad_rows", "bad_columns") == [
        ("bad_value", 1, "uf")
    ]


def test_report_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "report.csv").write_text(
        ",".join(reversed(FACT.names)) + "\n" + "," * 13
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_report_files(spark, str(tmp_path)).collect()


def test_sales_export_columns_are_read_as_strings(spark, tmp_path):
    content = 'id_transacao;curso;cep_cobranca\r\n007;"Ação; ""A""\nB";N/A\r\n\r\n 8 ;a\\b\r\n'
    (tmp_path / "sales.csv").write_bytes(content.encode("latin-1"))
    sales_df = (
        read_sales_export(spark, str(tmp_path))
        .orderBy("seq")
        .drop("seq", "delivery_id")
    )
    records = list(map(tuple, sales_df.collect()))
    assert records == [("007", 'Ação; "A"\nB', None), (" 8 ", "a\\b", None)]


@pytest.mark.parametrize("line_delimited", [False, True])
def test_malformed_record_rejects_entire_sales_file(spark, tmp_path, line_delimited):
    valid_files = {
        "short records.csv": '1;"a;""b""";c\r\n\r\n2;ç\r\n3\r\n',
        "long.csv": '4;"Redes; turma 2";04000001\n' * 60_000,
        "only a header.csv": "",
    }
    malformed_files = {
        "unclosed first.csv": '5;a;b\n"6;a;b\n7;a;b\n',
        "unclosed middle.csv": '5;"a;b\n6;a;b\n',
        "unclosed last.csv": '5;a;"b\n6;a;b\n',
        "surplus.csv": "5;a;b\n6;Redes; turma 2;04000001\n",
        "empty surplus.csv": "5;a;b;\n",
        "two surplus.csv": "5;a;b;c;d\n",
    }
    (tmp_path / "empty.csv").touch()
    (tmp_path / "engagement.json").touch()
    for name, body in (valid_files | malformed_files).items():
        header = "id;curso;cep\r\n" if "\r" in body else "id;curso;cep\n"
        (tmp_path / name).write_bytes((header + body).encode("latin-1"))
    paths = (f"{tmp_path}/*.csv", f"{tmp_path}/*.json")
    feeds = Feeds.from_exports(spark, *paths, line_delimited, json_lines=True)

    statuses = {
        unquote(Path(row.file_name).name): row.verdict for row in feeds.files.collect()
    }
    expected_rejections = dict.fromkeys([*malformed_files, "empty.csv"], "unreadable")
    assert statuses == dict.fromkeys(valid_files, "ok") | expected_rejections
    assert to_sorted_tuples(feeds.sales.groupBy("id", "curso", "cep").count()) == [
        ("1", 'a;"b"', "c", 1),
        ("2", "ç", None, 1),
        ("3", None, None, 1),
        ("4", "Redes; turma 2", "04000001", 60_000),
    ]


def test_record_order_is_preserved_across_file_splits(spark, tmp_path):
    ids = [str(i) for i in range(3000)]
    (tmp_path / "sales.csv").write_text("\n".join(["id_transacao", *ids]))
    with settings(spark, SMALL_SPLITS_CONF):
        sales_df = read_sales_export(spark, str(tmp_path), multiline=False)
        assert sales_df.select(spark_partition_id()).distinct().count() > 3
        assert [row.id_transacao for row in sales_df.orderBy("seq").collect()] == ids


@pytest.mark.parametrize("json_lines", [False, True])
def test_engagement_export_deduplication_keeps_last_record(spark, tmp_path, json_lines):
    records = [
        f'{{"cpf_aluno": 1122233344, "mes_referencia": "2024-03", "horas_assistidas": {hours}}}'
        for hours in range(300, 0, -1)
    ]
    content = "\n".join(records) if json_lines else "[" + ",\n".join(records) + "]"
    (tmp_path / "engagement.json").write_text(content)
    with settings(spark, SMALL_SPLITS_CONF):
        latest_df = get_latest_engagement(
            read_engagement_export(spark, str(tmp_path), json_lines)
        )
        assert to_sorted_tuples(latest_df.drop("seq")) == [
            ("011.222.333-44", "2024-03", 1.0, None)
        ]


@pytest.mark.parametrize(("content", "json_lines"), [("[]", False), ("", True)])
def test_empty_engagement_export_returns_no_rows(spark, tmp_path, content, json_lines):
    (tmp_path / "engagement.json").write_text(content)
    assert get_latest_engagement(
        read_engagement_export(spark, str(tmp_path), json_lines)
    ).isEmpty()
