"""Tests for reading delivered CSV, JSON and cache files. All data, valid or malformed, is synthetic."""

import csv
import io
import json
from collections import Counter
from datetime import timedelta

from pyspark.sql.functions import spark_partition_id

from coursemart.functions.text import MISSING_TOKENS
from coursemart.operators.sales import ALIASES, REQUIRED
from coursemart.plans import files, lookups, warehouse
from coursemart.schemas import FILE_STATUSES, LOCATION
from coursemart.sources.delivered import ENGAGEMENT_FIELDS, SALES_FIELDS
from coursemart.sources.published import PublishedTable
from coursemart.sources.published import read_published
from tests.odd_tables import RECEIVED_AT, make_delivered_files, write_tables
from tests.support import (
    LOW_HOT_KEY_THRESHOLD_CONF,
    settings,
    stored_rows,
    to_sorted_tuples,
)

HEADER = b"id_transacao;cpf_aluno;data_transacao;valor;curso;cep_cobranca"


def test_sales_file_validation_statuses(spark, tmp_path):
    required_columns = ",".join(sorted(REQUIRED))
    expected = {
        HEADER: ("ok", ""),
        b"\r\n"
        + HEADER.replace(b"valor", b'"valor_brl"')
        + b";canal\r\n1\r\n": ("ok", ""),
        HEADER + b'\n1;2 "pol;3;4;5;6': ("ok", ""),
        b"": ("unreadable", None),
        b"\n\r\n": ("unreadable", None),
        HEADER + b'\n1;"open;3\n': ("unreadable", None),
        HEADER + b'\n1;"open""': ("unreadable", None),
        HEADER + b"\n1;2;3;4;5;6;": ("unreadable", None),
        HEADER + b";valor_brl": ("alias_clash", ""),
        HEADER.replace(b"valor", b"curso"): ("alias_clash", "valor"),
        HEADER.replace(b"curso", b"Curso").replace(b"cep", b" cep"): (
            "missing_columns",
            "cep_cobranca,curso",
        ),
        HEADER.replace(b";", b","): ("missing_columns", required_columns),
    }
    data_dir = write_tables(tmp_path, transaction_files=make_delivered_files(*expected))
    actual = to_sorted_tuples(files.check_file_columns(spark, data_dir))
    assert [row[2:] for row in actual] == list(expected.values())


def test_engagement_file_validation_statuses(spark, tmp_path):
    record = b'{"cpf_aluno": 1, "mes_referencia": 2}'
    unreadable_contents = (
        b"",
        record,
        b"[" + record,
        b"[" + record + b"] x",
        b"[" + record + b", null]",
        b'[{"cpf_aluno": NaN}]',
        b'[{"cpf_aluno": "\xe3"}]',
        b"[" * 100_000,
    )
    expected = {
        b'[{"cpf_aluno": null}, {"mes_referencia": null}]': ("ok", ""),
        b"[]": ("missing_columns", "cpf_aluno,mes_referencia"),
        b'[{"cpf_aluno": {"mes_referencia": 1}}]': (
            "missing_columns",
            "mes_referencia",
        ),
    } | dict.fromkeys(unreadable_contents, ("unreadable", None))
    data_dir = write_tables(tmp_path, engagement_files=make_delivered_files(*expected))
    actual = to_sorted_tuples(files.check_file_columns(spark, data_dir))
    assert [row[2:] for row in actual] == list(expected.values())


def test_sales_records_preserve_raw_text(spark, tmp_path):
    content = (
        b"plano_adquirido;canal;cep_cobranca;valor_brl;data_transacao;cpf_aluno;id_transacao\r\n"
        b'"A;\r\n""B""";x; 001 ;"NA";;5" p\xe9;007\r\n'
        b"\r\n"
        b"s\xf3\n"
        b'""'
    )
    data_dir = write_tables(
        tmp_path / "data", transaction_files=make_delivered_files(content, b"x;y\n1;2")
    )
    assert to_sorted_tuples(
        files.read_transaction_files(spark, data_dir, str(tmp_path))
    ) == [
        (1, 1, "007", '5" pé', None, None, None, 'A;\r\n"B"', " 001 "),
        (1, 2, None, None, None, None, None, "só", None),
        (1, 3, None, None, None, None, None, None, None),
    ]
    skipped_table = PublishedTable(
        spark, f"{tmp_path}/skipped_transactions_files", FILE_STATUSES
    )
    assert to_sorted_tuples(skipped_table.read(), "file_id", "verdict") == [
        (2, "missing_columns")
    ]


def test_large_fields_and_files_are_not_truncated(spark, tmp_path):
    content = (
        HEADER + b'\n;;;;"' + b'a""\n' * 200_000 + b'"' + b"\n1;2;3;4;5;6" * 50_000
    )
    data_dir = write_tables(tmp_path, transaction_files=make_delivered_files(content))
    records_df = files.read_transaction_files(spark, data_dir)
    assert records_df.count() == 50_001
    assert records_df.where("record_no = 1").first().curso == 'a"\n' * 200_000


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    content = HEADER + b"".join(b"\n%d" % record_no for record_no in range(1, 4001))
    data_dir = write_tables(tmp_path, transaction_files=make_delivered_files(content))
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        records_df = files.read_transaction_files(spark, data_dir)
        rows = to_sorted_tuples(
            records_df.select("record_no", "id_transacao", spark_partition_id())
        )
    assert [row[:2] for row in rows] == [
        (record_no, str(record_no)) for record_no in range(1, 4001)
    ]
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 1000


def test_engagement_records_preserve_numeric_literals(spark, tmp_path):
    content = (
        b'[{"cpf_aluno": 11122233344.0, "mes_referencia": "", "horas_assistidas": 1.50E1},\n'
        b' {"cpf_aluno": "\\u00e3\\ud800", "mes_referencia": true, "outra": 1,'
        b'  "percentual_conclusao": {"a": [1.0, null, "b"]}}, {}]'
    )
    data_dir = write_tables(
        tmp_path, engagement_files=make_delivered_files(content, content[:-1])
    )
    assert to_sorted_tuples(files.read_engagement_files(spark, data_dir)) == [
        (1, 1, "11122233344.0", "", "1.50E1", None),
        (1, 2, "ã?", "true", None, '{"a":[1.0,null,"b"]}'),
        (1, 3, None, None, None, None),
    ]


def test_sales_reader_matches_csv_module_on_sample_files(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = []
    for file in stored_rows(data_dir, "transaction_files"):
        buffer = io.StringIO(file["file_bytes"].decode("latin-1"), newline="")
        try:
            header, *records = filter(
                None, csv.reader(buffer, delimiter=";", strict=True)
            )
        except (ValueError, csv.Error):
            continue
        columns = [ALIASES.get(name, name) for name in header]
        has_extra_fields = any(len(record) > len(columns) for record in records)
        if (
            has_extra_fields
            or len(set(columns)) < len(columns)
            or not set(REQUIRED) <= set(columns)
        ):
            continue
        for record_no, record in enumerate(records, 1):
            non_null_fields = {
                name: value
                for name, value in zip(columns, record)
                if value not in MISSING_TOKENS
            }
            expected.append(
                (file["file_id"], record_no, *map(non_null_fields.get, SALES_FIELDS))
            )
    assert to_sorted_tuples(files.read_transaction_files(spark, data_dir)) == sorted(
        expected
    )


def test_engagement_reader_matches_json_module_on_sample_files(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = []
    for file in stored_rows(data_dir, "engagement_files"):
        try:
            records = json.loads(file["file_bytes"], parse_int=str, parse_float=str)
        except ValueError:
            continue
        if {"cpf_aluno", "mes_referencia"} <= set().union(*records):
            for record_no, record in enumerate(records, 1):
                expected.append(
                    (file["file_id"], record_no, *map(record.get, ENGAGEMENT_FIELDS))
                )
    assert to_sorted_tuples(files.read_engagement_files(spark, data_dir)) == sorted(
        expected
    )


def test_cache_import_uses_oldest_valid_file_per_key(spark, tmp_path):
    cache_specs = [
        (
            "postal",
            1,
            b'{"1": {"cidade": "Nova"}, "2": {"uf": "ZA"}, "2": {"uf": "ZB", "x": 1}}',
        ),
        ("postal", 2, b'{"1": {"cidade": null}}'),
        ("postal", 2, b'{"1": {"cidade": "Empate"}}'),
        (
            "holiday",
            1,
            b'{"2020": ["2020-05-01", "2020-01-01", "2020-05-01"], "ano": []}',
        ),
        ("postal", 9, b'{"1": {"cidade": "Cortada"'),
        ("postal", 9, b'{"2": {}, "3": {"uf": 5}}'),
        ("holiday", 9, b'{"2020": [20200101]}'),
        ("holiday", 9, b""),
        ("weather", 9, b"{}"),
    ]
    rows = [
        {
            "file_id": file_id,
            "cache_kind": kind,
            "saved_at": RECEIVED_AT - timedelta(age_days),
            "file_bytes": content,
        }
        for file_id, (kind, age_days, content) in enumerate(cache_specs, 1)
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    imported_df = lookups.import_lookup_caches(
        spark, write_tables(tmp_path, cache_files=rows), warehouse_dir
    )
    assert to_sorted_tuples(imported_df) == [
        ("holiday", "2020", None, None, None, "2020-01-01,2020-05-01", 4),
        ("holiday", "ano", None, None, None, "", 4),
        ("postal", "1", None, None, None, None, 2),
        ("postal", "2", None, "ZB", None, None, 1),
    ]
    saved_warehouse = warehouse.Warehouse.open(spark, warehouse_dir)
    assert to_sorted_tuples(saved_warehouse.postal.entries()) == [
        ("1", None, None, None),
        ("2", None, "ZB", None),
    ]
    assert to_sorted_tuples(saved_warehouse.holidays.entries()) == [
        (2020, ["2020-01-01", "2020-05-01"])
    ]
    corrupt_files_df = lookups.corrupt_cache_files_table(spark, warehouse_dir).read()
    assert to_sorted_tuples(corrupt_files_df, "file_id") == [
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert to_sorted_tuples(
        read_published(spark, f"{warehouse_dir}/unusable_entries"), "lookup_key"
    ) == [("ano",)]


def test_cache_import_matches_dict_merge_on_sample_files(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = {}
    cache_files = stored_rows(data_dir, "cache_files")
    sorted_files = sorted(
        cache_files, key=lambda file: (file["saved_at"], file["file_id"])
    )
    for file in sorted_files:
        try:
            entries = json.loads(file["file_bytes"])
        except ValueError:
            continue
        for key, entry in entries.items():
            if file["cache_kind"] == "postal":
                values = (*map(entry.get, LOCATION), None)
            else:
                values = (None, None, None, ",".join(sorted(set(entry))))
            expected.setdefault((file["cache_kind"], key), (*values, file["file_id"]))
    actual = to_sorted_tuples(lookups.import_lookup_caches(spark, data_dir))
    assert actual == sorted(key + values for key, values in expected.items())
