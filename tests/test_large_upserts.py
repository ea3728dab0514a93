"""Test that large loads shuffle only the rows that must be co-located. Data is synthetic."""

from pathlib import Path

import pytest

from coursemart.operators import sieve
from coursemart.operators.joins import LOOKUP_BYTES_SETTING
from coursemart.operators.sieve import KeyBloomFilter
from coursemart.plans.daily import daily_sales_etl
from coursemart.schemas import STRING, build_schema
from coursemart.sources import keyed
from tests.support import (
    LOW_HOT_KEY_THRESHOLD_CONF,
    assert_matches_reference,
    settings,
    to_sorted_tuples,
)
from tests.traffic import record_written_plans, extract_shuffle_keys


def test_bloom_filter_separates_duplicate_and_unique_keys(spark):
    keys = [*range(1000), 7, None, None]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    duplicate_df, unique_df = KeyBloomFilter.of_repeated(df, ["key"]).split(df)
    assert to_sorted_tuples(duplicate_df) == [(None,), (None,), (7,), (7,)]
    assert to_sorted_tuples(unique_df) == [(key,) for key in range(1000) if key != 7]


@pytest.mark.parametrize("word_bits", [1, 21], ids=["crowded", "roomy"])
def test_bloom_filtered_upsert_keeps_latest_version_per_key(
    spark, tmp_path, monkeypatch, word_bits
):
    monkeypatch.setattr(keyed, "_MOST_GATHERED_ROWS", 0)
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    schema = build_schema(id=STRING, mes_referencia=STRING)
    unchanged = [
        ("twice", "2023-01"),
        ("twice", "2023-02"),
        (None, None),
        ("alone", "2024-01"),
    ]
    existing_df = spark.createDataFrame(
        [*unchanged, ("1", "2020-01"), ("45", "2024-02")], schema
    )
    table = keyed.KeyedTable(spark, str(tmp_path), schema, ["id"], existing_df)
    versions = [(str(seq % 50), f"2024-0{1 + seq % 3}", seq) for seq in range(90)]
    for batch in (versions[:70] + versions[69:70], versions[70:] * 2):
        batch_df = spark.createDataFrame(
            batch[::-1], "id string, mes_referencia string, seq long"
        )
        table.upsert(batch_df, latest_by="seq")
    latest = {key: month for key, month, _ in versions}
    assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
        [*unchanged, *latest.items()], key=str
    )


@pytest.mark.parametrize("lookup_bytes", [0, 10**6])
def test_sales_are_shuffled_by_postal_code_only_for_a_large_lookup(
    spark, awkward_dir, tmp_path, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(keyed, "_MOST_GATHERED_ROWS", 0)
    plans = record_written_plans(monkeypatch)
    broadcast_conf = {
        LOOKUP_BYTES_SETTING: lookup_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf | LOW_HOT_KEY_THRESHOLD_CONF):
        facts_df = daily_sales_etl(spark, awkward_dir, str(tmp_path))
    assert assert_matches_reference(facts_df, "daily_sales_etl", awkward_dir)
    (report_plan,) = (plan for path, plan in plans.items() if "/report/" in path)
    assert ("cep_cobranca" in extract_shuffle_keys(report_plan)) == (lookup_bytes == 0)
    assert {file.suffixes[-2] for file in Path(tmp_path).rglob("part-*.parquet")} == {
        ".zstd"
    }


def test_deduplicated_rows_are_written_without_another_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_MOST_GATHERED_ROWS", 0)
    schema = build_schema(id=STRING, mes_referencia=STRING)
    existing_df = spark.createDataFrame([("a", "2024-01"), ("b", "2024-01")], schema)
    table = keyed.KeyedTable(spark, str(tmp_path), schema, ["id"], existing_df)
    versions = [("a", "2024-03", 2), ("a", "2024-02", 1), ("c", "2024-02", 3)]
    plans = record_written_plans(monkeypatch)
    table.upsert(
        spark.createDataFrame(versions, [*schema.names, "seq"]), latest_by="seq"
    )
    assert to_sorted_tuples(table.read()) == [
        ("a", "2024-03"),
        ("b", "2024-01"),
        ("c", "2024-02"),
    ]
    (write_plan,) = (
        plan for path, plan in plans.items() if path.startswith(str(tmp_path))
    )
    assert "month" not in extract_shuffle_keys(write_plan)
