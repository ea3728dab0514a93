"""Tests for atomic writes to stored tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from coursemart.errors import ColumnError, CorruptTableError
from coursemart.schemas import LONG, STRING, build_schema
from coursemart.sources.keyed import KeyedTable
from coursemart.sources.published import LogTable, PublishedTable
from coursemart.sources.records import JsonRecordStore
from tests.support import to_sorted_tuples

SCHEMA = build_schema(id=LONG, value=STRING)


def _make_keyed_table(
    spark, table_dir: Path, schema=SCHEMA, initial=None
) -> KeyedTable:
    return KeyedTable(spark, str(table_dir), schema, ["id"], initial, dated_by="value")


@pytest.fixture
def rows(spark):
    def make_rows(start: int, end: int, value: str | None):
        return spark.range(start, end, numPartitions=2).withColumn(
            "value", lit(value).cast(STRING)
        )

    return make_rows


def test_missing_table_reads_as_initial_rows_or_empty(spark, tmp_path, rows):
    empty_df = PublishedTable(spark, str(tmp_path / "t"), SCHEMA).read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("id", "bigint"), ("value", "string")],
        0,
    )
    assert (
        PublishedTable(spark, str(tmp_path / "t"), SCHEMA, rows(0, 3, "a"))
        .read()
        .count()
        == 3
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path, rows):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    assert table.replace(rows(0, 2, "old")) == 2
    snapshot_df = table.read()
    snapshot_locations = table.locations()
    assert table.replace(table.read().where("id = 1")) == 1
    assert to_sorted_tuples(table.read()) == [(1, "old")]
    assert snapshot_df.count() == 2
    assert table.superseded_locations() == snapshot_locations


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = _make_keyed_table(spark, tmp_path)
    table.upsert(rows(0, 2, "old"))
    fail_on_last_row = when(col("id") == 99, raise_error("stopped")).otherwise("new")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(rows(0, 100, None).withColumn("value", fail_on_last_row))
    assert to_sorted_tuples(table.read()) == [(0, "old"), (1, "old")]


def test_concurrent_upsert_fails_instead_of_losing_rows(
    spark, tmp_path, rows, monkeypatch
):
    slow_writer, fast_writer = (_make_keyed_table(spark, tmp_path) for _ in range(2))

    def save_after_concurrent_upsert(df, location):
        fast_writer.upsert(rows(0, 1, "fast"))
        df.write.parquet(location)

    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(slow_writer, "_save", save_after_concurrent_upsert)
        slow_writer.upsert(rows(1, 2, "slow"))
    slow_writer.upsert(rows(1, 2, "slow"))
    assert to_sorted_tuples(fast_writer.read()) == [(0, "fast"), (1, "slow")]


def test_upsert_rewrites_only_affected_month_partitions(spark, tmp_path, rows, capsys):
    table = _make_keyed_table(spark, tmp_path)
    table.upsert(
        rows(0, 2, "2024-01").union(rows(2, 4, "2024-02")).union(rows(4, 5, "2024-03"))
    )
    january_location, *affected_locations = table.locations()
    table.upsert(rows(3, 6, "2024-04"))
    assert [location[-7:] for location in table.locations()] == [
        "2024-01",
        "2024-02",
        "2024-04",
    ]
    assert (table.locations()[0], table.superseded_locations()) == (
        january_location,
        affected_locations,
    )

    months = ["2024-01"] * 2 + ["2024-02"] + ["2024-04"] * 3
    assert to_sorted_tuples(spark.read.parquet(*table.locations())) == list(
        enumerate(months)
    )
    table.read().explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_successive_upserts_match_dict_updates(spark, tmp_path, rows):
    table = _make_keyed_table(spark, tmp_path, initial=rows(0, 200, "2024-01"))
    expected = dict.fromkeys(range(200), "2024-01")
    for start, end, value in (
        (0, 1, "../a=b"),
        (0, 3, "2024-02"),
        (9, 9, "c"),
        (2, 201, None),
    ):
        table.upsert(rows(start, end, value))
        expected |= dict.fromkeys(range(start, end), value)
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
        assert (
            to_sorted_tuples(table.find(rows(-2, 5, None)))
            == sorted(expected.items())[:5]
        )


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = LogTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 0, 1, 1, 0):
        table.append(rows(batch_id, batch_id + 1, "a"), batch_id)
    assert to_sorted_tuples(table.read(), "id") == [(0,), (1,)]


def test_append_only_table_caps_directory_count_without_losing_rows(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(LogTable, "MOST_PARTS", 3)
    table = LogTable(spark, str(tmp_path), SCHEMA)
    for size in range(6):
        table.append(rows(0, size, "a"))
    assert len(table.locations()) == 3
    assert to_sorted_tuples(table.read(), "id") == sorted(
        (n,) for size in range(6) for n in range(size)
    )


def test_upsert_does_not_alter_existing_schema(spark, tmp_path, rows):
    wider_table = _make_keyed_table(spark, tmp_path, build_schema(SCHEMA, note=STRING))
    wider_table.upsert(rows(0, 1, "a").withColumn("note", lit("n")))
    table = _make_keyed_table(spark, tmp_path)
    with pytest.raises(ColumnError):
        table.upsert(rows(0, 1, "b"))
    assert to_sorted_tuples(table.read()) == [(0, "a", "n")]


def test_replace_rejects_mismatched_column_types(spark, tmp_path, rows):
    with pytest.raises(ColumnError, match="value:int"):
        PublishedTable(spark, str(tmp_path), SCHEMA).replace(
            rows(0, 1, "a").withColumn("value", lit(1))
        )


def test_corrupt_table_is_not_treated_as_empty(spark, tmp_path, rows):
    table = _make_keyed_table(spark, tmp_path)
    table.upsert(rows(0, 1, "a"))
    # Deliberately corrupt the commit file.
    next(Path(tmp_path, "_commits").glob("*.json")).write_text("{cut")
    with pytest.raises(CorruptTableError):
        table.upsert(rows(1, 2, "b"))


def test_record_store_rejects_overwrites(spark, tmp_path):
    store = JsonRecordStore(spark, str(tmp_path / "records"))
    assert (store.names(), store.read("a")) == ([], None)
    store.write("a", {"cidade": "São João"})
    with pytest.raises(FileExistsError):
        store.write("a", {})
    assert (store.names(), store.read("a")) == (["a"], {"cidade": "São João"})
