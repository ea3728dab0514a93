"""Tests that shards have balanced sizes and contiguous slots, even for skewed input."""

import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from coursemart.llm.queries import document_shards
from coursemart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import (
    LOW_HOT_KEY_THRESHOLD_CONF,
    settings,
    stored_rows,
    to_sorted_tuples,
)

DUPLICATE_TEXT = prose(-1, 30)
ROWS = [
    *(
        (doc_id, DUPLICATE_TEXT if doc_id % 3 == 0 else prose(doc_id // 2, 30))
        for doc_id in range(6000)
    ),
    *enumerate(EDGE_CASE_TEXTS, 7000),
    *[(8000, "repeated row")] * 3,
    (None, "no id"),
    (None, None),
]


def _assert_shards_balanced_and_contiguous(
    sharded_pdf, num_shards: int, ranges_per_shard: int
) -> None:
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    mean_size = sharded_pdf["size"].sum() / num_shards
    assert list(shard_sizes.index) == list(range(num_shards))
    assert (shard_sizes - mean_size).abs().max() <= sharded_pdf[
        "size"
    ].max() + 2 * mean_size / ranges_per_shard
    for _, shard in sharded_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_only_hot_key_is_split_across_shards(spark, capsys):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "shard", "SIZE", "key", "_key", "_range"
    )
    sharded_df = assign_shards(docs_df, shards=8, ranges_per_shard=16)
    assert not uses_python_udf(sharded_df, capsys)
    assert to_sorted_tuples(sharded_df, "doc_id", "text") == to_sorted_tuples(
        docs_df, "doc_id", "text"
    )

    sharded_pdf = sharded_df.toPandas()
    _assert_shards_balanced_and_contiguous(sharded_pdf, 8, 16)
    assert list(sharded_pdf["size"]) == [
        len((text or "").encode()) + 1 for text in sharded_pdf.text
    ]
    assert (sharded_pdf[["key", "_key", "_range", "odd.name"]] == "mine").all(axis=None)
    shard_count_by_text = sharded_pdf.groupby("text").shard.nunique()
    assert list(shard_count_by_text[shard_count_by_text > 1].index) == [DUPLICATE_TEXT]

    resharded_df = assign_shards(docs_df.repartition(3), shards=8, ranges_per_shard=16)
    assert to_sorted_tuples(resharded_df) == to_sorted_tuples(sharded_df)


def test_slot_assignment_spreads_null_texts_across_partitions(spark):
    rows = [
        (doc_id, None if doc_id % 3 == 0 else prose(doc_id)) for doc_id in range(3000)
    ]
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        sharded_df = assign_shards(
            make_documents_df(spark, rows), shards=4, ranges_per_shard=16
        )
        sharded_pdf = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    _assert_shards_balanced_and_contiguous(sharded_pdf, 4, 16)
    assert sharded_pdf.task[sharded_pdf.text.isna()].value_counts().max() < 500


def test_long_document_is_not_split(spark):
    docs_df = make_documents_df(spark, [(1, "x" * 2_000_000), (2, "y")])
    assert to_sorted_tuples(assign_shards(docs_df, 4), "size", "slot") == [
        (2, 0),
        (2_000_001, 0),
    ]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    write_shards(make_documents_df(spark, ROWS[:300]), f"{tmp_path}/shards", shards=3)
    written_rows = []
    for shard_dir in Path(tmp_path, "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += [(row["doc_id"], row["text"]) for row in rows]
    assert sorted(written_rows) == ROWS[:300]


def test_sharding_is_balanced_and_lossless_on_sample_documents(spark, data_root):
    sharded_pdf = document_shards(spark, f"{data_root}/sf0.01").toPandas()
    _assert_shards_balanced_and_contiguous(sharded_pdf, 16, 128)
    docs = stored_rows(f"{data_root}/sf0.01", "documents")
    checksums = {doc["doc_id"]: zlib.crc32(doc["text"].encode()) for doc in docs}
    assert dict(zip(sharded_pdf.doc_id, sharded_pdf.text_crc32)) == checksums
