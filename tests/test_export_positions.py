"""Tests that bulk exports preserve record order without a per-row file path. All data is synthetic."""

import json

from coursemart.plans.feeds import Feeds

# These files are written in increasing size, and Spark reads the largest first.
NAMES = ["10", "9", "a b", "b%", "z"]


def test_seq_is_numeric_and_follows_file_name_order(spark, tmp_path):
    expected = []
    for row_count, name in enumerate(NAMES, 1):
        ids = [f"{name}-{i}" for i in range(row_count)]
        (tmp_path / f"{name}.csv").write_text("\n".join(["id", *ids]))
        (tmp_path / f"{name}.json").write_text(
            json.dumps([{"id": record_id} for record_id in ids])
        )
        expected += ids
    feeds = Feeds.from_exports(spark, f"{tmp_path}/*.csv", f"{tmp_path}/*.json")
    for feed_df in (feeds.sales, feeds.engagement):
        records = feed_df.orderBy("seq").collect()
        assert [record.id for record in records] == expected
        assert {type(field) for record in records for field in record.seq} == {int}
    delivery_ids = {record.delivery_id for record in feeds.sales.collect()}
    assert delivery_ids == {file.file_id for file in feeds.files.collect()}
