"""Tests for weighted source mixing with capped sampling rates."""

from collections import Counter

import pytest

from coursemart.llm import mixing
from coursemart.llm.mixing import explode_copies, plan_mix
from coursemart.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import LOW_HOT_KEY_THRESHOLD_CONF, settings, to_sorted_tuples

TEN_WORDS = "word " * 10


def test_redistributes_all_excess_from_capped_sources(spark):
    source_sizes = {"B": 10, "a": 30, "é": 100, None: 60}
    docs_df = make_documents_df(
        spark, [(1, "w " * size, None, source) for source, size in source_sizes.items()]
    )
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        plan_df = plan_mix(docs_df, (5, 2, 1), volume=1.5, max_rate=2)
    # B hits the 2x cap first, then null and a; é gets the rest of the 300-word budget.
    targets = dict(plan_df.select("source", "target").collect())
    assert targets == pytest.approx({"B": 20, "a": 60, "é": 100, None: 120})


def test_copy_counts_match_sampling_rates(spark, capsys, monkeypatch):
    sources = ["big"] * 4 + ["small", None, "unlisted", "big"]
    rows = [(doc_id, TEN_WORDS, None, sources[doc_id % 8]) for doc_id in range(16_000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "rate", "copies", "copy", "weight", "_source"
    )
    weights = {"big": 2, "small": 1.25, None: 0.75}
    plan_df = plan_mix(docs_df, weights, volume=0.5)
    assert not uses_python_udf(plan_df, capsys)

    plan_pdf = plan_df.toPandas().fillna({"source": "null"})
    assert (plan_pdf[["weight", "_source"]] == "mine").all(axis=None)
    expected_rates = {"big": 0.4, "small": 1.25, "null": 0.75, "unlisted": 0}
    assert plan_pdf.groupby("source").copies.mean().to_dict() == pytest.approx(
        expected_rates, abs=0.03
    )
    assert (plan_pdf.copies - plan_pdf.source.map(expected_rates)).abs().max() < 1

    expected_copies = [
        (row.doc_id, copy_index)
        for row in plan_pdf.itertuples()
        for copy_index in range(row.copies)
    ]
    monkeypatch.setattr(mixing, "are_few", lambda count: False)
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        exploded_df = explode_copies(
            plan_mix(docs_df.repartition(3), weights, volume=0.5)
        )
    assert to_sorted_tuples(exploded_df, "doc_id", "copy") == sorted(expected_copies)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, text, None, "odd") for text in (*EDGE_CASE_TEXTS, "one", "w " * 500_000)
    ]
    plan_rows = plan_mix(
        make_documents_df(spark, [*rows, (1, None, None, "void")]), [1], volume=5
    ).collect()
    assert Counter((row.text, row.size, row.copies) for row in plan_rows) == Counter(
        [
            *((text, len(split_on_whitespace(text)), 2) for _, text, *_ in rows),
            (None, 0, 0),
        ]
    )


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert explode_copies(plan_mix(make_documents_df(spark, []), [1])).collect() == []
    with pytest.raises(ValueError):
        plan_mix(make_documents_df(spark, []), [-1])


def test_mix_meets_targets_on_sample_documents(spark, data_root):
    mix_pdf = source_mix(spark, f"{data_root}/sf0.01").toPandas()
    assert mix_pdf.doc_id.is_unique and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    source_totals = mix_pdf.groupby(
        ["source_size", "target"], as_index=False
    ).taken.sum()
    assert source_totals.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.05
    )
