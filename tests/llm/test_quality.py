"""Tests for text statistics and filtering of low-quality documents."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursemart.llm.quality import (
    fit_log_ratios,
    hash_ngrams,
    score_quality,
    compute_text_statistics,
    sample_trusted_documents,
)
from coursemart.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import stored_rows, to_sorted_tuples


def _compute_text_statistics(text: str) -> tuple:
    words = split_on_whitespace(text)
    lines = text.split("\n")
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    repeated_starts = (i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(
            bool(split_on_whitespace(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len({start + offset for start in repeated_starts for offset in range(5)}),
    )


def _make_spam_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice(("$$$", "!!", " |")) for word in prose(seed).split()
    )


@given(
    st.lists(
        st.sampled_from(("a ", "a a a ", "b\n", *EDGE_CASE_TEXTS[1:])), max_size=40
    ).map("".join)
)
def test_text_statistics_match_reference_implementation(text):
    assert compute_text_statistics(text.encode()) == _compute_text_statistics(text)


def test_scores_match_mean_log_ratios_over_full_corpus(spark):
    clean_texts = [prose(seed) for seed in range(300)]
    spam_texts = [_make_spam_text(seed) for seed in range(300, 340)]
    spam_texts += (
        "".join(f"{word} " * 5 for word in prose(seed).split())
        for seed in range(340, 360)
    )
    docs_df = make_documents_df(spark, enumerate(clean_texts + spam_texts))
    scored_rows = score_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id < 150"), 2000)
    ).collect()
    assert {row.text for row in scored_rows if row.kept} == set(clean_texts)

    def extract_features(texts: list[str]) -> list[int]:
        return [bucket for text in texts for bucket in hash_ngrams(text.encode(), 2000)]

    trusted_counts = Counter(extract_features(clean_texts[:150]))
    corpus_counts = Counter(extract_features(clean_texts + spam_texts))
    scale = trusted_counts.total() / corpus_counts.total()
    for row in scored_rows:
        ratios = [
            (trusted_counts[bucket] + 1) / (corpus_counts[bucket] * scale + 1)
            for bucket in extract_features([row.text])
        ]
        assert row.score == pytest.approx(np.log(ratios).mean())


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    def make_unique_words(count: int) -> str:
        return " ".join(map(str, range(count)))

    repeated_ngram = " a b c d e a b c d e"
    passing_texts = [
        make_unique_words(10),
        make_unique_words(40) + repeated_ngram,
        make_unique_words(300_000),
    ]
    failing_texts = [
        make_unique_words(9),
        make_unique_words(39) + repeated_ngram,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(
        spark, [(None, text) for text in passing_texts * 2 + failing_texts]
    )
    rows = score_quality(
        with_conflicting_columns(docs_df, "kept", "_fields"), np.zeros(10), min_score=0
    ).collect()
    assert {row["_fields"] for row in rows} == {"mine"}
    assert Counter((row.text, row.base_failed, row.kept) for row in rows) == Counter(
        (text, text in failing_texts, text in passing_texts)
        for text in passing_texts * 2 + failing_texts
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs_df = make_documents_df(spark, [(1, _make_spam_text(1)), (2, None)])
    empty_df = make_documents_df(spark, [])
    assert not fit_log_ratios(docs_df, empty_df).any()
    assert score_quality(empty_df, fit_log_ratios(empty_df, docs_df)).collect() == []


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    docs_df = make_documents_df(spark, [(doc_id, "text") for doc_id in range(6)])
    label_rows = [(0, 1, 0), (1, 1, None), (2, 1, 1), (3, 0, 0), (4, None, 0)]
    labels_df = table(spark, label_rows, "doc_id long, quality int, toxic int")
    assert to_sorted_tuples(
        sample_trusted_documents(docs_df, labels_df.union(labels_df)), "doc_id"
    ) == [(0,), (1,)]
    assert sample_trusted_documents(docs_df, labels_df, most=1).count() == 1


def test_predictions_match_labels_on_sample_documents(spark, data_root):
    labels_pdf = pd.DataFrame(stored_rows(f"{data_root}/sf0.01", "labels"))
    scored_pdf = (
        document_quality(spark, f"{data_root}/sf0.01").toPandas().merge(labels_pdf)
    )
    pass_rate_by_label = (
        scored_pdf[~scored_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert pass_rate_by_label[1] > 0.99
    assert pass_rate_by_label[0] < 0.05
