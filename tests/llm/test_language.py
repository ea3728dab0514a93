"""Tests for language identification on held-out text and rejection of unknown languages."""

import math
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr, lit

from coursemart.llm import kneser_ney
from coursemart.llm.calibration import fit_sigmoid
from coursemart.llm.kneser_ney import (
    compute_cross_entropies,
    fit_character_models,
    compute_surprisals,
)
from coursemart.llm.language import fit_language_identifier, identify_languages
from coursemart.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import stored_rows, to_sorted_tuples


def _kneser_ney_entropy(text: str, train_texts: list[str], order: int) -> float:
    def extract_ngrams(value: str) -> list[str]:
        return [value[i : i + order] for i in range(len(value) - order + 1)]

    counts_by_order = [
        Counter(window for example in train_texts for window in extract_ngrams(example))
    ]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    total_bits = 0.0
    for window in extract_ngrams(text):
        probability = 2.0**-16
        for length, counts in enumerate(counts_by_order, 1):
            n1, n2 = (
                1 + list(counts.values()).count(frequency) for frequency in (1, 2)
            )
            discount, ngram = n1 / (n1 + 2 * n2), window[-length:]
            if context_counts := [
                count for other, count in counts.items() if other[:-1] == ngram[:-1]
            ]:
                discounted_count = max(counts[ngram] - discount, 0)
                probability = (
                    discounted_count + discount * len(context_counts) * probability
                ) / sum(context_counts)
        total_bits -= math.log2(probability)
    return total_bits / len(extract_ngrams(text))


def test_cross_entropies_match_reference_kneser_ney(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_WINDOWS_PER_CHUNK", 50)
    train_texts = [prose(seed, 30) for seed in range(4)] + ["\U00010400é да"]
    train_df = table(
        spark, [("aa", text) for text in train_texts], "lang string, text string"
    )
    model = fit_character_models(train_df, order=3, max_grams=10_000)["aa"]
    test_texts = [prose(9, 40), "ta \U00010400é", "zzzz"]
    expected = [_kneser_ney_entropy(text, train_texts, 3) for text in test_texts]
    assert compute_cross_entropies([model], [*test_texts, "ta"], 3)[
        :, 0
    ] == pytest.approx([*expected, 0])


def test_pruned_model_probabilities_sum_to_one(spark):
    train_df = table(spark, [("aa", prose(1, 500))], "lang string, text string")
    model = fit_character_models(train_df, order=3, max_grams=80)["aa"]
    assert len(model.shares.keys) == 80
    for context in ("ta", "a ", "qq"):
        windows = np.array(
            [[*map(ord, context), code_point] for code_point in range(2**16)], np.uint32
        )
        assert np.exp2(-compute_surprisals([model], windows)).sum() == pytest.approx(1)


def test_large_language_does_not_affect_small_language_model(spark):
    # Random letters form a synthetic language with a very large number of distinct n-grams.
    large_text = "".join(random.Random(2).choices(ascii_lowercase, k=320_000)) * 2
    small_row = (1, prose(1), "small")
    baseline_models = fit_language_identifier(
        make_documents_df(spark, [small_row])
    ).models
    combined_models = fit_language_identifier(
        make_documents_df(spark, [small_row, (2, large_text, "large")])
    ).models
    np.testing.assert_equal(combined_models["small"], baseline_models["small"])
    assert len(combined_models["large"].shares.keys) > 500_000


def test_calibration_recovers_sigmoid_parameters(spark):
    rng = random.Random(5)
    scores = [rng.uniform(-2, 2) for _ in range(20_000)]
    rows = [
        (score, rng.random() < 1 / (1 + math.exp(1 - 3 * score))) for score in scores
    ]
    examples_df = table(spark, [*rows, (None, True)], "score double, positive boolean")
    assert fit_sigmoid(examples_df) == pytest.approx((3, -1), abs=0.15)
    assert fit_sigmoid(examples_df.where("positive")) is None


def test_identifies_known_languages_and_rejects_unknown(spark):
    train_rows = [
        (seed, prose(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(150)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "12", "digits"),
        (2, "unlabelled"),
        *train_rows[:1] * 200,
    ]
    identifier = fit_language_identifier(
        make_documents_df(spark, train_rows + edge_case_rows), docs_per_language=100
    )
    assert list(identifier.models) == list(SYLLABLES)

    lang_by_text = {
        prose(seed, 20, lang): lang for lang in SYLLABLES for seed in range(500, 520)
    }
    lang_by_text |= {prose(1, 250_000, "bb"): "bb", f"12: {prose(600).upper()}!": "aa"}
    lang_by_text[f"{prose(601, 120)} {prose(602, 80, 'cc')}"] = "aa"
    gibberish = "".join(random.Random(1).choices(ascii_lowercase + " ", k=300))
    unknown_texts = [gibberish, "αβγ δεζ ηθι"]
    non_alpha_texts = [None, "", " \n", "12 + 3", "\u0301"]
    docs_df = make_documents_df(
        spark,
        [
            (None, text, "cc")
            for text in [*lang_by_text, *unknown_texts * 2, *non_alpha_texts]
        ],
    )
    rows = identify_languages(
        with_conflicting_columns(docs_df, "score", "_match"), identifier
    ).collect()

    assert len(rows) == docs_df.count()
    for row in rows:
        assert row["_match"] == "mine"
        if row.text in lang_by_text:
            assert (row.lang_pred, row.rejected) == (lang_by_text[row.text], False)
            assert 0.5 < row.score <= 1
        elif row.text in unknown_texts:
            assert row.rejected and row.lang_pred in SYLLABLES and row.score < 0.05
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize("learned", ["de es fr", "de en fr", "en"])
def test_rejects_unseen_language_in_same_script(spark, data_root, learned):
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    is_known_lang = docs_df.lang.isin(learned.split())
    is_held_out = docs_df.doc_id % 3 == 0
    identifier = fit_language_identifier(docs_df.where(is_known_lang & ~is_held_out))

    word_limit = explode(lit([1, 3, 10, 100_000]))
    held_out_df = docs_df.where(is_held_out).withColumns(
        {"known": is_known_lang, "words": word_limit}
    )
    held_out_df = held_out_df.withColumn(
        "text", expr("substring_index(text, ' ', words)")
    )
    predictions_pdf = (
        identify_languages(held_out_df, identifier)
        .toPandas()
        .query("lang_pred != 'und'")
    )
    assert (
        predictions_pdf[
            ~predictions_pdf.known & (predictions_pdf.text.str.len() > 100)
        ].rejected.mean()
        > 0.98
    )
    assert predictions_pdf.query("known").groupby("words").rejected.mean().max() < 0.01


def test_rejects_unknown_scripts_despite_rare_labels(spark):
    # The mistyped label and all texts are synthetic.
    common_rows = [
        (seed, prose(seed, 60, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(100)
    ]
    rare_rows = [(200, prose(200, 20), "aaa"), (201, "山川草木風雨花鳥月雪空海", "dd")]
    identifier = fit_language_identifier(
        make_documents_df(spark, common_rows + rare_rows)
    )

    unknown_rows = [(300, "αβγ δεζ ηθι " * 10), (301, prose(301, 40, "cc"))]
    for row in identify_languages(
        make_documents_df(spark, common_rows + rare_rows + unknown_rows), identifier
    ).collect():
        if row.lang:
            assert not row.rejected
        else:
            assert row.lang_pred in ("aaa", "dd")
            assert row.rejected and row.score < 0.05


def test_ties_break_alphabetically_and_small_corpus_rejects_nothing(spark):
    docs_df = make_documents_df(
        spark, [(1, "same text", "y"), (2, "same text", "x"), (3, "qqq")]
    )
    predictions_df = identify_languages(docs_df, fit_language_identifier(docs_df))
    assert (
        to_sorted_tuples(predictions_df, "lang_pred", "score", "rejected")
        == [("x", 0.5, False)] * 3
    )


def test_empty_training_set_predicts_undetermined(spark):
    identifier = fit_language_identifier(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), identifier).collect() == []
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "text"), (2, None)]), identifier
    )
    assert to_sorted_tuples(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    lang_by_doc_id = {
        doc["doc_id"]: doc["lang"]
        for doc in stored_rows(f"{data_root}/sf0.01", "documents")
    }
    held_out_pdf = (
        document_languages(spark, f"{data_root}/sf0.01").toPandas().query("held_out")
    )
    assert 0.28 < len(held_out_pdf) / len(lang_by_doc_id) < 0.38
    assert (
        held_out_pdf.lang_pred == held_out_pdf.doc_id.map(lang_by_doc_id)
    ).mean() > 0.97
    assert held_out_pdf.rejected.mean() < 0.01
