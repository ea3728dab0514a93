"""Tests that each stage processes the previous stage's output. All documents are synthetic."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)

CLEAN_DOCS = [
    (doc_id, prose(doc_id, 80, lang), lang, f"source {doc_id % 3}")
    for doc_id, lang in enumerate(["aa", "bb"] * 100)
] + [(200, prose(200, 40_000), "aa", None), (None, prose(201), None, None)]
LOW_QUALITY_DOCS = [
    (300 + i, " $$$ ".join(prose(i).split()), "aa", "source 0") for i in range(30)
]
SHORT_DOCS = [
    (400 + i, text, "aa", "source 0") for i, text in enumerate(EDGE_CASE_TEXTS)
]
UNKNOWN_LANGUAGE_DOCS = [
    (500, "".join(random.Random(1).choices(ascii_lowercase + "   ", k=400)), None, None)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (600, *CLEAN_DOCS[1][1:]),
    (601, CLEAN_DOCS[200][1] + " taka", "aa", None),
]
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def run_stages(spark, tmp_path, monkeypatch):
    """Provide a pipeline runner that returns each stage's input rows and the packed pieces."""

    def run(rows: list[tuple]) -> tuple[list[list], list]:
        docs_df = with_conflicting_columns(
            make_documents_df(spark, rows), "row", "kept", "score", "rejected", "size"
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        trusted_labels = [(doc_id, 1, 0) for doc_id, *_ in rows[:150]] + [(200, 1, 0)]
        table(spark, trusted_labels, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        stage_inputs = []

        def capture_input(stage):
            def wrapper(session, input_df, sf_dir):
                assert input_df.dtypes == docs_df.dtypes
                stage_inputs.append(input_df.collect())
                return stage(session, input_df, sf_dir)

            return wrapper

        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return stage_inputs, corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run


def test_pipeline_applies_every_stage(run_stages):
    stage_inputs, pieces = run_stages(
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + SHORT_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
    )
    assert {value for rows in stage_inputs for row in rows for value in row[4:]} == {
        "mine"
    }
    _, after_quality, after_language, after_dedup, after_mixing = (
        Counter(row[:4] for row in rows) for rows in stage_inputs
    )
    assert after_quality == Counter(CLEAN_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS)
    assert after_language == Counter(CLEAN_DOCS + DUPLICATE_DOCS)
    assert after_dedup == Counter(CLEAN_DOCS)
    assert after_mixing.keys() <= after_dedup.keys()
    assert max(after_mixing.values()) == 2

    first_pieces = [piece for piece in pieces if piece.start == 0]
    copies_by_doc_id = {row[0]: count for row, count in after_mixing.items()}
    assert Counter(piece.doc_id for piece in first_pieces) == copies_by_doc_id
    total_tokens = sum(piece.doc_tokens for piece in first_pieces)
    assert sum(len(piece.ids) for piece in pieces) == 4 * total_tokens
    assert max(piece.offset + piece.length for piece in pieces) == 2048


def test_empty_input_returns_no_rows_at_any_stage(run_stages):
    assert run_stages([]) == ([[]] * 5, [])
