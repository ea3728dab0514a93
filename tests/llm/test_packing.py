"""Tests that sequence packing includes every token exactly once, with little padding."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coursemart.llm import recipe
from coursemart.llm.packing import (
    FirstFit,
    assemble_sequences,
    compute_group_count,
    pack_pieces,
)
from coursemart.llm.queries import packed_pieces
from coursemart.llm.tokens import (
    CachedWordEncoder,
    pack_ids,
    tokenize_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import stored_rows, to_sorted_tuples

SPECIAL_TOKENS = ("<|endoftext|>", "<|EndOfText|>")
EDGE_CASE_FRAGMENTS = (
    *" \n\t\xa0\x1c\x85.,!'9aZÉßÿ×Σİ\u0301",
    "'s",
    "'LL",
    "word",
    "ación",
    *SPECIAL_TOKENS,
)
CHUNK_SCHEMA = "doc_id long, start long, length long, salt long"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return resolve_tokenizer_path(recipe.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder(tokenizer_file) -> CachedWordEncoder:
    return CachedWordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_word_encoding_matches_full_text_encoding(word_encoder, ids_of, texts):
    encoded = word_encoder.encode(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == [pack_ids(ids_of(text)) for text in texts]


def test_invalid_utf8_is_encoded_as_replacement_characters(word_encoder, ids_of):
    # The corrupted texts are synthetic.
    texts = [
        b"Caf\xe9, ok",
        b"\xff\xfe",
        b"cut\xc3 \xa9off.",
        b"A\xe2\x82.<|endoftext|>",
    ]
    encoded = word_encoder.encode(pa.array([b"not in the slice", *texts])[1:])
    assert encoded.to_pylist() == [
        pack_ids(ids_of(t.decode(errors="replace"))) for t in texts
    ]


def test_encodes_new_words_when_cache_is_full(tokenizer_file, ids_of, monkeypatch):
    monkeypatch.setattr("coursemart.llm.tokens._REMEMBERED_BYTES", 1)
    encoder = CachedWordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    for text in map(prose, range(5)):
        assert encoder.encode(pa.array([text], pa.binary())).to_pylist() == [
            pack_ids(ids_of(text))
        ]


@given(st.lists(st.integers(0, 20), max_size=80))
def test_first_fit_tree_matches_linear_search(lengths):
    packer = FirstFit(20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            i for i, load in enumerate(bin_loads) if load + length <= 20
        )
        assert packer.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_item_exceeding_bin_capacity_raises():
    with pytest.raises(ValueError, match="does not fit"):
        FirstFit(20).place(21)


@pytest.mark.parametrize("by_word", [False, True])
def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_file, ids_of, by_word
):
    rows = [(doc_id, prose(doc_id, doc_id % 50)) for doc_id in range(200)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        *rows[40:42],
        (None, "no id"),
        (400, prose(0, 30_000)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "ids", "length")
    pieces_df = tokenize_pieces(
        docs_df, tokenizer_file, end_id=1, max_length=64, by_word=by_word
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "sequence_id"), 64, groups=5
    )

    piece_counts = Counter()
    for sequence in assemble_sequences(packed_df, 64, pad_id=7).collect():
        token_ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == position
            position += piece.length
            piece_counts[
                piece.doc_id, piece.start, tuple(token_ids[piece.offset : position])
            ] += 1
        assert (sequence.tokens, token_ids[position:]) == (
            position,
            [7] * (64 - position),
        )
    tokenized_docs = [(doc_id, ids_of(text) + [1]) for doc_id, text in rows]
    assert piece_counts == Counter(
        (doc_id, start, tuple(token_ids[start : start + 64]))
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 64)
    )


def test_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, 0, min(100, 1 + int(rng.expovariate(0.03))), 0)
        for doc_id in range(5000)
    ]
    pieces_df = table(spark, [*rows, (None, None, None, None)], CHUNK_SCHEMA)
    packed_df = pack_pieces(pieces_df, 100, groups=10)
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        pack_pieces(pieces_df.repartition(3), 100, groups=10)
    )
    sequence_lengths = packed_df.toPandas().groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 100
    assert sequence_lengths.mean() > 98


def test_packing_udf_receives_only_group_and_length(spark, capsys):
    pieces_df = table(
        spark, [(1, 0, 2, 0, pack_ids([5, 1]))], f"{CHUNK_SCHEMA}, ids binary"
    )
    pack_pieces(pieces_df, 64, groups=1).explain()
    (udf_plan_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "place(" in line
    )
    assert re.search(r"place\(group#\w+, length#\w+\)", udf_plan_line)


def test_downstream_transformations_do_not_change_packing(spark):
    rows = [(doc_id, 0, doc_id * 37 % 90 + 1, 0) for doc_id in range(12_000)]
    packed_df = pack_pieces(table(spark, rows, CHUNK_SCHEMA), 100, groups=1)
    packer = FirstFit(100)
    rows_by_length_desc = sorted(rows, key=lambda row: -row[2])
    expected = sorted((*row, *packer.place(row[2])) for row in rows_by_length_desc)
    assert packed_df.orderBy("doc_id").collect() == expected
    assert sorted(packed_df.repartition(3).collect()) == expected
    assert sorted(packed_df.where("doc_id % 7 = 0").collect()) == expected[::7]


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    docs_df = make_documents_df(spark, [])
    pieces_df = tokenize_pieces(docs_df, tokenizer_file, end_id=1, max_length=64)
    assert (
        assemble_sequences(
            pack_pieces(pieces_df, 64, compute_group_count(docs_df)), 64
        ).collect()
        == []
    )


def test_packing_is_lossless_and_dense_on_sample_documents(spark, data_root, ids_of):
    docs = stored_rows(f"{data_root}/sf0.01", "documents")
    token_ids_by_doc = {doc["doc_id"]: ids_of(doc["text"]) + [1] for doc in docs}
    pieces = packed_pieces(spark, f"{data_root}/sf0.01").collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            pack_ids(token_ids[piece.start : piece.start + piece.length])
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
