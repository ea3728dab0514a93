"""Tests that batched hashing and encoding match per-text results. All texts are synthetic."""

import re
from itertools import pairwise
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from coursemart.llm.quality import hash_ngrams_batch
from coursemart.llm.spans import crc32_of_spans, xxh64_of_spans
from coursemart.llm.tokens import encode_deduplicated


def test_span_hashes_match_reference_libraries_for_all_lengths():
    data = np.random.default_rng(1).bytes(70)
    starts, ends = np.triu_indices(len(data) + 1)
    spans = [data[start:end] for start, end in zip(starts, ends)]
    assert crc32_of_spans(data, starts, ends).tolist() == list(map(crc32, spans))
    hashes = xxh64_of_spans(data, starts, ends, 42)
    assert hashes.tolist() == [xxh64_intdigest(span, 42) for span in spans]


def _reference_ngrams(text: bytes) -> list[int]:
    tokens = re.findall(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+", text)
    unigrams = list(map(crc32, tokens))
    bigrams = [
        (a != b) * (a << 32 | b) * 0x9E3779B97F4A7C15 % 2**64
        for a, b in pairwise(unigrams)
    ]
    return [value % 997 for value in unigrams + [bigram >> 32 for bigram in bigrams]]


@settings(deadline=None)
@given(st.lists(st.binary() | st.text(" \t\n\x0b\x1cab_.é").map(str.encode)))
def test_ngrams_do_not_cross_text_boundaries(texts):
    actual = hash_ngrams_batch(texts, 997)
    assert [ngrams.tolist() for ngrams in actual] == list(map(_reference_ngrams, texts))


def test_duplicate_texts_are_encoded_once():
    encoder = Mock(**{"encode.side_effect": lambda texts: texts})
    texts = pa.array([b"a", b"a", b"", b"b", b"a"])
    assert encode_deduplicated(encoder, texts) == texts
    encoder.encode.assert_called_once_with(pa.array([b"a", b"", b"b"]))
