"""Filter documents by heuristic rules and by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into buckets, and one multinomial over the buckets is fitted
to trusted documents and one to the whole corpus. A document's score is the mean log-likelihood
ratio of its n-grams. The features follow Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), but a fixed threshold replaces their resampling.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from coursemart.llm.frames import limit_arrow_batch_size, to_utf8, with_fields
from coursemart.llm.spans import crc32_of_spans, iter_chunks
from coursemart.operators.joins import broadcast_if_small

# Require a geometric mean likelihood ratio (trusted to corpus) of at least 0.75 per n-gram.
DEFAULT_MIN_SCORE = math.log(0.75)

_SPACE, _LETTER, _SIGN = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.isalnum() or not byte.isascii() else _SIGN
    )
    for byte in map(int.to_bytes, range(256))
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextStatistics(NamedTuple):
    """Per-text statistics for the heuristic quality rules."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Count words, their code points, symbols, duplicate lines and words in repeated windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(b"".join(words).decode(errors="replace")),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(words),
    )


def hash_ngrams(text: bytes, bucket_count: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram.

    A token is a run of alphanumeric characters or of punctuation. All bigrams of identical tokens
    map to bucket 0, so that token repetition is one frequent feature instead of many rare ones.
    """
    return hash_ngrams_batch([text], bucket_count)[0]


def hash_ngrams_batch(texts: Sequence[bytes], bucket_count: int) -> list[np.ndarray]:
    """Compute `hash_ngrams` for a batch of texts in one vectorized pass."""
    data = b" ".join([b"", *texts, b""])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    run_starts = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    token_runs = np.flatnonzero(byte_classes[run_starts] != _SPACE)
    token_starts = run_starts[token_runs]
    unigrams = crc32_of_spans(data, token_starts, run_starts[token_runs + 1])
    first, second = unigrams[:-1], unigrams[1:]
    bigrams = ((first << 32 | second) * _BIGRAM_HASH_MULTIPLIER >> 32) * (
        first != second
    )
    unigrams, bigrams = (
        (hashes % bucket_count).astype(np.intp) for hashes in (unigrams, bigrams)
    )
    bounds = token_starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    ).tolist()
    return [
        np.concatenate([unigrams[start:end], bigrams[start : max(start, end - 1)]])
        for start, end in pairwise(bounds)
    ]


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, most: int = 100_000
) -> DataFrame:
    """Return a hash-based sample of up to ``most`` documents labelled quality 1 and not toxic."""
    trusted_labels = labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    sampled_ids = (
        trusted_labels.select("doc_id").orderBy(xxhash64("doc_id")).limit(most)
    )
    return docs.join(broadcast_if_small(sampled_ids, most), "doc_id", "left_semi")


def fit_log_ratios(
    corpus: DataFrame, trusted_df: DataFrame, bucket_count: int = 10_000
) -> np.ndarray:
    """Return each bucket's log-probability ratio of ``trusted_df`` text to ``corpus`` text.

    Trusted counts use add-one smoothing, and corpus counts the same scaled to the corpus size, so
    sparse buckets carry little weight. If either input has no tokens, all log ratios are 0.
    """
    trusted_counts = _count_ngrams_by_bucket(trusted_df, bucket_count)
    corpus_counts = _count_ngrams_by_bucket(corpus, bucket_count)
    if not corpus_counts.any():
        return np.zeros(bucket_count)
    return np.log(
        (trusted_counts + 1)
        / (corpus_counts * (trusted_counts.sum() / corpus_counts.sum()) + 1)
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = DEFAULT_MIN_SCORE,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add `TextStatistics` fields, ``score``, ``base_failed`` and ``kept`` from the full ``text``.

    A text fails the heuristic rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated five-word windows. Other texts are kept if their
    score, in nats per n-gram, is greater than or equal to ``min_score``.

    Null or empty text gets all zeros and fails. Memory use is linear in the size of a text.
    Duplicate rows get identical results, empty input gives empty output, and existing output
    columns are overwritten.
    """
    fields = [*TextStatistics._fields, "score"]

    @arrow_udf(
        ", ".join(f"{name} long" for name in TextStatistics._fields) + ", score double"
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in iter_chunks(texts):
            for text, ngrams in zip(chunk, hash_ngrams_batch(chunk, len(log_ratios))):
                ratios = log_ratios[ngrams]
                rows.append(
                    (*compute_text_statistics(text), ratios.sum() / max(1, len(ratios)))
                )
        return pa.StructArray.from_arrays(list(map(pa.array, zip(*rows))), fields)

    n_words = col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_fields(
        limit_arrow_batch_size(docs), compute_metrics(to_utf8("text")), fields
    ).withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & (col("score") >= min_score)}
    )


def _count_ngrams_by_bucket(docs: DataFrame, bucket_count: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(bucket_count, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch.column(0)):
                np.add.at(
                    counts, np.concatenate(hash_ngrams_batch(chunk, bucket_count)), 1
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    texts = limit_arrow_batch_size(docs).select(to_utf8("text").alias("text"))
    partition_counts = texts.mapInArrow(count_ngrams, "bucket long, count long")
    totals = np.zeros(bucket_count)
    for bucket, total in partition_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = total
    return totals


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    def iter_windows() -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(_REPEAT_WINDOW)))

    if len(set(iter_windows())) > len(words) - _REPEAT_WINDOW:
        return 0
    counts = Counter(iter_windows())
    covered_count = covered_end = 0
    for start, window in enumerate(iter_windows()):
        if counts[window] > 1:
            covered_count += start + _REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + _REPEAT_WINDOW
    return covered_count
