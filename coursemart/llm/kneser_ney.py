"""Character n-gram models with interpolated Kneser-Ney smoothing, one per language.

Spark counts and smooths the n-grams. A fitted model is a few arrays sorted by n-gram hash, so tasks
can look up all windows of many texts in one batch. See Chen and Goodman, "An Empirical Study of
Smoothing Techniques for Language Modeling" (1998).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    encode,
    explode,
    left,
    lit,
    right,
    substr,
)

from coursemart.operators.joins import broadcast_if_small
from coursemart.session import materialize_as_parquet

_WINDOWS_PER_CHUNK = 1 << 19
_UNSEEN_CHAR_PROBABILITY = 2.0**-16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashArray(NamedTuple):
    """A lookup table that maps sorted 64-bit ``keys`` to numeric ``values``."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key by binary search, returning ``default`` for missing keys."""
        indices = np.searchsorted(self.keys, query_keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The discounted probability of each n-gram and the backoff weight of each context."""

    shares: HashArray
    backoffs: HashArray


class PassageScores(NamedTuple):
    """Per-passage source ``rows``, ``lengths`` and total surprisal in ``bits`` under each model."""

    rows: np.ndarray
    lengths: np.ndarray
    bits: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage ``values`` by source text."""
        return np.add.reduceat(values, np.flatnonzero(np.diff(self.rows, prepend=-1)))


class _Chunk(NamedTuple):
    """A batch of text segments, dictionary-encoded as indices into their ``distinct`` windows."""

    rows: list[int]
    starts: np.ndarray
    windows: np.ndarray
    distinct: np.ndarray


def fit_character_models(
    texts: DataFrame, order: int, max_grams: int | None = None
) -> dict[str, CharacterModel]:
    """Fit a model of n-grams up to ``order`` for each ``lang``, using all its non-null ``text``.

    All n-grams are kept by default. If ``max_grams`` is set, they are pruned to that many of the
    most frequent across all models, and the pruned probability mass backs off to shorter contexts.
    """
    ngrams_df = materialize_as_parquet(
        _compute_adjusted_counts(texts, order).withColumn("length", F.length("gram"))
    )
    count = col("count")
    n1 = count_if(count == 1) + 1
    n2 = count_if(count == 2) + 1
    discounts_df = ngrams_df.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    discounted_probability = (count - col("discount")) / F.sum(count).over(
        context_window
    )
    joined_df = ngrams_df.join(
        broadcast_if_small(discounts_df, discounts_df.count()), ["lang", "length"]
    )
    model_df = joined_df.withColumn("share", discounted_probability)
    if max_grams is not None:
        model_df = model_df.orderBy(desc("seen"), "length", "lang", "gram").limit(
            max_grams
        )
    model_df = model_df.select(
        "lang", "length", encode("gram", "UTF-8").alias("gram"), "share"
    )
    return {
        lang: _build_character_model(group)
        for lang, group in model_df.toArrow().to_pandas().groupby("lang")
    }


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> np.ndarray:
    """Return the cross-entropy of each text under each model, in bits per character.

    The first ``order - 1`` characters serve only as context. A text with no others scores 0.
    """
    bits = np.zeros((len(texts), len(models)))
    for chunk in _iter_chunks(texts, order):
        for totals, surprisals in zip(
            bits.T, compute_surprisals(models, chunk.distinct)
        ):
            np.add.at(
                totals,
                chunk.rows,
                np.add.reduceat(surprisals[chunk.windows], chunk.starts),
            )
    return bits / np.array([max(1, len(text) - order + 1) for text in texts])[:, None]


def score_passages(
    models: Sequence[CharacterModel],
    texts: Iterable[str],
    order: int,
    passage_length: int,
) -> PassageScores:
    """Score full texts in passages of ``passage_length`` characters, each with its preceding context.

    A text shorter than ``order`` produces one empty passage.
    """
    rows, passages = [], []
    for row, text in enumerate(texts):
        starts = range(0, max(1, len(text) - order + 1), passage_length)
        rows += [row] * len(starts)
        passages += [
            text[start : start + passage_length + order - 1] for start in starts
        ]
    lengths = (np.fromiter(map(len, passages), int) - order + 1).clip(min=0)
    bits = compute_cross_entropies(models, passages, order) * lengths[:, None]
    return PassageScores(np.array(rows, int), lengths, bits)


def compute_surprisals(
    models: Sequence[CharacterModel], windows: np.ndarray
) -> np.ndarray:
    """Return, per model, the surprisal in bits of each window's last code point given the rest."""
    probabilities = np.full((len(models), len(windows)), _UNSEEN_CHAR_PROBABILITY)
    for length in range(1, windows.shape[1] + 1):
        # Looking up deduplicated, sorted hashes is several times faster than random access.
        context_ids, contexts = pd.factorize(
            _hash_ngrams(windows[:, -length:-1]), sort=True
        )
        ngram_ids, ngrams = pd.factorize(_hash_ngrams(windows[:, -length:]), sort=True)
        for probability, model in zip(probabilities, models):
            probability *= model.backoffs.get(contexts, 1.0)[context_ids]
            probability += model.shares.get(ngrams, 0.0)[ngram_ids]
    return -np.log2(probabilities)


def _compute_adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's raw frequency (``seen``) and Kneser-Ney adjusted ``count``.

    Lower orders use the continuation count: the number of distinct characters preceding the n-gram.
    """

    def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for chunk in _iter_chunks(group["text"], order):
                    ngrams = chunk.distinct.view(f"<U{order}").ravel()
                    counts = np.bincount(chunk.windows)
                    yield pd.DataFrame({"lang": lang, "gram": ngrams, "seen": counts})

    total_frequency = F.sum("seen").alias("seen")
    partial_counts_df = texts.mapInPandas(
        count_ngrams, "lang string, gram string, seen long"
    )
    highest_order_df = materialize_as_parquet(
        partial_counts_df.groupBy("lang", "gram").agg(total_frequency)
    )
    lower_order_df = (
        highest_order_df.withColumn("length", explode(lit(list(range(2, order + 1)))))
        .groupBy("lang", right("gram", "length").alias("gram"))
        .agg(total_frequency)
        .groupBy("lang", substr("gram", lit(2)).alias("gram"))
        .agg(total_frequency, F.count("*").alias("count"))
    )
    return highest_order_df.withColumn("count", col("seen")).unionByName(lower_order_df)


def _build_character_model(ngrams: pd.DataFrame) -> CharacterModel:
    keys, contexts, probabilities = [], [], []
    for length, group in ngrams.groupby("length"):
        code_points = _to_code_points(b"".join(group["gram"]).decode()).reshape(
            -1, length
        )
        keys.append(_hash_ngrams(code_points))
        contexts.append(_hash_ngrams(code_points[:, :-1]))
        probabilities.append(group["share"].to_numpy())
    keys, contexts, probabilities = map(np.concatenate, (keys, contexts, probabilities))
    sort_order = np.argsort(keys)
    context_keys, context_ids = np.unique(contexts, return_inverse=True)
    return CharacterModel(
        HashArray(keys[sort_order], probabilities[sort_order]),
        HashArray(
            context_keys,
            1 - np.bincount(context_ids[sort_order], probabilities[sort_order]),
        ),
    )


def _iter_chunks(texts: Iterable[str], order: int) -> Iterator[_Chunk]:
    """Yield all sliding windows in chunks of about half a million, regardless of text length."""
    rows, segments, buffered_chars = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text) - order + 1, _WINDOWS_PER_CHUNK):
            rows.append(row)
            segments.append(text[start : start + _WINDOWS_PER_CHUNK + order - 1])
            buffered_chars += len(segments[-1])
            if buffered_chars >= _WINDOWS_PER_CHUNK:
                yield _build_chunk(rows, segments, order)
                rows, segments, buffered_chars = [], [], 0
    if rows:
        yield _build_chunk(rows, segments, order)


def _build_chunk(rows: list[int], segments: list[str], order: int) -> _Chunk:
    windows = sliding_window_view(_to_code_points("".join(segments)), order)
    counts = np.array([len(segment) - order + 1 for segment in segments])
    # Skip windows that cross a segment boundary.
    valid_indices = np.arange(counts.sum()) + np.repeat(
        np.arange(len(counts)) * (order - 1), counts
    )
    window_ids, hashes = pd.factorize(
        _hash_ngrams(windows)[valid_indices], size_hint=1 << 16
    )
    distinct_indices = np.empty(len(hashes), np.intp)
    distinct_indices[window_ids] = valid_indices
    return _Chunk(rows, counts.cumsum() - counts, window_ids, windows[distinct_indices])


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes
