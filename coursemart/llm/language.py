"""Identify each document's language by selecting the character model with the lowest cross-entropy.

Even gibberish has a best match, so its cross-entropy is also compared with that language's
baseline. This ratio, ``strangeness``, is computed per passage to support texts that mix known
languages. It is calibrated by scoring held-out documents with and without their best model, the
latter simulating a language unseen in training.
"""

from dataclasses import dataclass, replace
from statistics import median

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    least,
    lit,
    lower,
    pandas_udf,
    regexp_like,
    regexp_replace,
    trim,
    when,
)

from coursemart.errors import DataError
from coursemart.llm.calibration import Sigmoid, fit_sigmoid
from coursemart.llm.frames import (
    nested_literal,
    limit_arrow_batch_size,
    get_unused_column_name,
    uniform,
)
from coursemart.llm.kneser_ney import (
    CharacterModel,
    fit_character_models,
    score_passages,
)
from coursemart.session import materialize_as_parquet

UNDETERMINED = "und"

_MAX_LANGUAGES = 1_000
_HOLDOUT_FRACTION = 0.2
_MIN_DOCS_FOR_HOLDOUT = 10
_PASSAGE_CHARACTERS = 128
# Smooth with this many baseline-entropy characters so that one rare word cannot cause a rejection.
_PRIOR_CHARACTERS = 20
# Entropy ratio of an unseen related language, which can occur even if the known ones are dissimilar.
_RELATED_LANGUAGE_ENTROPY_RATIO = 1.6


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and baseline cross-entropies, with an optional calibration."""

    order: int
    models: dict[str, CharacterModel]
    usual_entropy: dict[str, float]
    calibration: Sigmoid | None = None

    def best_match(self, normalized_text: Column, skip: int = 0) -> Column:
        """Return the best ``lang``, its ``entropy`` and ``posterior`` for `normalize_letters` text.

        ``strangeness`` is the ratio of each passage's lowest cross-entropy to that language's
        baseline, averaged over the text and smoothed towards 1 for short texts. The top ``skip``
        languages for the whole text are excluded, as if unseen in training.
        """
        order = self.order
        languages = list(self.models)
        models = list(self.models.values())
        result_schema = (
            "lang string, entropy double, posterior double, strangeness double"
        )
        if len(models) <= skip:
            return lit(None).cast(f"struct<{result_schema}>")
        baselines = np.array(
            [self.usual_entropy.get(lang, np.nan) for lang in languages]
        )

        @pandas_udf(result_schema)
        def predict_language(texts: pd.Series) -> pd.DataFrame:
            passages = score_passages(
                models, texts.fillna(""), order, _PASSAGE_CHARACTERS
            )
            bits = passages.totals(passages.bits)
            lengths = passages.totals(passages.lengths)
            for _ in range(skip):
                bits[np.arange(len(texts)), bits.argmin(axis=1)] = np.inf
            passages.bits[np.isinf(bits)[passages.rows]] = np.inf
            excess = (
                passages.bits.min(1) / baselines[passages.bits.argmin(1)]
                - passages.lengths
            )
            # Clip so that a single passage where the text switches script cannot dominate.
            excess = excess.clip(max=_PASSAGE_CHARACTERS)
            min_bits = bits.min(axis=1)
            matches = pd.DataFrame(
                {
                    "lang": np.array(languages, object)[bits.argmin(axis=1)],
                    "entropy": min_bits / lengths.clip(min=1),
                    "posterior": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                    "strangeness": 1
                    + passages.totals(excess) / (lengths + _PRIOR_CHARACTERS),
                }
            )
            matches[lengths == 0] = None
            return matches

        return predict_language(_pad_text(normalized_text, order))


def normalize_letters(text: Column | str) -> Column:
    """Return the lowercased words separated by single spaces, or null if there are no letters."""
    words = trim(regexp_replace(text, r"[^\p{L}\p{M}]+", " "))
    return when(regexp_like(text, lit(r"\p{L}")), lower(words))


def fit_language_identifier(
    docs: DataFrame,
    order: int = 5,
    docs_per_language: int = 5_000,
    max_grams: int | None = None,
) -> LanguageIdentifier:
    """Fit an identifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language contributes a hash-based sample of up to about ``docs_per_language`` distinct
    texts. A fifth are held out to calibrate rejection, unless the language has fewer than ten. The
    models retain every n-gram of the rest, unless pruned by ``max_grams``. Raises `DataError` if
    there are more than 1,000 languages.

    For a language with no held-out text, the baseline entropy is the greater of the other
    languages' median baseline and the median entropy of its own training texts.
    """
    sample = materialize_as_parquet(
        _sample_training_docs(limit_arrow_batch_size(docs), docs_per_language)
    )
    padded = _pad_text(col("letters"), order).alias("text")
    train_df = sample.where(~col("held_out")).select("lang", padded)
    identifier = LanguageIdentifier(
        order, fit_character_models(train_df, order, max_grams), {}
    )

    holdout_df = sample.where("held_out")
    baselines = _compute_median_entropies(identifier, holdout_df)
    if not baselines:
        return identifier
    common_identifier = LanguageIdentifier(
        order, {lang: identifier.models[lang] for lang in baselines}, baselines
    )
    is_common = col("lang").isin(*baselines)
    calibration = _fit_calibration(common_identifier, holdout_df.where(is_common))
    if rare_langs := identifier.models.keys() - baselines.keys():
        train_entropies = _compute_median_entropies(
            identifier, sample.where(~is_common)
        )
        median_baseline = median(baselines.values())
        baselines = baselines | {
            lang: max(median_baseline, train_entropies.get(lang, 0.0))
            for lang in rare_langs
        }
    return replace(identifier, usual_entropy=baselines, calibration=calibration)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_known_prob: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``cross_entropy``, ``score`` and ``rejected``, using only ``text``.

    A text is rejected if its calibrated probability of being in any known language is below
    ``min_known_prob``; ``lang_pred`` still holds the best match. ``score`` is that probability
    times the posterior of ``lang_pred``. Without enough calibration data, the probability is 1.

    A text that is null, empty or has no letters is labelled ``und``, scored 0 and rejected. If the
    identifier has no models, other texts are also ``und`` but are not rejected. Ties are broken by
    language name. Very long texts are scored in chunks without truncation. Duplicate rows get
    identical results, empty input gives empty output, and existing output columns are overwritten.
    """
    match_col_name = get_unused_column_name(docs, "match")
    match = col(match_col_name)
    known_prob = lit(1.0)
    if identifier.calibration:
        known_prob = coalesce(
            identifier.calibration.probability(match["strangeness"]), known_prob
        )
    has_no_letter = (
        match["lang"] if identifier.models else normalize_letters("text")
    ).isNull()
    output_columns = {
        "lang_pred": coalesce(match["lang"], lit(UNDETERMINED)),
        "cross_entropy": match["entropy"],
        "score": coalesce(known_prob * match["posterior"], lit(0.0)),
        "rejected": has_no_letter | (known_prob < min_known_prob),
    }
    matched_df = limit_arrow_batch_size(docs).withColumn(
        match_col_name, identifier.best_match(normalize_letters("text"))
    )
    return matched_df.withColumns(output_columns).drop(match_col_name)


def _compute_median_entropies(
    identifier: LanguageIdentifier, sample: DataFrame
) -> dict[str, float]:
    """Return the median cross-entropy of correctly classified texts for each language."""
    matches = sample.select(
        "lang", identifier.best_match(col("letters")).alias("match")
    )
    entropy_if_correct = when(col("match.lang") == col("lang"), col("match.entropy"))
    medians = matches.groupBy("lang").agg(F.median(entropy_if_correct)).collect()
    return {lang: entropy for lang, entropy in sorted(medians) if entropy is not None}


def _fit_calibration(
    identifier: LanguageIdentifier, holdout_df: DataFrame
) -> Sigmoid | None:
    """Fit a sigmoid that separates the held-out texts' best matches from their second best.

    Entropy ratios are capped at the related-language ratio, which also fills in for a missing
    second-best match. Otherwise distant languages or a few mislabelled texts would loosen the
    rejection threshold for all languages.
    """

    def build_examples(skip: int) -> DataFrame:
        entropy_ratio = identifier.best_match(col("letters"), skip)["strangeness"]
        score = least(entropy_ratio, lit(_RELATED_LANGUAGE_ENTROPY_RATIO))
        return holdout_df.select(score.alias("score"), lit(skip == 0).alias("positive"))

    return fit_sigmoid(build_examples(0).union(build_examples(1)))


def _sample_training_docs(docs: DataFrame, docs_per_language: int) -> DataFrame:
    labelled_df = docs.select("lang", "text").dropna()
    counts = (
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(counts) > _MAX_LANGUAGES:
        raise DataError(f"lang has more than {_MAX_LANGUAGES} different values")
    text_count = nested_literal(dict(counts), "map<string,bigint>")[col("lang")]
    is_held_out = (text_count >= _MIN_DOCS_FOR_HOLDOUT) & (
        uniform("fold", "letters") < _HOLDOUT_FRACTION
    )
    return (
        labelled_df.where(uniform("sample", "text") * text_count < docs_per_language)
        .distinct()
        .select("lang", normalize_letters("text").alias("letters"))
        .dropna()
        .withColumn("held_out", is_held_out)
    )


def _pad_text(text: Column, order: int) -> Column:
    return concat(lit(" " * (order - 1)), text, lit(" "))
