"""Allow or block URLs by rule, and classify the rest with a model trained on the rule matches.

One character-level variable-order Markov model is fitted to accepted URLs and one to rejected URLs,
both with Witten-Bell interpolation. A URL's score is its per-character log-likelihood ratio, which
Platt scaling on held-out URLs converts to a rejection probability.

The fitted models are DataFrames that grow with the data. Each distinct character window is scored
once by joining against them, and window scores are summed per distinct URL.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    ln,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    translate,
    unhex,
    when,
    zeroifnull,
)

from coursemart.llm.calibration import Sigmoid, fit_sigmoid
from coursemart.llm.frames import null_to_empty, get_unused_column_name, uniform
from coursemart.operators.joins import broadcast_if_small, join_lookup
from coursemart.session import materialize_as_parquet

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_HOLDOUT_FRACTION = 0.2


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Character n-gram models for accepted and rejected URLs, with optional calibration.

    ``grams`` holds the discounted probabilities (``shares``) per ``context`` and ``character``, and
    ``contexts`` holds the ``backoff`` weights per context. Both are [accepted, rejected] arrays.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    calibration: Sigmoid | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``: each URL's rejected/accepted log-likelihood ratio in nats per character."""
        url = col("url")
        key_col = get_unused_column_name(df, "url_key")
        total_col = get_unused_column_name(df, "total")
        # Use a digest as the join key to avoid repeating the full URL for each of its characters.
        digest = substring(unhex(sha2(url, 256)), 1, 16)
        urls = materialize_as_parquet(df.select(url).dropna().distinct()).withColumn(
            key_col, digest
        )
        windows = urls.select(
            key_col, explode(_extract_windows(url, self.order)).alias("window")
        )
        log_ratios = materialize_as_parquet(
            self._log_ratios(windows.select("window").distinct())
        )
        # Sum as decimals so the result does not depend on row order.
        ratio_sum = (
            F.sum(col("ratio").cast("decimal(18,14)")).cast("double").alias(total_col)
        )
        totals = _look_up(windows, log_ratios, "window").groupBy(key_col).agg(ratio_sum)
        joined = join_lookup(df.withColumn(key_col, digest), totals, [key_col])
        return joined.withColumn("score", col(total_col) / (F.length(url) + 1)).drop(
            key_col, total_col
        )

    def _log_ratios(self, windows: DataFrame) -> DataFrame:
        """Compute the log-likelihood ``ratio`` of each window's last character.

        Probabilities are interpolated from the shortest context to the longest.
        """
        window = col("window")
        ngrams = windows.withColumn(
            "length", explode(_context_lengths(self.order))
        ).withColumns(
            {
                "context": _extract_context(window, col("length")),
                "character": substring(window, -1, 1),
            }
        )
        ngrams = _look_up(ngrams, self.contexts, "context")
        ngrams = _look_up(ngrams, self.grams, "context", "character")

        def interpolate(lower_order: Column, ngram: Column) -> Column:
            discounted = ngram["shares"]
            backoff = ngram["backoff"]
            interpolated = (
                zeroifnull(discounted[i]) + backoff[i] * lower_order[i] for i in (0, 1)
            )
            return when(backoff.isNull(), lower_order).otherwise(array(*interpolated))

        sorted_ngrams = sort_array(collect_list(struct("length", "backoff", "shares")))
        base_probs = lit([_UNSEEN_CHAR_PROBABILITY] * 2)
        log_ratio = aggregate(
            sorted_ngrams,
            base_probs,
            interpolate,
            lambda probs: ln(probs[1] / probs[0]),
        )
        return ngrams.groupBy(window).agg(log_ratio.alias("ratio"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding the `apply_rules` columns, ``score`` and ``block_probability``.

    If no rule matches, ``verdict`` is block when the probability exceeds ``threshold`` and allow
    otherwise. If ``model`` is omitted, one is fitted to the pages that match a rule.

    Null URLs get a null score and are allowed. Unmatched URLs are also allowed if the model has not
    seen both classes. Empty and very long URLs are scored normally, without truncation. Duplicate
    rows get the same verdict, and empty input yields empty output. Input columns that share a name
    with an added column are overwritten.
    """
    labelled = apply_rules(pages, rules)
    if model is None:
        model = fit_url_model(
            labelled.select("url", (col("verdict") == "block").alias("rejected"))
        )
    probability = lit(None).cast("double")
    if model.calibration:
        probability = model.calibration.probability(col("score"))
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        model.score(labelled)
        .withColumn("block_probability", probability)
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; a URL without ``://`` gets an empty
    host and path. Ties in length go to the earlier rule. If no rule matches, ``rule`` and
    ``verdict`` are null.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    dotted_host = concat(lit("."), "host")
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        matches = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        rule_name = rule_name.when(matches, str(rule))
        verdict = verdict.when(matches, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def fit_url_model(
    examples: DataFrame,
    order: int = 4,
    min_count: int = 2,
    max_grams: int | None = None,
) -> UrlModel:
    """Fit a model to rows with non-null ``url`` and ``rejected``, holding out 20% for calibration.

    Contexts have up to ``order`` characters. N-grams seen fewer than ``min_count`` times are
    pruned, and ``max_grams`` optionally limits the model to the most frequent ones. Pruned
    probability mass backs off to shorter contexts, so the effective order varies with the data.
    """
    labelled = examples.select("url", "rejected").dropna()
    is_holdout = uniform("url", "url") < _HOLDOUT_FRACTION
    ngrams = _compute_smoothed_ngrams(labelled.where(~is_holdout), order).where(
        col("seen") >= min_count
    )
    if max_grams is not None:
        by_frequency = ngrams.orderBy(
            desc("seen"), F.length("context"), "context", "character"
        )
        ngrams = by_frequency.limit(max_grams)
    ngrams = materialize_as_parquet(ngrams.select("context", "character", "shares"))
    retained_mass = (F.sum(col("shares")[i].cast("decimal(19,18)")) for i in (0, 1))
    backoff = array(*((1 - mass).cast("double") for mass in retained_mass)).alias(
        "backoff"
    )
    model = UrlModel(
        order, ngrams, materialize_as_parquet(ngrams.groupBy("context").agg(backoff))
    )

    scored = model.score(labelled.where(is_holdout)).withColumnRenamed(
        "rejected", "positive"
    )
    return replace(model, calibration=fit_sigmoid(scored))


def _look_up(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    return join_lookup(df, broadcast_if_small(lookup, lookup.count()), keys)


def _compute_smoothed_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Compute n-gram counts (``seen``) and Witten-Bell discounted probabilities (``shares``)."""
    window = col("window")
    classes = ("accepted", "rejected")
    window_counts = (
        labelled.select(
            explode(_extract_windows(col("url"), order)).alias("window"), "rejected"
        )
        .groupBy("window")
        .agg(count_if(~col("rejected")), count_if("rejected"))
        .toDF("window", *classes)
    )
    ngrams = (
        window_counts.withColumn("length", explode(_context_lengths(order)))
        .groupBy(_extract_context(window, col("length")), substring(window, -1, 1))
        .sum(*classes)
        .toDF("context", "character", *classes)
    )
    by_context = Window.partitionBy("context")

    def discounted_probability(count: Column) -> Column:
        denominator = F.sum(count).over(by_context) + count_if(count > 0).over(
            by_context
        )
        return count / greatest(denominator, lit(1))

    accepted, rejected = map(col, classes)
    probs = array(discounted_probability(accepted), discounted_probability(rejected))
    return ngrams.withColumns({"seen": accepted + rejected, "shares": probs})


def _extract_windows(url: Column, order: int) -> Column:
    """Extract sliding windows of ``order + 1`` characters from the lowercased, padded URL."""
    padded = concat(lit(_START * order), lower(url), lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _context_lengths(order: int) -> Column:
    return lit(list(range(order + 1)))


def _extract_context(window: Column, length: Column) -> Column:
    return substring(window, -length - 1, length)


def _hash_to_bucket(context: Column) -> Column:
    return pmod(F.hash(context), lit(_BUCKETS))
