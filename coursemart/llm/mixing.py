"""Mix sources to target weights by upsampling or downsampling their documents.

Each source's sampling *rate* is its target size divided by its total size. A document is emitted
floor(rate) times, plus once more if its hash-based uniform draw is below the rate's fractional
part. Documents are only shuffled when there are too many sources to broadcast their rates, in
which case the join salts the skewed sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    md5,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from coursemart.llm.frames import (
    nested_literal,
    null_to_empty,
    get_unused_column_name,
    uniform,
    word_count,
)
from coursemart.operators.joins import SaltedJoin, are_few
from coursemart.operators.sequences import Sequences
from coursemart.session import materialize_as_parquet

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_rate: float = 2.0,
    size_fn: Callable[[str], Column] = word_count,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's sampling plan.

    ``docs`` requires ``doc_id``, ``text`` and ``source``, and is read twice. The plan columns are
    ``source_size``, ``target``, ``rate`` and ``seed``. A budget of ``volume`` times the corpus size
    is allocated by weight. Each target is capped at ``max_rate`` times its source's size, and the
    excess is redistributed by weight. ``weights`` is either a mapping from source to weight
    (default 0) or a sequence cycled over the sources in code point order, nulls last.

    Sampling variance can leave a small source far from its target, so each source uses whichever
    of ``seeds`` minimizes the error. With a single seed, all draws are independent.

    Null is treated as a regular source. Null or empty text has size 0, and a source of size 0 gets
    no copies. Texts are never truncated. Duplicate rows are each counted, and share a draw if both
    id and text match (null-safe). Empty input gives empty output. Existing output columns are
    overwritten.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not (weight_values and seeds) or min(*weight_values, volume, max_rate) < 0:
        raise ValueError(
            "Give a weight and a seed, and no negative weight, volume or rate"
        )
    # Join on a fixed-size hash of the source name so that the source count bounds broadcast size.
    join_key = get_unused_column_name(docs, "source")
    doc_hash = xxhash64("doc_id", "text")
    sized_df = docs.withColumns(
        {"size": size_fn("text"), join_key: null_to_empty(md5("source"))}
    )
    sizes = materialize_as_parquet(
        sized_df.select(
            join_key, "source", "doc_id", "size", doc_hash.alias("identity")
        )
    )
    sources = sizes.groupBy(join_key, "source").agg(F.sum("size").alias("source_size"))
    sources = materialize_as_parquet(_with_weights(sources, weights))

    source_count, total_size = sources.agg(F.count("*"), F.sum("source_size")).first()
    target = _allocate_capped_budget(
        sources, volume * (total_size or 0), max_rate * col("source_size")
    )
    rate = zeroifnull(try_divide(target, "source_size"))
    rates = sources.select(
        join_key, "source_size", target.alias("target"), rate.alias("rate")
    )
    plans = (
        _join_sources(sizes, rates, source_count)
        .groupBy(*rates.columns)
        .agg(_select_best_seed(seeds))
    )
    planned_df = _join_sources(sized_df, materialize_as_parquet(plans), source_count)
    return planned_df.withColumn(
        "copies", _sample_copy_count(col("seed"), doc_hash)
    ).drop(join_key)


def explode_copies(planned_df: DataFrame) -> DataFrame:
    """Repeat each row from `plan_mix` ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return planned_df.withColumn("copy", explode(copy_indices))


def _sample_copy_count(seed: int | Column, doc_hash: Column | str) -> Column:
    rate = col("rate")
    return floor(rate) + (uniform(seed, doc_hash) < rate - floor(rate)).cast("long")


def _select_best_seed(seeds: Sequence[int]) -> Column:
    def compute_error(seed: int) -> Column:
        error = F.sum(col("size") * _sample_copy_count(seed, "identity")) - col(
            "target"
        )
        return struct(F.abs(error).alias("miss"), lit(seed).alias("seed"))

    return array_min(array(*map(compute_error, seeds)))["seed"].alias("seed")


def _join_sources(docs: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Join ``sources``, which has ``count`` rows, using its first column as the join key."""
    join_key, *value_columns = sources.columns
    docs = docs.drop(*value_columns)
    if are_few(count):
        return docs.join(broadcast(sources), join_key, "left")
    rows = docs.select(join_key, "doc_id", struct("*").alias("row"))
    salted_join = SaltedJoin.fitted_to(rows, [join_key])
    return salted_join.join(rows, sources, row_id="doc_id").select(
        "row.*", *value_columns
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        weight_map = {
            name: weight for name, weight in weights.items() if name is not None
        }
        mapped_weight = zeroifnull(
            try_element_at(nested_literal(weight_map, "map<string,double>"), source)
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", weight)
    single_group_df = sources.withColumns({"list": lit(0), "unnamed": source.isNull()})
    ordered_sources = Sequences.of(single_group_df, ["list"], ["unnamed", "source"])
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    weight = get(nested_literal(list(weights), "array<double>"), weight_index)
    return (
        ordered_sources.with_running_sum("rank", lit(1))
        .rows()
        .withColumn("weight", weight)
    )


def _allocate_capped_budget(sources: DataFrame, budget: float, cap: Column) -> Column:
    """Allocate ``budget`` by weight, redistributing excess until no source exceeds its ``cap``."""
    weight = col("weight")
    budget_per_weight = 0.0
    prev_uncapped_count = None
    while True:
        is_capped = cap <= weight * budget_per_weight
        uncapped_count, uncapped_weight, capped_total = sources.agg(
            count_if(~is_capped),
            F.sum(when(~is_capped, weight)),
            F.sum(when(is_capped, cap)),
        ).first()
        if uncapped_count == prev_uncapped_count or not uncapped_weight:
            return least(cap, weight * budget_per_weight)
        prev_uncapped_count = uncapped_count
        budget_per_weight = max(
            budget_per_weight, (budget - (capped_total or 0)) / uncapped_weight
        )
