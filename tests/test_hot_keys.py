"""Test skew-aware operators against plain Python, with and without hot key splitting."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, least, lit, struct

from coursemart.operators import joins
from coursemart.operators.as_of import as_of_join
from coursemart.operators.components import find_component_roots
from coursemart.operators.medians import compute_medians
from coursemart.operators.sequences import Sequences
from tests.support import LOW_HOT_KEY_THRESHOLD_CONF, settings, to_sorted_tuples


@pytest.fixture(params=[{}, LOW_HOT_KEY_THRESHOLD_CONF], ids=["plain", "sliced"])
def either_way(spark, request):
    with settings(spark, request.param):
        yield


def _make_skewed_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{i}" for i in range(60)]
    return [
        (rng.choice(keys), seq, rng.randint(-20, 20))
        for seq in rng.sample(range(9999), 400)
    ]


def _group_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def test_hot_key_is_split_across_slices(spark):
    df = spark.range(3000).select(least("id", lit(2000)).alias("key"), "id")
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        sliced_df = Sequences.of(df, ["key"], ["id"]).sliced
        sizes = [
            size for _, size in to_sorted_tuples(sliced_df.groupBy("_slice").count())
        ]
    assert sum(sizes) == 1000
    assert max(sizes) < 250


@pytest.mark.usefixtures("either_way")
def test_sequences(spark):
    rows = _make_skewed_rows(1)
    expected = []
    for group in _group_by_key(
        [row for row in rows if not 3000 < row[1] < 7000]
    ).values():
        values = [value for _, _, value in group]
        padded = [None, *values, None]
        for i, (_, seq, _) in enumerate(group):
            prefix = values[: i + 1]
            expected.append(
                (seq, padded[i], padded[i + 2], sum(prefix), max(prefix), len(values))
            )

    value = col("value")
    result_df = (
        Sequences.of(
            spark.createDataFrame(rows, "key string, at int, value int"),
            ["key"],
            ["at"],
        )
        .where(~col("at").between(3001, 6999))
        .with_previous("before", ["value"])
        .with_next("after", ["value"])
        .with_running_sum("sum", value)
        .with_running_max("max", value)
        .with_overall("size", count("*"))
        .rows()
    )
    columns = ("at", "before.value", "after.value", "sum", "max", "size")
    assert to_sorted_tuples(result_df, *columns) == sorted(expected)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join(spark, how, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_SALTED_KEYS", 2)
    rows = _make_skewed_rows(6)
    names = {"hot": "a", None: "b", "k1": "c", "unused": "d"}
    df = spark.createDataFrame(rows, "key string, seq int, value int")
    lookup_df = spark.createDataFrame(list(names.items()), "key string, name string")
    joined_df = joins.SaltedJoin.fitted_to(df, ["key"]).join(df, lookup_df, how)
    expected = [
        (seq, names.get(key)) for key, seq, _ in rows if how == "left" or key in names
    ]
    assert to_sorted_tuples(joined_df, "seq", "name") == sorted(expected)


def test_salted_join_rejects_mismatched_key_types(spark):
    bigint_df = spark.range(3)
    with pytest.raises(TypeError, match="same types"):
        joins.SaltedJoin(["id"], []).join(
            bigint_df, bigint_df.select(col("id").cast("int"))
        )


@pytest.mark.usefixtures("either_way")
def test_medians(spark):
    rows = _make_skewed_rows(2)
    values = {
        key: [row[2] for row in group] for key, group in _group_by_key(rows).items()
    }
    with_nulls = [*rows, ("hot", 0, None), ("empty", 0, None)]
    df = spark.createDataFrame(with_nulls, "key string, at int, value int")
    assert set(to_sorted_tuples(compute_medians(df, ["key"], "value"))) == {
        (key, statistics.median_low(group), statistics.median_high(group))
        for key, group in values.items()
    }


@pytest.mark.usefixtures("either_way")
def test_as_of_join(spark):
    events = _make_skewed_rows(3)
    observations = _make_skewed_rows(4)
    obs_by_key = _group_by_key(observations)
    expected = [
        (
            seq,
            max(
                (
                    obs_seq
                    for _, obs_seq, obs_time in obs_by_key[key]
                    if obs_time <= time
                ),
                default=None,
            ),
            max((obs_seq for _, obs_seq, _ in obs_by_key[key]), default=None),
        )
        for key, seq, time in events
    ]
    input_dfs = (
        spark.createDataFrame(rows, "key string, seq int, time int")
        for rows in (events, observations)
    )
    joined_df = as_of_join(*input_dfs, ["key"], "time", struct("seq"))
    assert to_sorted_tuples(joined_df, "seq", "known.seq", "final.seq") == sorted(
        expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((node, node + 1) for node in range(5000, 5100)),
        *((2000, 1500 + offset) for offset in range(800)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(110)),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        to_sorted_tuples(
            find_component_roots(spark.createDataFrame(edges * 2, "a int, b int"))
        )
        == expected
    )
