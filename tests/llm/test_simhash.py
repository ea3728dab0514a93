"""Tests that SimHash near-duplicate groups match a brute-force comparison of all fingerprints."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursemart.llm import linking
from coursemart.llm.linking import Buckets, assign_component_ids
from coursemart.llm.queries import simhash_duplicates
from coursemart.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    split_large_buckets,
)
from tests.llm.brute_force import within_hamming_distance, simhash, min_component_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import stored_rows, to_sorted_tuples

LONG_TEXT = prose(0, 30_000)


@given(st.integers(0, 45), st.sets(st.integers(0, 63), max_size=6))
def test_at_least_one_block_mask_excludes_all_differing_bits(log_size, differing_bits):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(
        mask & diff_mask == 0
        for mask in build_block_masks(2**log_size, len(differing_bits))
    )


def test_block_mask_count_grows_with_fingerprint_count():
    assert [
        len(build_block_masks(size, 3)) for size in (10**5, 10**7, 10**10)
    ] == [4, 10, 20]


def test_links_dense_clusters_and_chains_without_emitting_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(linking, "NODES_PER_SLICE", 200)
    rng = random.Random(4)
    fingerprints = {rng.getrandbits(64) for _ in range(300)}
    cluster_center = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 10)]
    fingerprints |= {
        cluster_center ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(3000)
    }
    for distance in (3, 3, 4):
        chain_node = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                chain_node := chain_node
                ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            )
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]

    nodes_df = table(
        spark,
        zip(signed_fingerprints, range(len(signed_fingerprints))),
        "node long, first_id long",
    )
    edges_df = link_fingerprints(nodes_df.select("node"), 3)
    adjacency = within_hamming_distance(signed_fingerprints)
    assert edges_df.count() < adjacency.sum() / 8
    expected = list(
        enumerate(min_component_ids(range(len(signed_fingerprints)), adjacency))
    )
    assert (
        to_sorted_tuples(
            assign_component_ids(nodes_df, edges_df), "first_id", "component_id"
        )
        == expected
    )


def test_splitting_large_bucket_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(linking, "NODES_PER_SLICE", 50)
    rng = random.Random(5)
    # All fingerprints share their upper 16 bits and form pairs at Hamming distance 3 or 4.
    base_fingerprints = [rng.getrandbits(48) for _ in range(1500)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(48), 3 + i % 2)) for i in range(1500)
    )
    fingerprints = base_fingerprints + [
        value ^ mask for value, mask in zip(base_fingerprints, flip_masks)
    ]
    nodes_df = table(
        spark, zip(fingerprints, range(len(fingerprints))), "node long, first_id long"
    )

    single_bucket = Buckets.of(nodes_df.selectExpr("node", "0L AS bucket"))
    assert (
        single_bucket.most_slices,
        split_large_buckets(single_bucket, 3).most_slices,
    ) == (60, 0)
    expected = min_component_ids(
        range(len(fingerprints)), within_hamming_distance(fingerprints)
    )
    assert len(set(expected)) == 2250
    components_df = assign_component_ids(
        nodes_df, link_fingerprints(nodes_df.select("node"), 3)
    )
    assert to_sorted_tuples(components_df, "first_id", "component_id") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, LONG_TEXT),
        (21, LONG_TEXT + " more"),
        (21, "two words"),
        (3, "one"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "ONE"), (None, "without any id")])
    grouped_df = group_near_duplicates(
        with_conflicting_columns(docs_df, "node", "fingerprint", "component_id")
    )
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in grouped_df.collect()
    ]

    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    component_ids = min_component_ids(doc_ids, within_hamming_distance(fingerprints))
    assert component_ids[:3] + component_ids[-4:] == [0, 0, 0, 20, 20, 4, 3]
    null_id_rows = [(None, simhash("one"), 3), (None, simhash("without any id"), None)]
    assert sorted(actual, key=str) == sorted(
        [*zip(doc_ids, fingerprints, component_ids), *null_id_rows], key=str
    )


def test_deduplication_keeps_one_row_per_group(spark):
    unique_rows = [
        (1, LONG_TEXT),
        (2, prose(2)),
        (2, prose(3)),
        (5, None),
        (None, prose(4)),
    ]
    duplicate_rows = [
        *unique_rows,
        (7, LONG_TEXT + " more"),
        (None, LONG_TEXT),
        (6, ""),
        *[(8, prose(2))] * 50,
    ]
    docs_df, expected_df = (
        with_conflicting_columns(make_documents_df(spark, rows), "_identity", "hash")
        for rows in (duplicate_rows + unique_rows, unique_rows)
    )
    assert to_sorted_tuples(drop_near_duplicates(docs_df)) == to_sorted_tuples(
        expected_df
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("shingle_words", "max_distance"), [(0, 3), (3, 64)])
def test_invalid_parameters_raise(spark, shingle_words, max_distance):
    with pytest.raises(ValueError):
        group_near_duplicates(make_documents_df(spark, []), shingle_words, max_distance)


def test_groups_match_brute_force_on_sample_documents(spark, data_root):
    docs = stored_rows(f"{data_root}/sf0.001", "documents")
    doc_ids = [doc["doc_id"] for doc in docs]
    fingerprints = [simhash(doc["text"]) for doc in docs]
    component_ids = min_component_ids(doc_ids, within_hamming_distance(fingerprints))
    expected = sorted(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert (
        to_sorted_tuples(simhash_duplicates(spark, f"{data_root}/sf0.001")) == expected
    )
