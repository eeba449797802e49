import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, nullif, when

from keystride.llm import joins, queries
from keystride.llm.bk_forest import BkForest, hamming_distance
from keystride.llm.components import find_component_roots
from keystride.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_sample_rows
from tests.support import assert_rows_equal, create_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def brute_force_components(fingerprints, radius):
    """Return the indices in each fingerprint's connected component, using an all-pairs comparison."""
    components = [{i} for i in range(len(fingerprints))]
    values = np.array(fingerprints, np.int64)
    for left, right in np.argwhere(hamming_distance(values[:, None], values) <= radius):
        if components[left] is not components[right]:
            components[left] |= components[right]
            for member in components[right]:
                components[member] = components[left]
    return components


def brute_force_clusters(rows):
    fingerprints = [signed(fingerprint(text)) for _, text in rows]
    component_doc_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in brute_force_components(fingerprints, 4)
    ]
    return [
        (row[0], value, min(doc_ids, default=None))
        for row, value, doc_ids in zip(rows, fingerprints, component_doc_ids)
    ]


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, a dense cluster around one of them, and a near-duplicate chain with distant endpoints."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        fingerprints[0]
        ^ sum(1 << bit for bit in rng.sample(range(20), rng.randint(1, 9)))
        for _ in range(400)
    ]
    fingerprints.append(rng.getrandbits(64))
    for _ in range(100):
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        )
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize("radius", [0, 4, 30, 64])
def test_bk_forest_radius_search_matches_brute_force(radius):
    fingerprints = np.array([*generate_clustered_fingerprints(1), 0, -1])
    buckets = np.arange(len(fingerprints)) % 3
    probe_buckets = np.arange(len(fingerprints)) % 4
    forest = BkForest.build(buckets, fingerprints)
    probes, nodes = forest.search(probe_buckets, fingerprints, radius)
    expected_pairs = np.argwhere(
        (hamming_distance(fingerprints[:, None], fingerprints) <= radius)
        & (probe_buckets[:, None] == buckets)
    )
    assert sorted(zip(probes, forest.prints[nodes])) == sorted(
        zip(expected_pairs[:, 0], fingerprints[expected_pairs[:, 1]])
    )


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**12])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(count):
    masks = build_bucket_masks(4, count)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**7])
def test_oversized_shards_preserve_connected_components(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    fingerprints = generate_clustered_fingerprints(2)
    edges = find_near_duplicate_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"),
        radius=4,
        shard_prints=64,
    )
    roots = [
        (value, fingerprints[min(component)])
        for value, component in zip(
            fingerprints, brute_force_components(fingerprints, 4)
        )
    ]
    assert_rows_equal(
        find_component_roots(edges),
        [(value, root) for value, root in roots if value != root],
    )


def test_salted_join_on_hot_key_matches_plain_join(spark):
    skewed_df = spark.range(600).select(
        when(col("id") % 3 > 0, 7).otherwise(nullif("id", lit(0))).alias("k"), "id"
    )
    lookup_df = spark.range(5, 10).select(col("id").alias("k"), lit("found"))
    assert list(joins.HotKeys.count(skewed_df, "k").salts.values()) == [3]
    assert_rows_equal(
        joins.salted_join(skewed_df, lookup_df, "k", "left"),
        skewed_df.join(lookup_df, "k", "left").collect(),
    )


def test_edge_case_docs_and_near_duplicates_match_brute_force(spark):
    rows = [row[:2] for row in EDGE_CASE_DOCS] + [
        (30 + i, generate_text(2000 + i, 9).upper()) for i in range(4)
    ]
    docs = documents(spark, rows)
    expected = brute_force_clusters(rows)
    assert_rows_equal(find_near_duplicate_groups(docs).drop("keeper"), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([3, 7, None, -(2**63), 12, 13, 14, 15, 16, 30]),
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_simhash_groups_query_matches_brute_force(
    spark, sample_dir, production_settings
):
    expected = brute_force_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value % 2**64:016x}", component)
        for doc_id, value, component in expected
    ]
    assert_rows_equal(queries.compute_simhash_groups(spark, sample_dir), expected_hex)
