"""Tests for SimHash fingerprints, bit-sliced Hamming search and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from regiscale.llm import bit_slices, queries, simhash
from regiscale.llm.components import connected_components
from regiscale.sources.small import create_small_df
from tests.brute_force import group_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    sort_by_doc_id,
    generate_text,
    read_rows,
    write_corpus,
)


def generate_clustered_fingerprints(rng: random.Random, size: int) -> list[int]:
    """Generate signed 64-bit fingerprints that each differ from an earlier one by at most four bits."""
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < size:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(2**bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_bit_sliced_hamming_pairs_match_popcount(radius):
    fingerprints = generate_clustered_fingerprints(random.Random(radius), 400)
    bucket_sizes = [1, 2, 61, 64, 1, 200, 71]
    buckets = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    pairs_within_radius = {
        (i, j)
        for i, j in combinations(range(400), 2)
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    }
    actual = bit_slices.find_hamming_pairs(
        np.array(fingerprints), np.array(bucket_sizes), radius
    )
    assert (
        set(zip(*actual, strict=True))
        == {(i, j) for i, j in pairs_within_radius if buckets[i] == buckets[j]}
        != set()
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = set(generate_clustered_fingerprints(random.Random(1), 500))
    edges = simhash.link_fingerprints(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), max_bucket=8
    ).collect()
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_near_duplicate_groups(fingerprints, 2)


def test_connected_components_of_path_star_and_pair_graphs(spark, as_if_large):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(-1, n) for n in range(200, 500)]
        + [(n, -n) for n in range(600, 620)]
    )
    labels = connected_components(
        create_small_df(spark, edges, "node long, other long")
    ).collect()
    actual = {
        frozenset(row.node for row in rows)
        for rows in group_rows(labels, lambda row: row.component).values()
    }
    assert actual == set(
        brute_force.find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).values()
    )


def test_near_duplicate_groups_match_reference(spark, given_dir, tmp_path):
    long_text = generate_text(1, 3000)
    texts = (
        [row["text"] for row in read_rows(given_dir, "documents")]
        + EDGE_CASE_TEXTS
        + [generate_text(2, 200_000)]
    )
    texts += [
        f"{long_text} {generate_text(3, suffix_length)}"
        for suffix_length in range(0, 150, 5)
    ] + [long_text.upper(), "two\n WORDS "]
    fingerprints = [brute_force.simhash(text) for text in texts]
    groups = brute_force.find_near_duplicate_groups(fingerprints, 2)
    expected = [
        (f"{value:016x}", min(map(fingerprints.index, groups[value])))
        for value in fingerprints
    ]
    actual = sort_by_doc_id(
        queries.near_duplicate_groups(spark, write_corpus(tmp_path, texts))
    )
    assert [(row["fingerprint"], row["component_id"]) for row in actual] == expected
    assert all(
        row["is_kept"] == (row["doc_id"] == row["component_id"]) for row in actual
    )
    assert max(map(len, groups.values())) > 3


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, tmp_path):
    docs_df = create_edge_case_documents_df(
        spark,
        [generate_text(1), generate_text(2), None, generate_text(2), ""],
        "fingerprint",
        "component_id",
        "size",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["fingerprint"]) for row in sort_by_doc_id(deduplicated_df)
    ] == [(0, "x"), (1, "x"), (2, "x")]
    assert queries.near_duplicate_groups(spark, write_corpus(tmp_path, [])).count() == 0
