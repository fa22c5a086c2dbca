"""Tests that shuffling packed records assigns one group per task and that related optimizations preserve results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from regiscale.llm import compact_windows, leaders, packets, shingle_counts, stretches
from regiscale.llm.shingles import Shingles
from regiscale.llm.stretches import LEADER_DTYPE, SIGNATURE_DTYPE, PassageRules
from tests.llm.corpora import generate_text
from tests.llm.test_prefix_search import (
    PASSAGE_RULES,
    generate_random_excerpts,
    get_window_hashes,
)


def test_each_shingle_bucket_is_aggregated_in_its_own_partition(spark):
    num_buckets = 7
    packed_words = generate_random_excerpts(3, 30, 20).to_pylist()
    rows = [(i, i, packed, [0]) for i, packed in enumerate(packed_words)]
    excerpts_df = spark.createDataFrame(
        rows, "excerpt long, doc_id long, words binary, unmatched array<int>"
    )
    counts_df = shingle_counts.count_shingles(
        shingle_counts.assign_bundle_ids(excerpts_df, num_buckets),
        num_buckets,
        PASSAGE_RULES,
    )
    assignments = set(
        counts_df.select("bucket", F.spark_partition_id().alias("task")).collect()
    )
    assert (
        len(assignments)
        == len({row.bucket for row in assignments})
        == len({row.task for row in assignments})
        == num_buckets
    )


def test_shared_signature_leader_is_first_occurrence_across_bundles(spark, monkeypatch):
    # Synthetic texts with a shared part of increasing length. ID 3 has two texts, and ID 99 only duplicates itself.
    rules = PassageRules()
    doc_ids = [2**63 - 1, *range(-9, 9), -(2**63), 3]
    rows = [
        (doc_id, f"{generate_text(i + 1, 60)} {generate_text(0, 3 * i)}")
        for i, doc_id in enumerate(doc_ids)
    ]
    rows += [(99, generate_text(99, 80)), (99, generate_text(99, 80)), (100, "")]
    packed_signatures = stretches.compute_window_signatures(
        rules, pa.array([text for _, text in rows])
    )
    occurrences_by_signature = {}
    for row_index, (doc_id, _) in enumerate(rows):
        for signature, anchor in packets.from_binary(
            packed_signatures[row_index : row_index + 1], SIGNATURE_DTYPE
        )[0].tolist():
            occurrences_by_signature.setdefault(signature, []).append((doc_id, anchor))
    leaders_by_doc = {}
    for signature, occurrences in occurrences_by_signature.items():
        if len(dict(occurrences)) > 1:
            for doc_id in dict(occurrences):
                leaders_by_doc.setdefault(doc_id, []).append(
                    (signature, *min(occurrences), True)
                )
    expected = [
        (doc_id, sorted(doc_leaders))
        for doc_id, doc_leaders in sorted(leaders_by_doc.items())
        if len(doc_leaders) >= rules.min_shared
        or any(leader[1] == doc_id for leader in doc_leaders)
    ]

    monkeypatch.setattr(leaders, "SIGNATURES_PER_BUNDLE", 60)
    actual = leaders.find_shared_signatures(
        spark.createDataFrame(rows, "doc_id long, text string"), rules
    ).collect()
    assert (
        sorted(
            (row.doc_id, sorted(np.frombuffer(row.shared, LEADER_DTYPE).tolist()))
            for row in actual
        )
        == expected
        != []
    )


def test_window_jaccard_prunes_only_similarities_below_threshold():
    rng = np.random.default_rng(1)
    width = 10
    starts = np.arange(1991)
    for vocab_size in (3, 12, 10**9):
        left, replacements = rng.integers(vocab_size, size=(2, 2000), dtype=np.uint64)
        right = np.where(rng.random(2000) < 0.2, replacements, left)
        window_pairs = (
            (set(left[start : start + width]), set(right[start : start + width]))
            for start in starts
        )
        expected = np.array([len(a & b) / len(a | b) for a, b in window_pairs])
        actual = compact_windows.window_jaccard(left, right, starts, width, 0.8)
        assert np.all((actual == expected) | (actual == 0) & (expected < 0.8))


def test_consecutive_duplicate_excerpts_preserve_window_set_sizes():
    excerpts = generate_random_excerpts(4, 5, 3).take([0, 0, 0, 1, 2, 2, 0, 3, 4, 4])
    shingles = Shingles.of_runs(PASSAGE_RULES, excerpts)
    assert shingles.sizes[shingles.starts].tolist() == [
        len(get_window_hashes(shingles, start)) for start in shingles.starts
    ]
