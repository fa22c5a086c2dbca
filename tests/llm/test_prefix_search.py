"""Tests that prefix search matches a set-based reference and keeps the number of probe rows bounded."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from regiscale.llm import passages, prefix_search, shingle_counts
from regiscale.llm.corpus import store
from regiscale.llm.shingles import Shingles, find_nearest_segments
from regiscale.llm.stretches import PassageRules
from regiscale.operators import skew
from tests.llm.corpora import create_documents_df, generate_text

PASSAGE_RULES = PassageRules(min_words=12, shingle_words=2, min_similarity=0.7)


def generate_random_excerpts(seed: int, count: int, vocab_size: int) -> pa.Array:
    rng = np.random.default_rng(seed)
    lengths = rng.integers(PASSAGE_RULES.min_words, 60, count)
    return pa.array(
        [
            rng.integers(vocab_size, size=length, dtype=np.uint64).tobytes()
            for length in lengths
        ]
    )


def get_window_hashes(shingles: Shingles, start: int) -> set[int]:
    return set(shingles.hashes[start : start + PASSAGE_RULES.width].tolist())


def test_nearest_segment_is_first_with_max_jaccard_similarity():
    for vocab_size in (1, 3, 4, 1000):
        query, target = (
            Shingles(PASSAGE_RULES, generate_random_excerpts(seed, 40, vocab_size))
            for seed in (1, 2)
        )
        starts = random.Random(1).sample(query.starts.tolist(), 300)
        expected = {}
        for start in starts:
            query_hashes, candidates = (
                get_window_hashes(query, start),
                target.starts[target.owners[target.starts] == query.owners[start]],
            )
            similarities = [
                len(query_hashes & get_window_hashes(target, pos))
                / len(query_hashes | get_window_hashes(target, pos))
                for pos in candidates
            ]
            if max(similarities) >= PASSAGE_RULES.min_similarity:
                expected[start] = candidates[np.argmax(similarities)]
        assert list(
            zip(*find_nearest_segments(query, np.array(starts), target), strict=True)
        ) == sorted(expected.items())
        assert bool(expected) == (vocab_size < 1000)


def test_shingle_counts_are_packed_into_one_row_per_bundle_and_bucket(spark):
    words = generate_random_excerpts(3, 30, 20)
    doc_ids = [-(2**63), *range(-14, 14), 2**63 - 1]
    num_bundles = 4
    rows = [
        (i - 9, doc_ids[i], packed, [0] * (i % 2))
        for i, packed in enumerate(words.to_pylist())
    ]
    excerpts_df = spark.createDataFrame(
        rows, "excerpt long, doc_id long, words binary, unmatched array<int>"
    )
    counts = shingle_counts.count_shingles(
        shingle_counts.assign_bundle_ids(excerpts_df, num_bundles),
        num_bundles,
        PASSAGE_RULES,
    ).toArrow()
    assert len(counts) <= num_bundles**2

    shingles = Shingles(PASSAGE_RULES, words)
    expected = set()
    windows = [get_window_hashes(shingles, start) for start in shingles.starts]
    for shingle in set(shingles.hashes.tolist()):
        owners = shingles.owners[shingles.hashes == shingle].tolist()
        if any(owner % 2 and owner > owners[0] for owner in owners):
            stats = (
                shingle,
                doc_ids[owners[0]],
                len(owners),
                min(len(window) for window in windows if shingle in window),
            )
            expected |= {((owner - 9) % num_bundles, *stats) for owner in owners}
    actual = [
        (bundle, *stats)
        for row_index, bundle in enumerate(counts["bundle"].to_pylist())
        for stats in shingle_counts.unpack_shingle_counts(counts.slice(row_index, 1))[
            ["shingle", "first_id", "count", "smallest"]
        ]
    ]
    assert sorted(actual) == sorted(expected)


def test_periodic_text_does_not_inflate_probe_count_for_near_duplicates(
    spark, monkeypatch
):
    # Synthetic word hashes: near-duplicates of one text, plus an earlier text per shingle that only repeats that shingle.
    rules = PassageRules()
    original = list(range(1, 51))
    periodic = [original[start : start + 5] * 10 for start in range(rules.width)]
    texts = [*periodic, original, *([*original[:-1], 100 + i] for i in range(40))]
    rows = [
        (i, i, i, 0, np.array(words, np.uint64).tobytes(), [0] * (i > len(periodic)))
        for i, words in enumerate(texts)
    ]
    schema = "excerpt long, doc_id long, text_hash long, start int, words binary, unmatched array<int>"
    original_join_on, probe_counts = skew.join_on, []

    def spy_join_on(df, lookup, keys, *args, **kwargs):
        if "size" in keys:
            probe_counts.append(df.count())
        return original_join_on(df, lookup, keys, *args, **kwargs)

    for module in (skew, prefix_search):
        monkeypatch.setattr(module, "join_on", spy_join_on, raising=False)
    matches = prefix_search.match_earlier_excerpts(
        store(spark.createDataFrame(rows, schema)), rules
    ).collect()
    assert sorted(row.doc_id for row in matches) == list(
        range(len(periodic) + 1, len(texts))
    )
    # Each segment has at most ten probes, and the segments containing those shingles have two distinct set sizes.
    assert 0 < max(probe_counts) <= 40 * 10 * 2


def test_matches_do_not_depend_on_the_number_of_bundles(spark, monkeypatch):
    # Synthetic texts, each derived from an earlier one by replacing a single word.
    rng = random.Random(3)
    versions = [generate_text(1, 70).split()]
    for i in range(14):
        words = list(rng.choice(versions))
        words[rng.randrange(70)] = f"new{i}"
        versions.append(words)
    docs_df = create_documents_df(spark, [" ".join(words) for words in versions])
    single_bundle_matches = sorted(passages.match_passages(docs_df).collect())
    monkeypatch.setattr(shingle_counts, "WORDS_PER_BUNDLE", 60)
    assert (
        sorted(passages.match_passages(docs_df).collect())
        == single_bundle_matches
        != []
    )
