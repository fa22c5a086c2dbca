"""Tests that compact windows find all exact and nearly all near-duplicate passages, with no false positives."""

from __future__ import annotations

import random

import numpy as np

from regiscale.llm import compact_windows, passages, queries
from regiscale.llm.stretches import SEGMENTS_PER_BLOCK, PassageRules
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    create_documents_df,
    sort_by_doc_id,
    generate_text,
    read_rows,
    write_corpus,
)


def get_removed_positions(text: str, row: dict) -> set[int]:
    word_ranges = (
        [
            len(brute_force.split_words(text[: span[bound]]))
            for bound in ("start", "end")
        ]
        for span in row["passages"]
    )
    return {position for start, end in word_ranges for position in range(start, end)}


def assert_between_exact_and_near(
    texts: list[str | None], actual: list[dict], near: bool = True
) -> np.ndarray:
    """Check the removed words against brute force and return the removed and removable word counts per text."""
    exact_positions = brute_force.find_repeated_word_positions(
        dict(enumerate(texts)), 1.0
    )
    near_positions = (
        brute_force.find_repeated_word_positions(dict(enumerate(texts)), 0.8)
        if near
        else None
    )
    for doc_id, (text, row) in enumerate(zip(texts, actual, strict=True)):
        removed = get_removed_positions(text, row)
        assert exact_positions[doc_id] <= removed and (
            not near or removed <= near_positions[doc_id]
        )
        assert row["n_removed_words"] == len(removed)
        remaining_words = [
            word
            for position, word in enumerate(brute_force.split_words(text))
            if position not in removed
        ]
        assert brute_force.split_words(row["text"]) == remaining_words and (
            removed or row["text"] == text
        )
    assert any(exact_positions.values())
    return np.array(
        [
            [row["n_removed_words"] for row in actual],
            list(map(len, (near_positions or exact_positions).values())),
        ]
    )


def test_compact_windows_match_wide_nodes_of_cartesian_tree():
    hashes = np.random.default_rng(1).integers(0, 40, 500).astype(
        np.uint64
    ) << np.uint64(32)
    width = 7

    def find_wide_subtrees(left: int, right: int) -> list[tuple[int, int, int]]:
        if right - left + 1 < width:
            return []
        root = left + int(hashes[left : right + 1].argmin())
        return [
            *find_wide_subtrees(left, root - 1),
            (left, root, right),
            *find_wide_subtrees(root + 1, right),
        ]

    nodes = compact_windows.find_wide_nodes(
        hashes, np.arange(len(hashes) - width + 1), width
    )
    left, right = compact_windows.find_subtree_bounds(hashes, nodes)
    assert list(zip(left, nodes, right, strict=True)) == find_wide_subtrees(
        0, len(hashes) - 1
    )


def test_removes_exact_duplicate_passages_in_sample_data(spark, given_dir):
    texts = [row["text"] for row in read_rows(given_dir, "documents")]
    assert_between_exact_and_near(
        texts,
        sort_by_doc_id(queries.deduplicated_passages(spark, given_dir)),
        near=False,
    )


def test_deduplicates_edited_copies_concatenated_fragments_and_periodic_texts(
    spark, as_if_large
):
    rng = random.Random(1)
    original = generate_text(0, 300, "fr").split()
    texts = [" ".join(original), " ".join(original).replace("e", "E")]
    for seed in range(12):
        words = original[rng.randrange(40) :]
        for position in range(len(words) - seed - 5, 0, -45):
            words[position : position + seed % 2] = [f"new{seed}"] * (
                seed % 3 > 0 or seed % 2 == 0
            )
        texts.append(f"{generate_text(100 + seed, 20)} {' '.join(words)}")
    edited_slice = slice(2, len(texts))
    # Each fragment first occurs on its own, so a concatenation of fragments is not similar enough to its signature leaders.
    fragments = [generate_text(200 + seed, 18) for seed in range(4)]
    texts += [
        f"{generate_text(300 + seed, 60)} {fragment} {generate_text(400 + seed, 60)}"
        for seed, fragment in enumerate(fragments * 3)
    ]
    texts += [
        f"{generate_text(500 + seed, seed)} {' '.join(rng.choices(fragments, k=4))}"
        for seed in range(30)
    ]
    texts += [
        f"{generate_text(600 + size, 30)}\n{generate_text(7, size)}\n{generate_text(700 + size, 30)}"
        for size in (80, 49, 50, 51)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " + "same " * 120 + "y " + "same " * 60,
        f"{generate_text(8, 70)} " * 3,
    ]
    actual = sort_by_doc_id(
        passages.remove_repeated_passages(
            create_documents_df(spark, texts).repartition(3)
        )
    )
    removed, removable = assert_between_exact_and_near(texts, actual)
    assert (
        removed[edited_slice].sum() > 0.98 * removable[edited_slice].sum()
        and removed.sum() > 0.85 * removable.sum()
    )
    assert (
        actual[0]["n_removed_words"],
        actual[0]["n_shared_words"],
        actual[1]["source_ids"],
    ) == (0, 300, [0])
    assert not actual[-1]["has_repeats"]


def replace_words(words: list[str], prefix: str, *positions: int) -> list[str]:
    return [
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_revisions_match_any_similar_earlier_version(spark, as_if_large):
    # Synthetic edits. No revision is a near-duplicate of v1, and the v4 variants match versions that are themselves removed.
    v1 = generate_text(1, 50).split()
    v2 = replace_words(v1, "second", 10, 35)
    v3_variants = [replace_words(v2, "third", position) for position in range(15, 31)]
    v4_variants = [
        replace_words(v3, f"fourth{i}", 42) for i, v3 in enumerate(v3_variants)
    ]
    texts = [" ".join(words) for words in (v1, v2, *v3_variants, *v4_variants, v2)]
    actual = sort_by_doc_id(
        passages.remove_repeated_passages(
            create_documents_df(spark, texts).repartition(3)
        )
    )
    removed, removable = assert_between_exact_and_near(texts, actual)
    assert removed.sum() == removable.sum() == 50 * (len(texts) - 2)


def test_candidate_verification_has_no_false_negatives(spark):
    # Synthetic texts, each derived from an earlier one by replacing, inserting, deleting or repeating words.
    rng = random.Random(2)
    versions = [generate_text(1, 54).split(), generate_text(2, 14).split() * 4]
    for i in range(50):
        words, position = list(rng.choice(versions)), rng.randrange(50)
        words[position : position + rng.randrange(3)] = rng.choice(
            [[], [f"new{i}"], words[position : position + 6] * 2]
        )
        versions.append(words)
    rng.shuffle(versions)
    texts = [" ".join(words) for words in versions]
    actual = sort_by_doc_id(
        passages.remove_repeated_passages(
            create_documents_df(spark, texts), PassageRules(min_shared=1)
        )
    )
    removed, removable = assert_between_exact_and_near(texts, actual)
    assert removed.sum() == removable.sum()


def test_passage_shared_by_all_documents_yields_linear_number_of_matches(
    spark, as_if_large
):
    texts = [
        f"{generate_text(seed, 10)} {generate_text(-1_000, 60)}" for seed in range(300)
    ]
    matches = passages.match_passages(
        create_documents_df(spark, texts).repartition(4)
    ).collect()
    assert {row.doc_id for row in matches} == set(range(1, 300))
    assert len(matches) < 2 * len(texts)


def test_long_duplicates_are_verified_per_block_without_missing_boundary_matches(
    spark, as_if_large
):
    original = generate_text(1, 4 * SEGMENTS_PER_BLOCK).split()
    window_size = PassageRules().min_words
    edited = [
        f"new{position}" if position % 170 == 0 else word
        for position, word in enumerate(original)
    ]
    boundary_windows = [
        original[start : start + window_size]
        for start in range(SEGMENTS_PER_BLOCK - window_size, SEGMENTS_PER_BLOCK + 2)
    ]
    texts = [
        " ".join(words)
        for words in (
            original,
            ["longer", "start", *original, "end"],
            edited,
            *boundary_windows,
        )
    ]
    docs_df = create_documents_df(spark, texts)
    assert_between_exact_and_near(
        texts, sort_by_doc_id(passages.remove_repeated_passages(docs_df)), near=False
    )
    assert (
        max(row.length for row in passages.match_passages(docs_df).collect())
        < SEGMENTS_PER_BLOCK + window_size
    )


def test_handles_edge_case_rows_long_text_and_empty_table(spark, tmp_path):
    long_text = generate_text(1, 150_000)
    docs_df = create_edge_case_documents_df(
        spark,
        [generate_text(1), long_text, f"ünique {long_text}", None],
        "passages",
        "copied",
        "cut",
        "shared",
    )
    actual = sort_by_doc_id(passages.remove_repeated_passages(docs_df))
    # A window extending up to five words beyond an earlier text is still a near-duplicate of that text's first or last window.
    prefixes = {
        0: generate_text(1),
        1: generate_text(1, 260),
        2: f"ünique {generate_text(1, 260)}",
    }
    assert brute_force.find_repeated_word_positions(prefixes, 0.8) == {
        0: set(),
        1: set(range(205)),
        2: set(range(261)),
    }
    assert [row["text"] for row in actual] == [
        *[generate_text(1)] * 3,
        long_text[len(generate_text(1, 205)) + 1 :],
        "",
        None,
        generate_text(1),
    ]
    assert {row["a.b"] for row in actual} == {row["cut"] for row in actual} == {"x"}
    assert queries.deduplicated_passages(spark, write_corpus(tmp_path, [])).count() == 0
