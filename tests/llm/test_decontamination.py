"""Tests that winnowing-based decontamination matches a brute-force comparison of every window."""

from __future__ import annotations

import random

import pytest

from regiscale.llm import decontamination, queries
from regiscale.sources.small import create_small_df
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

BENCHMARK_ITEMS_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, corpus_dir: str) -> None:
    texts = [row["text"] for row in read_rows(corpus_dir, "documents")]
    expected = brute_force.compute_contamination(
        texts, [tuple(row.values()) for row in read_rows(corpus_dir, "benchmark")]
    )
    actual = sort_by_doc_id(queries.benchmark_contamination(spark, corpus_dir))
    assert [
        {column: row[column] for column in expected[0]} for row in actual
    ] == expected
    assert {row["contaminated"] for row in actual} == {True, False}


def test_matches_brute_force_on_sample_data(spark, given_dir):
    assert_matches_brute_force(spark, given_dir)


def test_short_items_ties_and_edge_cases_with_saturated_prefilter(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    rng = random.Random(1)

    def generate_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", ", ", "-\n"])
            for _ in range(num_words)
        )

    items = [(size, generate_random_text(size)) for size in range(4, 16)] + [
        (10, generate_random_text(12)),
        (100, "same " * 12),
        (2, "ONE"),
    ]
    items += [(None, "two WORDS"), (20, None), (21, "?!")]
    texts = [
        f"{generate_random_text(30)}{text}{generate_random_text(size or 0)}"
        for size, text in items
    ] + [generate_random_text(20_000), *EDGE_CASE_TEXTS]
    assert_matches_brute_force(spark, write_corpus(tmp_path, texts, items))


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_detects_full_window_overlaps_and_ignores_shorter_ones(spark, gram):
    item_words = generate_text(1, 40).split()
    texts = [
        f"x y {' '.join(item_words[start : start + size])} z"
        for size in (10, 9)
        for start in range(31)
    ]
    benchmark_df = create_small_df(
        spark, [(7, " ".join(item_words))], BENCHMARK_ITEMS_SCHEMA
    )
    actual = sort_by_doc_id(
        decontamination.find_contamination(
            create_documents_df(spark, texts), benchmark_df, gram=gram
        )
    )
    assert [row["hit_spans"] for row in actual] == [[{"start": 2, "end": 12}]] * 31 + [
        []
    ] * 31


def test_drop_contaminated_filters_edge_case_rows_by_text_and_preserves_columns(spark):
    docs_df = create_edge_case_documents_df(
        spark, [generate_text(1), generate_text(2), None], "contaminated", "fingerprint"
    )
    benchmark_df = create_small_df(
        spark, [(1, generate_text(1, 12))], BENCHMARK_ITEMS_SCHEMA
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert sort_by_doc_id(clean_df) == sort_by_doc_id(docs_df.filter("doc_id > 0"))


def test_handles_empty_tables(spark, tmp_path):
    assert (
        queries.benchmark_contamination(
            spark, write_corpus(tmp_path, [], [(1, "a b")])
        ).count()
        == 0
    )
    assert (
        queries.benchmark_contamination(spark, write_corpus(tmp_path, ["a b"]))
        .first()
        .n_hit
        == 0
    )
