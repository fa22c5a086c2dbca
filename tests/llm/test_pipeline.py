"""End-to-end tests that every pipeline stage is applied and clean documents are retained. The password is fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    generate_text,
    write_corpus,
)


def test_pipeline_drops_bad_documents_and_redacts_secrets(spark, tmp_path):
    clean_texts = [generate_text(seed, 100 + seed) for seed in range(40)]
    text_with_secret = f"{generate_text(50)} password=Zx81-made-up {generate_text(51)}"
    benchmark_text = generate_text(60, 30)
    duplicates = [clean_texts[3], clean_texts[4].replace(" ", "\n", 1)]
    bad_texts = [
        " | ".join(generate_text(70).split()),
        *duplicates,
        f"{generate_text(80)} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    texts = [*clean_texts, text_with_secret, *bad_texts]
    actual = sort_by_doc_id(
        corpus_pipeline.run(
            spark,
            write_corpus(
                tmp_path, texts, [(1, benchmark_text)], script=["x"] * len(texts)
            ),
        )
    )

    expected = [*clean_texts, text_with_secret.replace("Zx81-made-up", "[SECRET]")]
    assert [row["text"] for row in actual if row["copy"] == 1] == expected
    assert all(
        row["n_chars"] == len(row["text"]) and row["script"] == "x" and row["copy"] <= 2
        for row in actual
    )
    assert sum(row["size"] for row in actual) == pytest.approx(
        1.5 * sum(len(text.split()) for text in expected), rel=0.02
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
