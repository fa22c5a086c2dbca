"""Tests that text statistics match the reference and that fertility bands reject junk without rejecting languages."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import sentencepiece

from regiscale.llm import quality_rules, queries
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


def test_quality_verdicts_match_reference_stats_and_labels(spark, given_dir, tmp_path):
    docs = read_rows(given_dir, "documents")
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices(["a ", "b ", "é<\t", "\n", "#\n"], k=size))
        for size in range(0, 120, 3)
    ]
    texts = (
        [doc["text"] for doc in docs]
        + fuzz_texts
        + EDGE_CASE_TEXTS
        + [generate_text(1, 200_000), "x" * 300_000]
    )
    languages = [doc["lang"] for doc in docs] + [None] * (len(texts) - len(docs))
    verdicts = sort_by_doc_id(
        queries.quality_verdicts(spark, write_corpus(tmp_path, texts, lang=languages))
    )
    assert all(
        brute_force.compute_text_stats(text).items() <= row.items()
        for text, row in zip(texts, verdicts, strict=True)
    )
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)
    labelled_verdicts = [
        (verdicts[label["doc_id"]], label["quality"])
        for label in read_rows(given_dir, "labels")
    ]
    is_correct = [
        row["kept"] == bool(quality)
        for row, quality in labelled_verdicts
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_fertility_metrics_match_tokenizer_output(spark):
    path = queries.get_fertility_vocabulary_paths()[0]
    text = "plain words, plain runes ᚠᚢ\nand more plain words"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = model.encode(text)
    (row,) = quality_rules.measure_quality(
        create_documents_df(spark, [text]), [path]
    ).collect()
    token_probs = [count / len(tokens) for count in Counter(tokens).values()]
    byte_fallback_count = sum(
        model.is_byte(token) and model.decode([token]) != "\n" for token in tokens
    )
    expected = (
        len(tokens),
        len(text) / len(tokens),
        byte_fallback_count / len(tokens),
        -sum(p * math.log2(p) for p in token_probs),
    )
    assert byte_fallback_count and row.script == "Latin"
    assert row.fertility[0][:4] == pytest.approx(expected)


def test_bands_are_per_language_and_fall_back_to_script_for_rare_languages(
    spark, as_if_large, tmp_path
):
    rows = [
        (generate_text(seed, 150, language), language, True)
        for seed, language in enumerate(["en", "ru"] * 25)
    ]
    rows += [
        (generate_text(90), "rare", True),
        (generate_text(91, 150, "ru"), None, True),
    ]
    # Deliberately corrupted texts. Duplicates of the menu-like text must not shift the band enough to accept it.
    junk_texts = [" | ".join(generate_text(92).split())] * 80 + [
        generate_text(93).replace(" ", " \x01\x02"),
        " ".join(map(str, range(300))),
    ]
    rows += [(text, "en", False) for text in junk_texts]
    texts, languages, expected_kept = zip(*rows, strict=True)
    verdicts = sort_by_doc_id(
        queries.quality_verdicts(spark, write_corpus(tmp_path, texts, lang=languages))
    )
    assert tuple(row["kept"] for row in verdicts) == expected_kept
    assert verdicts[1]["script"] == "Cyrillic"
    assert (
        "collision_entropy_0" in verdicts[-3]["reasons"]
        and "byte_fallback_share_0" in verdicts[-2]["reasons"]
    )
    assert verdicts[-1]["reasons"] == ["no_letters"]


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    docs_df = create_edge_case_documents_df(
        spark,
        [generate_text(1), "short", None],
        "kept",
        "script",
        "fertility",
        "reasons",
    )
    filtered_df = quality_rules.drop_rejected(
        docs_df, queries.get_fertility_vocabulary_paths()
    )
    assert sorted(map(str, sort_by_doc_id(filtered_df))) == sorted(
        map(str, sort_by_doc_id(docs_df.filter("length(text) > 100")))
    )
    assert queries.quality_verdicts(spark, write_corpus(tmp_path, [])).count() == 0
