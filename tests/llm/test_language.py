"""Tests for language identification, evaluated on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

from regiscale.llm import language, queries
from regiscale.sources.small import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    sort_by_doc_id,
    generate_text,
    read_rows,
    write_corpus,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_on_sample_data(spark, given_dir):
    actual = sort_by_doc_id(queries.document_languages(spark, given_dir))
    docs = read_rows(given_dir, "documents")
    assert [row["held_out"] for row in actual] == [
        is_held_out(doc["doc_id"]) for doc in docs
    ]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(actual, docs, strict=True)
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_held_out_labels_do_not_leak_and_unknown_language_is_rejected(spark, tmp_path):
    true_langs = ["en", "de", "fr"] * 30
    texts = [
        generate_text(seed, 10 + 3 * seed, lang) for seed, lang in enumerate(true_langs)
    ] + [generate_text(1, 100, "ru"), *EDGE_CASE_TEXTS]
    labels = [
        "leak" if is_held_out(doc_id) else lang
        for doc_id, lang in enumerate(true_langs)
    ]
    actual = sort_by_doc_id(
        queries.document_languages(
            spark, write_corpus(tmp_path, texts, lang=labels + [None] * 11)
        )
    )
    known_rows = actual[: len(true_langs)]
    unknown_row = actual[len(true_langs)]
    edge_case_rows = actual[len(true_langs) + 1 :]
    assert [(row["lang_pred"], row["rejected"]) for row in known_rows] == [
        (lang, False) for lang in true_langs
    ]
    assert unknown_row["rejected"] and unknown_row["lang_pred"] in true_langs
    assert [row["lang_pred"] == "und" for row in edge_case_rows] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_multiple_centroids_improve_scores_for_language_with_two_scripts(spark):
    rows = [
        (generate_text(seed, 80, script), "mixed")
        for seed, script in enumerate(["en", "ru"] * 20)
    ] + [("zu", "de")]
    labelled_df = create_small_df(spark, rows, "text string, lang string")
    multi_centroid_model, single_centroid_model = (
        language.train_language_model(labelled_df, num_centroids)
        for num_centroids in (3, 1)
    )
    assert (
        Counter(multi_centroid_model.languages)["mixed"]
        > 1
        == Counter(multi_centroid_model.languages)["de"]
    )
    scores = [
        [
            row.score
            for row in language.identify_languages(labelled_df, model).collect()[:-1]
        ]
        for model in (multi_centroid_model, single_centroid_model)
    ]
    assert min(scores[0]) > max(scores[1])


def test_duplicates_do_not_displace_distinct_training_examples(spark):
    rows = [
        (generate_text(seed, 8, lang), lang)
        for seed, lang in enumerate(["en", "fr"] * 10)
    ]
    distinct_df = create_small_df(spark, rows, "text string, lang string")
    duplicates_df = (
        create_small_df(spark, rows[-1:], "text string, lang string")
        .crossJoin(spark.range(20_000))
        .drop("id")
    )
    model = language.train_language_model(
        distinct_df.union(duplicates_df), centroids_per_language=10, max_examples=10
    )
    assert Counter(model.languages) == {"en": 10, "fr": 10}


def test_handles_edge_case_rows_long_text_and_no_training_data(spark, tmp_path):
    docs_df = create_edge_case_documents_df(
        spark,
        [generate_text(1), generate_text(2, 300_000), None],
        "score",
        "lang_pred",
        "lot",
        "radius",
    )
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df)
    )
    actual = sort_by_doc_id(
        language.flag_language_outliers(
            predictions_df, language.fit_rejection_radii(predictions_df)
        )
    )
    assert [row["lang_pred"] for row in actual] == ["en", "en", "en", "en", "und", "en"]
    assert (
        queries.document_languages(spark, write_corpus(tmp_path, ["unlabelled"]))
        .first()
        .lang_pred
        == "und"
    )
    assert queries.document_languages(spark, write_corpus(tmp_path, [])).count() == 0
