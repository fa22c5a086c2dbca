"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from regiscale.llm import cotraining, queries
from regiscale.llm.corpus import read_table
from regiscale.llm.page_features import build_feature_views
from regiscale.sources.small import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    sort_by_doc_id,
    generate_text,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(text: str, seed: int) -> str:
    """Return a low-quality variant of the text: all caps, pipe-separated like a navigation menu, or symbol-heavy."""
    words = text.split()
    return ["!! ".join(words).upper(), " | ".join(words), "$$$ ".join(words)][seed % 3]


def test_learns_from_few_labels_with_pseudo_labels_from_both_views(spark):
    rng = random.Random(1)
    is_high_quality = [doc_id % 5 > 0 for doc_id in range(600)]
    texts = [generate_text(doc_id, rng.randrange(30, 300)) for doc_id in range(600)]
    texts = [
        text if is_high_quality[doc_id] else corrupt_text(text, doc_id)
        for doc_id, text in enumerate(texts)
    ]
    views_df = build_feature_views(
        create_edge_case_documents_df(
            spark,
            [*texts, *EDGE_CASE_TEXTS, generate_text(1, 200_000)],
            "content",
            "label",
            "views",
        )
    )
    labels = [(doc_id, int(is_high_quality[doc_id])) for doc_id in range(60)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (9999, 0),
    ]
    model = cotraining.cotrain(
        views_df,
        create_small_df(spark, labels, LABELS_SCHEMA),
        cotraining.CoTrainingConfig(labels_per_round=100),
    )
    scores = sort_by_doc_id(cotraining.score_quality(views_df, model))

    assert len(scores) == len(texts) + len(EDGE_CASE_TEXTS) + 4
    assert all(0 <= row["quality_score"] <= 1 for row in scores)
    held_out_rows = [row for row in scores if row["doc_id"] in range(60, 600)]
    for score_column in ("quality_score", "content_score", "metadata_score"):
        assert sum(
            (row[score_column] >= 0.5) == is_high_quality[row["doc_id"]]
            for row in held_out_rows
        ) >= 0.97 * len(held_out_rows)
    assert model.pseudo_labels == pytest.approx((200, 400), rel=0.25)


def test_held_out_accuracy_on_sample_data(spark, given_dir):
    views_df = build_feature_views(read_table(spark, given_dir, "documents"))
    labels_df = read_table(spark, given_dir, "labels")
    model = cotraining.cotrain(views_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_rows = (
        cotraining.score_quality(views_df, model)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    positive_scores, negative_scores = (
        [row.quality_score for row in held_out_rows if row.quality == quality]
        for quality in (1, 0)
    )
    assert np.mean(np.subtract.outer(positive_scores, negative_scores) > 0) >= 0.9
    assert np.mean([row.kept == row.quality for row in held_out_rows]) >= 0.9


def test_platt_scaling_recovers_log_odds_from_overconfident_margins():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(1, 2, 20_000)
    labels = (rng.random(len(log_odds)) < 1 / (1 + np.exp(-log_odds))).astype(float)
    assert cotraining.fit_platt_scaling(10 * log_odds - 5, labels) == pytest.approx(
        (0.1, 0.5), rel=0.1
    )
    assert cotraining.fit_platt_scaling(np.zeros(0), np.zeros(0)) == (1, 0)


def test_handles_empty_labels_and_empty_corpus(spark, tmp_path):
    assert (
        queries.quality_scores(spark, write_corpus(tmp_path, ["a", None]))
        .collect()[0]
        .quality_score
        == 0.5
    )
    assert queries.quality_scores(spark, write_corpus(tmp_path, [])).count() == 0
