"""Tests for weighted per-source targets and for unbiased balanced sampling with the cube method."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiscale.llm import mixing, queries
from regiscale.sources.small import create_small_df
from tests.brute_force import group_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents_df,
    sort_by_doc_id,
    generate_text,
    write_corpus,
)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.sort([*rng.integers(0, 500, 16), 7, 7, 7, 7])[::-1]
    initial_probs = rng.random(20)
    outcomes = []
    for _ in range(3000):
        outcomes.append(initial_probs.copy())
        undecided = mixing.run_flight_phase(outcomes[-1], sizes, rng)
        assert (
            len(undecided)
            == sum(0 < probability < 1 for probability in outcomes[-1])
            <= 2
        )
    assert np.sum(outcomes, axis=1) == pytest.approx(initial_probs.sum())
    assert np.dot(outcomes, sizes) == pytest.approx(initial_probs @ sizes)
    assert np.mean(outcomes, axis=0) == pytest.approx(initial_probs, abs=0.04)


def test_targets_are_capped_redistributed_and_met(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    texts = (
        [generate_text(seed, rng.randrange(200)) for seed in range(400)]
        + EDGE_CASE_TEXTS
        + [None]
    )
    source_names = ["web", "web", "web", "Z", "a", "é", "Ａ", "😀", "", None]
    sources = [*rng.choices(source_names, k=len(texts) - 1), "nothing"]
    actual = sort_by_doc_id(
        queries.source_mix(spark, write_corpus(tmp_path, texts, source=sources))
    )
    assert [row["size"] for row in actual] == [
        len(brute_force.split_words(text)) for text in texts
    ]
    rows_by_source = group_rows(actual, lambda row: row["source"])
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in brute_force.compute_mix_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == pytest.approx((sizes[source], target))
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
    assert {row["copies"] for row in actual} == {0, 1, 2}


def test_sample_is_balanced_across_blocks_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(doc_id, "hot", int(rng.lognormvariate(5, 1.2))) for doc_id in range(3000)]
    docs_df = create_small_df(spark, rows, "doc_id long, source string, size long")
    total_size = sum(row[2] for row in rows)

    def collect_sample(df, block_size: int) -> list[dict]:
        target = F.lit(0.37 * total_size)
        return sort_by_doc_id(
            mixing.balanced_sample(
                df,
                lambda sources_df: sources_df.withColumn("target", target),
                0,
                block_size,
            )
        )

    # A small block cannot offset the longest documents, so they may stay undecided until the landing phase.
    for block_size, tolerance in (
        (mixing.BLOCK_SIZE, 0.001 * 0.37 * total_size),
        (60, max(row[2] for row in rows) / 2),
    ):
        sampled_rows = collect_sample(docs_df, block_size)
        assert abs(sum(row["copies"] for row in sampled_rows) - 0.37 * len(rows)) <= 2
        assert (
            abs(
                sum(row["copies"] * row["size"] for row in sampled_rows)
                - 0.37 * total_size
            )
            <= tolerance
        )
    assert collect_sample(docs_df.repartition(7), block_size) == sampled_rows


def test_duplicate_rows_do_not_skew_block_sizes(spark, monkeypatch):
    original_settle_block = mixing._settle_block

    def settle_block_with_size_check(block):
        if len(block) > 200:
            raise ValueError("crowded block")
        return original_settle_block(block)

    monkeypatch.setattr(mixing, "_settle_block", settle_block_with_size_check)
    docs_df = spark.range(2000).selectExpr(
        "7L AS doc_id", "'web' AS source", "10L AS size"
    )
    sampled_df = mixing.balanced_sample(
        docs_df,
        lambda sources_df: sources_df.withColumn("target", F.lit(5000.0)),
        block_size=100,
    )
    assert sorted(sampled_df.groupBy("copies").count().collect()) == [
        (0, 1500),
        (1, 500),
    ]


def test_allocate_budget_handles_excess_budget_and_null_weights(spark):
    rows = [("a", 10, 1), ("b", 30, 9), ("c", 50, None)]
    sources_df = create_small_df(
        spark, rows, "source string, source_size long, weight double"
    )
    assert dict(
        mixing.allocate_budget(sources_df, 5, 2).select("source", "target").collect()
    ) == {"a": 20, "b": 60, "c": 0}


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    docs_df = create_edge_case_documents_df(
        spark, [generate_text(1), generate_text(2), None], "copies", "target", "lot"
    )
    sampled_df = queries.sample_production_mix(
        docs_df.withColumn("size", mixing.word_count("text"))
    )
    rows = sort_by_doc_id(sampled_df)
    assert [row["doc_id"] for row in rows] == [0, 0, 0, 1, 2, None]
    assert mixing.explode_copies(sampled_df).filter("lot = 'x'").count() == sum(
        row["copies"] for row in rows
    )
    assert queries.source_mix(spark, write_corpus(tmp_path, [])).count() == 0
