"""Queries that run each corpus operator with production settings, given a Spark session and a Parquet data directory.

The directory contains the tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark``
(``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``). Every query processes the full text of all documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.llm import (
    cotraining,
    decontamination,
    language,
    mixing,
    page_features,
    passages,
    personal_data,
    quality_rules,
    secret_scans,
    simhash,
    spans,
    token_counts,
)
from regiscale.llm.corpus import read_table, store
from regiscale.llm.vocabularies import resolve_vocabulary_path

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
LANGUAGE_FOLDS = 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    tables = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = secret_scans.find_secrets(
        docs, secret_scans.train_corpus_secret_model(docs)
    )
    pattern_spans = F.filter(
        "secrets", lambda span: span.kind.isin(*secret_scans.PATTERN_KINDS)
    )
    return _build_span_report(
        scanned_df, secret_scans.PATTERN_KINDS, pattern_spans, F.col("secrets")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each length in tokens, return the document count, the quantile, and what that context limit would retain."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.compute_length_histogram(
        token_counts.count_tokens(docs, resolve_vocabulary_path(COUNTING_VOCABULARY))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that are near duplicates of an earlier passage."""
    return passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data (PII) spans, with counts and a digest of the regex matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned_df = personal_data.find_personal_data(
        docs, personal_data.train_corpus_personal_data_model(docs)
    )
    return _build_span_report(
        scanned_df,
        personal_data.PATTERN_KINDS,
        F.col("pattern_spans"),
        F.col("personal_data"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with the size and target of its source."""
    docs = read_table(spark, data_dir, "documents")
    sampled_df = sample_production_mix(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    return sampled_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions_df = store(language.identify_languages(docs, model).drop("text"))
    flagged_df = language.flag_language_outliers(
        predictions_df,
        language.fit_rejection_radii(predictions_df.filter("NOT held_out")),
    )
    return flagged_df.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, by co-training on labelled and unlabelled data."""
    views = page_features.build_feature_views(read_table(spark, data_dir, "documents"))
    return cotraining.score_quality(
        views, cotraining.cotrain(views, read_table(spark, data_dir, "labels"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with its metrics and rejection reasons."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    evaluated_df = quality_rules.evaluate_quality(
        docs, get_fertility_vocabulary_paths(), keep_text=False
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "reasons",
        "script",
        "fertility",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups_df.select(
        "doc_id", fingerprint, "component_id", "component_size", "is_kept"
    )


def get_fertility_vocabulary_paths() -> list[str]:
    return [resolve_vocabulary_path(name) for name in FERTILITY_VOCABULARIES]


def sample_production_mix(doc_sizes_df: DataFrame) -> DataFrame:
    """Run ``mixing.balanced_sample`` with ``MIX_WEIGHTS`` assigned to the sources round-robin."""

    def set_targets(sources_df: DataFrame) -> DataFrame:
        return mixing.allocate_budget(
            mixing.assign_cyclic_weights(sources_df, MIX_WEIGHTS),
            MIX_BUDGET,
            MIX_MAX_REPEATS,
        )

    return mixing.balanced_sample(doc_sizes_df, set_targets)


def _build_span_report(
    scanned_df: DataFrame,
    kinds: Sequence[str],
    pattern_spans: Column,
    all_spans: Column,
) -> DataFrame:
    return scanned_df.select(
        "doc_id",
        *(
            spans.count_spans_of_kind(pattern_spans, kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(pattern_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )
