"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, redaction and mixing.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. Every stage except
the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale.llm import (
    decontamination,
    mixing,
    quality_rules,
    queries,
    secret_scans,
    simhash,
)
from regiscale.llm.corpus import (
    read_table,
    store,
    pack_document,
    unpack_document_with_results,
)
from regiscale.sources.scratch import release, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return quality_rules.drop_rejected(docs, queries.get_fertility_vocabulary_paths())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for redacted documents. No rows are dropped."""
    redacted_df = secret_scans.redact_secrets(
        docs.select(pack_document(), "text"),
        secret_scans.train_corpus_secret_model(docs),
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    return unpack_document_with_results(
        redacted_df, text=F.col("text"), n_chars=n_chars
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row per sampled document copy, with its ``size`` in words and ``copy`` number."""
    sampled_df = queries.sample_production_mix(
        docs.withColumn("size", mixing.word_count("text"))
    )
    return mixing.explode_copies(sampled_df).drop("source_size", "target", "copies")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("secret_scans", redact_document_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as scratch_dfs:
            previous_docs, docs = docs, store(stage(spark, docs, sf_dir))
            scratch_dfs.remove(docs)
        release(previous_docs)
    return docs
