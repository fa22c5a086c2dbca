"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over these rows then give the
total token count, any quantile, and the tokens kept under any context limit, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches
from regiscale.llm.corpus import store, with_running_sums
from regiscale.llm.vocabularies import Vocabulary


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full text, or 0 if the text is null or empty."""
    vocabulary = Vocabulary(vocabulary_file)
    token_count_udf = batches.make_text_udf(
        lambda texts: pa.array(vocabulary.encode(texts)[1]), "long"
    )
    return docs.withColumn("n_tokens", token_count_udf("text"))


def compute_length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, also treated as a context limit. Duplicate input rows are all counted.

    - ``n_docs``: the number of documents of exactly this length;
    - ``docs_at_least``, ``tokens_at_least``: the number of documents of at least this length, and their token total;
    - ``docs_truncated``, ``tokens_kept``, ``tokens_lost``: the effect of truncating every document to this length;
    - ``quantile``: the fraction of documents of at most this length;
    - ``percentiles``: the integer percentiles, from 1 to 100, that fall on this length;
    - ``total_docs``, ``total_tokens``: corpus totals, repeated in every row.

    Empty input yields no rows.
    """
    length = F.col("n_tokens")
    histogram = store(
        token_counts.groupBy(F.zeroifnull(length).alias("n_tokens")).agg(
            F.count("*").alias("n_docs")
        )
    )
    sum_exprs = {
        "docs_at_least": F.col("n_docs"),
        "tokens_at_least": F.col("n_docs") * length,
    }
    totals = histogram.select(*map(F.sum, sum_exprs.values())).first()
    total_docs, total_tokens = (F.lit(total).cast("long") for total in totals)
    longer_docs = F.col("docs_at_least") - F.col("n_docs")
    tokens_lost = F.col("tokens_at_least") - F.col("docs_at_least") * length
    percentiles = F.filter(
        F.sequence(F.lit(1), F.lit(100)),
        lambda p: _is_quantile_reached(p, 100, longer_docs, total_docs)
        & ~_is_quantile_reached(p, 100, F.col("docs_at_least"), total_docs),
    )
    return with_running_sums(histogram, [length.desc()], sum_exprs).select(
        "n_tokens",
        "n_docs",
        *sum_exprs,
        longer_docs.alias("docs_truncated"),
        (total_tokens - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        percentiles.alias("percentiles"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_truncated``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``; all 0 for empty input."""

    def aggregate_for_limit(limit: int) -> Column:
        exceeds_limit = F.col("n_tokens") > limit
        n_docs, n_tokens = (
            F.zeroifnull(F.max(F.when(exceeds_limit, F.col(f"{n}_at_least"))))
            for n in ("docs", "tokens")
        )
        tokens_lost = n_tokens - limit * n_docs
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            n_docs.alias("docs_truncated"),
            (F.zeroifnull(F.max("total_tokens")) - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(
        F.array(*map(aggregate_for_limit, limits)).alias("answers")
    ).select(F.inline("answers"))


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """For each ``quantile``, return the smallest ``n_tokens`` covering that fraction of documents; null for empty input."""

    def aggregate_for_quantile(quantile: float) -> Column:
        is_reached = _is_quantile_reached(
            F.lit(Decimal(str(quantile))),
            1,
            F.col("docs_truncated"),
            F.col("total_docs"),
        )
        length = F.min(F.when(is_reached, F.col("n_tokens")))
        return F.struct(
            F.lit(float(quantile)).alias("quantile"), length.alias("n_tokens")
        )

    return histogram.agg(
        F.array(*map(aggregate_for_quantile, quantiles)).alias("answers")
    ).select(F.inline("answers"))


def _is_quantile_reached(
    numerator: Column, denominator: int, longer_docs: Column, total_docs: Column
) -> Column:
    """Check, without rounding, that excluding ``longer_docs`` leaves at least ``numerator / denominator`` of the total."""
    return denominator * (total_docs - longer_docs) >= numerator * total_docs
