"""Quality rules based on tokeniser fertility, which detect texts that are outliers under public vocabularies.

Prose in one language has a stable number of characters per token, a low byte fallback rate and high token entropy.
Symbol-heavy text, all-caps text, menus and broken encodings do not. Tolerance bands are fitted on the corpus itself,
per language and script, so that a language with poor vocabulary coverage is not penalised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.llm import batches, text_statistics
from regiscale.llm.corpus import (
    store,
    pack_document,
    with_struct_fields,
    unpack_document_with_results,
)
from regiscale.llm.vocabularies import Vocabulary
from regiscale.operators.skew import join_lookup

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_FERTILITY_SCHEMA = (
    "fertility array<struct<n_tokens: long, chars_per_token: double, byte_fallback_share: double, "
    "token_entropy: double, collision_entropy: double>>"
)
# Round metrics to this many decimals before computing exact quartiles, to bound the size of each task's histogram.
_DECIMALS = 3


@dataclass(frozen=True)
class Tolerances:
    """Limits on how far a document's metrics may deviate from the median of its language or script.

    The band width is ``spreads`` times the interquartile range, with a minimum per metric: the fraction
    ``chars_per_token`` of the median in either direction, ``byte_fallback_share`` above the median, and
    ``entropy_bits`` below it. Collision entropy is used because, unlike Shannon entropy, it does not grow with text
    length. Metrics are noisy for short texts, so below ``steady_tokens`` tokens the width is scaled by
    ``sqrt(steady_tokens / n_tokens)``. Fitting a band requires at least ``min_documents`` distinct texts.
    """

    spreads: float = 3.0
    chars_per_token: float = 0.2
    byte_fallback_share: float = 0.1
    entropy_bits: float = 1.0
    steady_tokens: int = 200
    min_documents: int = 20


def measure_quality(docs: DataFrame, vocabulary_files: Sequence[str]) -> DataFrame:
    """Add the ``text_statistics`` columns, ``base_failed`` and per-vocabulary ``fertility``, computed on the full text.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, or with more than ``MAX_REPEATED_PERCENT`` percent
    of their words in repeated phrases. Entropies are in bits. A null text is treated as empty: all its metrics are 0
    and it fails the base rules.
    """
    vocabularies = [Vocabulary(path) for path in vocabulary_files]
    script_table = text_statistics.build_script_table()

    def compute_metrics(texts: pa.Array) -> pa.Array:
        metrics = pa.concat_arrays(
            [_compute_fertility(texts, vocabulary) for vocabulary in vocabularies]
        )
        text_major_order = (
            np.arange(len(metrics)).reshape(len(vocabularies), -1).T.ravel()
        )
        fertility = pa.FixedSizeListArray.from_arrays(
            metrics.take(text_major_order), len(vocabularies)
        )
        return batches.to_struct_array(
            **text_statistics.measure(texts, script_table), fertility=fertility
        )

    metrics_df = with_struct_fields(
        docs,
        batches.make_text_udf(
            compute_metrics, f"{text_statistics.TEXT_STATS_SCHEMA}, {_FERTILITY_SCHEMA}"
        )("text"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def fit_tolerance_bands(
    metrics_df: DataFrame, num_vocabularies: int, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Compute ``<rule>_median`` and ``<rule>_width`` per ``script`` and ``lang``.

    Rows with a null ``lang`` hold the script-level bands. Bands are fitted on all documents that pass the base rules,
    deduplicated so that repeated texts cannot bias them.
    """
    rules = _build_rules(num_vocabularies, tolerances)
    valid_df = metrics_df.filter(~F.col("base_failed") & F.col("script").isNotNull())
    distinct_df = valid_df.select("script", "lang", "fertility").distinct()
    exploded_df = distinct_df.withColumn(
        "lang", F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    )
    quartiles = (
        F.percentile(F.round(rule.value, _DECIMALS), [0.25, 0.5, 0.75]).alias(rule.name)
        for rule in rules
    )
    group_stats_df = exploded_df.groupBy("script", "lang").agg(
        F.count("*").alias("n_docs"), *quartiles
    )
    band_columns = {}
    for rule in rules:
        q1, median, q3 = (F.col(rule.name)[i] for i in range(3))
        min_width = rule.tolerance * (median if rule.is_relative else F.lit(1))
        band_columns[f"{rule.name}_median"] = median
        band_columns[f"{rule.name}_width"] = F.greatest(
            tolerances.spreads * (q3 - q1), min_width
        )
    eligible_df = group_stats_df.filter(F.col("n_docs") >= tolerances.min_documents)
    return store(
        eligible_df.withColumns(band_columns).select("script", "lang", *band_columns)
    )


def apply_tolerance_bands(
    metrics_df: DataFrame,
    bands_df: DataFrame,
    num_vocabularies: int,
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Add each document's rejection ``reasons`` and a ``kept`` flag that is true when there are none.

    A reason is ``base``, ``no_letters``, or a metric name suffixed with its vocabulary index. A document whose language
    is null or has no band falls back to the script-level band. If that is also missing, the band checks are skipped.
    """
    band_columns = [name for name in bands_df.columns if name not in ("script", "lang")]
    script_bands_df = bands_df.filter(F.col("lang").isNull()).select(
        "script", F.struct(*band_columns).alias("of_script")
    )
    packed_df = metrics_df.select(
        pack_document(), "script", "lang", "fertility", "base_failed"
    )
    joined_df = join_lookup(
        packed_df,
        bands_df.filter(F.col("lang").isNotNull()),
        ["script", "lang"],
        "left",
    )
    # Safe to broadcast: there is at most one row per entry in ``text_statistics.SCRIPTS``.
    joined_df = joined_df.join(F.broadcast(script_bands_df), "script", "left")

    violations = {"base": F.col("base_failed"), "no_letters": F.col("script").isNull()}
    for rule in _build_rules(num_vocabularies, tolerances):
        column_names = f"{rule.name}_median", f"{rule.name}_width"
        median, width = (F.coalesce(name, f"of_script.{name}") for name in column_names)
        width_scale = F.sqrt(
            F.greatest(
                F.lit(1.0), F.try_divide(F.lit(tolerances.steady_tokens), rule.tokens)
            )
        )
        deviation = (
            F.abs(rule.value - median)
            if rule.side == 0
            else rule.side * (rule.value - median)
        )
        violations[rule.name] = deviation > width * width_scale
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return unpack_document_with_results(
        joined_df.withColumn("reasons", reasons),
        reasons=F.col("reasons"),
        kept=F.size("reasons") == 0,
    )


def evaluate_quality(
    docs: DataFrame,
    vocabulary_files: Sequence[str],
    tolerances: Tolerances = Tolerances(),
    keep_text: bool = True,
) -> DataFrame:
    """Compute quality metrics for ``docs``, then fit tolerance bands and apply them.

    ``docs`` must have a ``lang`` column, which may be null. Returns one row per input row, with the input columns plus
    those added by ``measure_quality`` and ``apply_tolerance_bands``. The metrics are materialised to avoid tokenising
    any text twice; ``keep_text=False`` drops the text, which keeps that table small.
    """
    metrics_df = measure_quality(docs, vocabulary_files)
    metrics_df = store(metrics_df if keep_text else metrics_df.drop("text"))
    bands_df = fit_tolerance_bands(metrics_df, len(vocabulary_files), tolerances)
    return apply_tolerance_bands(
        metrics_df, bands_df, len(vocabulary_files), tolerances
    )


def drop_rejected(
    docs: DataFrame,
    vocabulary_files: Sequence[str],
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with only their original columns."""
    doc_without_text = F.struct("*").withField("text", F.lit("")).alias("document")
    evaluated_df = evaluate_quality(
        docs.select(doc_without_text, "text", "lang"), vocabulary_files, tolerances
    )
    return unpack_document_with_results(evaluated_df.filter("kept"), text=F.col("text"))


@dataclass(frozen=True)
class _Rule:
    """A check on one metric under one vocabulary. ``side`` is 1 for an upper bound, -1 for a lower bound, 0 for both."""

    measure: str
    vocabulary: int
    side: int
    tolerance: float
    is_relative: bool = False

    @property
    def name(self) -> str:
        return f"{self.measure}_{self.vocabulary}"

    @property
    def value(self) -> Column:
        return F.col("fertility")[self.vocabulary][self.measure]

    @property
    def tokens(self) -> Column:
        return F.col("fertility")[self.vocabulary]["n_tokens"]


def _build_rules(num_vocabularies: int, tolerances: Tolerances) -> list[_Rule]:
    return [
        rule
        for vocabulary_index in range(num_vocabularies)
        for rule in (
            _Rule(
                "chars_per_token",
                vocabulary_index,
                0,
                tolerances.chars_per_token,
                is_relative=True,
            ),
            _Rule(
                "byte_fallback_share",
                vocabulary_index,
                1,
                tolerances.byte_fallback_share,
            ),
            _Rule("collision_entropy", vocabulary_index, -1, tolerances.entropy_bits),
        )
    ]


def _compute_fertility(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens, lengths = vocabulary.encode(texts)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    text_indices, terms, counts = batches.count_terms(
        text_indices, tokens, math.ceil(math.log2(vocabulary.size))
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    num_tokens = np.maximum(lengths, 1).astype(float)
    return batches.to_struct_array(
        n_tokens=lengths,
        chars_per_token=pc.utf8_length(texts).to_numpy() / num_tokens,
        byte_fallback_share=sum_per_text(counts * vocabulary.is_byte_fallback[terms])
        / num_tokens,
        token_entropy=sum_per_text(counts * np.log2(num_tokens[text_indices] / counts))
        / num_tokens,
        # Based on the probability that two distinct positions hold the same token. Add-one smoothing keeps it finite.
        collision_entropy=np.log2(
            (num_tokens * (num_tokens - 1) + 1)
            / (sum_per_text(counts * (counts - 1.0)) + 1)
        ),
    )
