"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.functions.codes import extract_country
from regiscale.model import NATIONAL

# These give a 0.1% rank error on quantiles and a 0.8% standard error on distinct counts.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14

CLASS_BREAK_QUANTILES = {"p20": 0.2, "p40": 0.4, "p60": 0.6, "p80": 0.8}
SPREAD_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_class_breaks(located: DataFrame) -> DataFrame:
    """Compute the exact count, minimum and maximum, and approximate quintiles, per variable and level."""
    exact_stats = (
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        located.dropna(subset="value")
        .groupBy("var_detail_id", "resolution")
        .agg(*exact_stats, *_quantile_columns(CLASS_BREAK_QUANTILES))
    )


def count_regions_with_data(facts: DataFrame) -> DataFrame:
    """Count rows and approximate distinct regions over a cube of variable and confidence level.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser grouping sets.
    """
    return (
        facts.dropna(subset="value")
        .groupBy("var_name", "confidence_level_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.hll_sketch_agg("region_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .cube("var_name", "confidence_level_id")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_regions"),
        )
    )


def compute_model_run_spread(located: DataFrame) -> DataFrame:
    """Compute the model run count, national pathway value and quantiles across runs per country, variable and year."""
    national_value = F.max(F.when(F.col("pathway") == NATIONAL, F.col("value")))
    return (
        located.dropna(subset=["year", "value"])
        .groupBy(extract_country(), "var_detail_id", "year", "pathway")
        .agg(F.max("value").alias("value"))
        .groupBy("country", "var_detail_id", "year")
        .agg(
            F.count("*").alias("runs"),
            national_value.alias("national"),
            *_quantile_columns(SPREAD_QUANTILES),
        )
    )


def _quantile_columns(quantiles: Mapping[str, float]) -> list[Column]:
    percentiles = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]
