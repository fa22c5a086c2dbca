"""Reproducible summation of weights: totals are independent of row order, and are 0 exactly when the weights cancel.

Floating-point addition rounds, so mixed-sign weights can leave a residual near 1e-17 in one order and none in another,
and dividing by such a total would give meaningless results. Each weight is therefore split into three 26-bit chunks on
a fixed exponent grid (after Demmel and Nguyen, 2013). Chunks of the same magnitude sum without rounding error for up
to 67 million rows, and the few resulting sums are added in descending order of magnitude. No weight is dropped,
however small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK_BITS = 26
# The grid is offset so that typical weights, from about 1e-6 to 64, fall into the same magnitude bin.
_BASE_EXPONENT = -20
_MIN_EXPONENT_STEP = -39
_CHUNK_COLUMNS = ("high_chunk", "middle_chunk", "low_chunk")


def compute_partial_totals(
    df: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Sum ``weight`` per ``keys`` and magnitude bin into partial totals that can be merged without rounding error.

    The result also includes the row count as ``size`` and the ordinary sums of ``sum_cols``.
    """
    weight = F.col("weight")
    unit = F.col("unit")
    base_unit = 2.0**_BASE_EXPONENT
    step = F.greatest(
        F.floor((F.log2(F.abs(weight)) - _BASE_EXPONENT) / _CHUNK_BITS),
        F.lit(_MIN_EXPONENT_STEP),
    )
    in_base_bin = (weight == 0) | F.abs(weight).between(
        base_unit, base_unit * 2**_CHUNK_BITS
    )
    exponent = _BASE_EXPONENT + _CHUNK_BITS * step
    binned = df.withColumn(
        "unit", F.when(in_base_bin, base_unit).otherwise(F.pow(2.0, exponent))
    )
    high = F.rint(weight / unit) * unit
    middle_unit = unit / 2**_CHUNK_BITS
    middle = F.rint((weight - high) / middle_unit) * middle_unit
    chunks = dict(
        zip(_CHUNK_COLUMNS, (high, middle, weight - high - middle), strict=True)
    )
    return merge_partial_totals(
        binned.withColumns({**chunks, "size": F.lit(1)}), keys, *sum_cols
    )


def merge_partial_totals(
    partial_totals: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Re-aggregate the output of ``compute_partial_totals`` by coarser ``keys``."""
    return partial_totals.groupBy(*keys, "unit").agg(
        *(F.sum(name).alias(name) for name in (*_CHUNK_COLUMNS, "size", *sum_cols))
    )


def finalize_totals(
    partial_totals: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Compute ``total_weight`` and ``size`` per ``keys`` from partial totals grouped by the same keys."""
    units = (
        f"unit / {2 ** (_CHUNK_BITS * index)}D AS unit"
        for index in range(len(_CHUNK_COLUMNS))
    )
    terms = ", ".join(
        f"struct({unit}, {chunk} AS sum)"
        for unit, chunk in zip(units, _CHUNK_COLUMNS, strict=True)
    )
    sorted_terms = f"sort_array(flatten(collect_list(array({terms}))), false)"
    total = F.expr(
        f"aggregate({sorted_terms}, 0D, (total, term) -> total + term.sum) AS total_weight"
    )
    return partial_totals.groupBy(*keys).agg(
        total, *(F.sum(name).alias(name) for name in ("size", *sum_cols))
    )
