"""Non-negative least squares (NNLS) for fitting proxy equations.

Spark aggregates the cross-products of all columns in a single pass. The solver needs only those sums, one small square
matrix per target, regardless of the number of regions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscale.sources.small import collect_small

NUM_FOLDS = 5
STEPS_PER_COEFFICIENT = 30
# Maximum number of matrix entries collected to the driver across all keys (400 MB).
MAX_MOMENTS = 50_000_000
_GRADIENT_TOLERANCE = 1e-10


def assign_fold() -> Column:
    """Return each region's cross-validation ``fold``, derived deterministically from its region code."""
    return F.pmod(F.xxhash64("region_code"), F.lit(NUM_FOLDS)).alias("fold")


@dataclass(frozen=True)
class Moments:
    """Weighted cross-product matrix of the features and the target, with the target in the last row and column."""

    products: np.ndarray
    observations: int

    def __add__(self, other: Moments) -> Moments:
        return Moments(
            self.products + other.products, self.observations + other.observations
        )

    def fit(self, subset: Sequence[int] | None = None) -> np.ndarray:
        """Return the NNLS coefficients. If ``subset`` is given, features outside it get a coefficient of 0."""
        norms = np.sqrt(np.diag(self.products))
        usable = [
            k
            for k in (range(len(norms) - 1) if subset is None else subset)
            if norms[k] > 0
        ]
        coefficients = np.zeros(len(norms) - 1)
        if usable and norms[-1] > 0:
            scale = norms[usable]
            gram = self.products[np.ix_(usable, usable)] / np.outer(scale, scale)
            solution = _solve_nnls(
                gram, self.products[usable, -1] / (scale * norms[-1])
            )
            coefficients[usable] = solution * norms[-1] / scale
        return coefficients

    def squared_error(self, coefficients: np.ndarray) -> float:
        augmented = np.append(coefficients, -1.0)
        return max(float(augmented @ self.products @ augmented), 0.0)


def compute_moments_by_key(
    key: str, df: DataFrame, num_features: int, weight: Column | None = None
) -> dict[Any, Moments]:
    """Compute the moments per ``key`` from rows with a target ``value`` and a ``features`` array."""
    product_exprs = ", ".join(
        f"sum(weight * term * terms[{position}])"
        for position in range(num_features + 1)
    )
    terms = F.array_append("features", F.col("value"))
    sums_df = (
        df.withColumns(
            {"terms": terms, "weight": F.lit(1.0) if weight is None else weight}
        )
        .select(key, "weight", "terms", F.posexplode("terms").alias("position", "term"))
        .groupBy(key, "position")
        .agg(
            F.expr(f"array({product_exprs}) AS products"),
            F.count("*").alias("observations"),
        )
    )
    rows_by_key = defaultdict(list)
    for row in sorted(
        collect_small(
            sums_df, "the table of moments", MAX_MOMENTS // (num_features + 1)
        )
    ):
        rows_by_key[row[key]].append(row)
    return {
        key_value: Moments(
            np.array([row.products for row in rows]), rows[0].observations
        )
        for key_value, rows in rows_by_key.items()
    }


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve NNLS on the normal equations with the active-set method of Lawson and Hanson (1974)."""
    solution = np.zeros(len(rhs))
    is_free = np.zeros(len(rhs), dtype=bool)
    for _ in range(1 + STEPS_PER_COEFFICIENT * len(rhs)):
        neg_gradient = np.where(is_free, 0.0, rhs - gram @ solution)
        if neg_gradient.max(initial=0.0) <= _GRADIENT_TOLERANCE:
            return solution
        is_free[neg_gradient.argmax()] = True
        while True:
            trial = np.zeros(len(rhs))
            trial[is_free] = np.linalg.lstsq(
                gram[np.ix_(is_free, is_free)], rhs[is_free], rcond=None
            )[0]
            negative_idx = np.flatnonzero(trial < 0)
            if negative_idx.size == 0:
                break
            # Step toward the trial solution until the first coefficient reaches 0, then fix that coefficient at 0.
            step_sizes = solution[negative_idx] / (
                solution[negative_idx] - trial[negative_idx]
            )
            solution = np.maximum(solution + step_sizes.min() * (trial - solution), 0.0)
            is_free[negative_idx[step_sizes.argmin()]] = False
        solution = trial
    raise ArithmeticError(
        f"the fit of {len(rhs)} non-negative coefficients does not converge"
    )
