"""Suggest proxy entries for variables that have no working proxy."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Variable
from regiscale.functions.codes import region_code_at_level
from regiscale.learning.least_squares import Moments
from regiscale.sources.small import collect_small

log = logging.getLogger(__name__)

# A municipality with no row for an operand receives no allocation, so low-coverage variables make poor operands.
MIN_COVERAGE = 0.9
MAX_TERMS = 3
OBSERVATIONS_PER_TERM = 5
MIN_IMPROVEMENT = 0.1
# Weight of the fallback operand (fewest all-zero regions), added if every fitted operand has more all-zero regions.
FALLBACK_WEIGHT = 0.02
THRESHOLDS = (0.0001, 0.0005, 0.001, 0.005, 0.01)
MAX_MASKED_SHARE = 0.005
# Rating -> (maximum held-out error, minimum observations). The top rating is only assigned manually.
RATING_CRITERIA = {4: (0.2, 30), 3: (0.35, 10), 2: (0.6, 3)}
LOWEST_RATING, COPY_RATING = 1, 2


@dataclass(frozen=True)
class Candidate:
    """A municipal variable that can be used as an operand in a proxy equation."""

    name: str
    typical_maximum: float
    empty_regions: int
    safe_threshold: float | None


@dataclass(frozen=True)
class Suggestion:
    """A suggested proxy entry: its equation, criterion and confidence rating, with supporting validation metrics."""

    equation: str | None
    criterion: str | None = None
    confidence: int = LOWEST_RATING
    training_regions: int = 0
    held_out_error: float | None = None


def summarise_proxy_issues(routes_df: DataFrame) -> DataFrame:
    """Return the proxy issue types and the number of affected allocations for each variable.

    An ``only_child`` also falls back to an equal split, but receives the full value under any proxy and is not counted.
    """
    fallback = F.when(F.col("receivers") > 1, "equal_split").otherwise("only_child")
    issue = F.coalesce("proxy_problem", F.when(F.col("is_bad_proxy"), fallback))
    issue_types = F.array_join(F.sort_array(F.collect_set("trouble")), ",")
    return (
        routes_df.select("var_detail_id", issue.alias("trouble"))
        .dropna()
        .groupBy("var_detail_id")
        .agg(
            issue_types.alias("problems"),
            F.count_if(F.col("trouble") != "only_child").alias("affected"),
        )
    )


def profile_candidates(
    normalized_df: DataFrame,
    variables: Sequence[Variable],
    min_coverage: float = MIN_COVERAGE,
) -> list[Candidate]:
    """Profile the ``variables`` that meet ``min_coverage`` from their normalised values, and log the excluded ones.

    A threshold is safe if it masks a negligible share of the variable and keeps a municipality in every NUTS3 region.
    """
    value = F.greatest("normalized", F.lit(0.0))
    masked_cols = {
        f"masked_{position}": threshold for position, threshold in enumerate(THRESHOLDS)
    }
    region_stats_df = normalized_df.groupBy(
        "var_detail_id", region_code_at_level(model.NUTS3)
    ).agg(
        F.count("*").alias("size"),
        F.sum("value").alias("raw"),
        F.sum(value).alias("scaled"),
        F.max(value).alias("peak"),
        *(
            F.sum(F.when(value < t, value).otherwise(0.0)).alias(name)
            for name, t in masked_cols.items()
        ),
    )
    variable_stats_df = region_stats_df.groupBy("var_detail_id").agg(
        *(F.sum(name).alias(name) for name in ("size", "raw", "scaled", *masked_cols)),
        F.min("peak").alias("lowest_peak"),
        F.count_if(F.col("peak") == 0).alias("empty_regions"),
    )
    rows = sorted(
        collect_small(
            variable_stats_df.filter("scaled > 0 AND raw > 0"), "the candidate operands"
        )
    )
    names = {variable.id: variable.name for variable in variables}
    max_size = max((row.size for row in rows), default=0)
    candidates = []
    for row in (row for row in rows if row.size >= min_coverage * max_size):
        eligible_thresholds = (
            t
            for name, t in masked_cols.items()
            if row[name] <= MAX_MASKED_SHARE * row.scaled
        )
        threshold = max(
            (t for t in eligible_thresholds if t <= row.lowest_peak), default=None
        )
        candidates.append(
            Candidate(
                names[row.var_detail_id],
                row.raw / row.scaled,
                row.empty_regions,
                threshold,
            )
        )
    if excluded := sorted(
        set(names.values()) - {candidate.name for candidate in candidates}
    ):
        log.warning(
            "too patchy, or never positive, to serve as operands: %s",
            ", ".join(excluded),
        )
    return candidates


def suggest_proxy(
    variable: Variable,
    candidates: Sequence[Candidate],
    folds: Sequence[Moments],
    max_terms: int = MAX_TERMS,
) -> Suggestion:
    """Suggest a proxy for ``variable`` from the per-fold moments of its magnitudes and the candidates' regional sums.

    A fitted equation must beat the baseline (the candidate with the fewest all-zero regions) on held-out regions. The
    required margin grows as the sample shrinks, to avoid overfitting the few values of a national variable.
    """
    if variable.method not in (model.SUM, None):
        return Suggestion(model.SAME_VALUE_PROXY, confidence=COPY_RATING)
    baseline = min(
        candidates, key=lambda candidate: candidate.empty_regions, default=None
    )
    if baseline is None or len(folds) < 2:
        return Suggestion(baseline and baseline.name)
    moments = reduce(add, folds)
    select_terms = partial(_forward_select_terms, max_terms=max_terms)
    num_regions = moments.observations
    terms, error = {baseline: 1.0}, _cross_validation_error(
        lambda train: train.fit([candidates.index(baseline)]), folds
    )
    if (fitted_error := _cross_validation_error(select_terms, folds)) < error * (
        1 - OBSERVATIONS_PER_TERM / num_regions
    ):
        terms, error = (
            _coefficients_to_terms(select_terms(moments), candidates, baseline),
            fitted_error,
        )

    top_operand = next(iter(terms))
    ratings = (
        rating
        for rating, (max_error, min_obs) in RATING_CRITERIA.items()
        if error <= max_error and num_regions >= min_obs
    )
    weighted_sum = " + ".join(
        f"{weight:.3g}*{candidate.name}" for candidate, weight in terms.items()
    )
    return Suggestion(
        equation=weighted_sum if len(terms) > 1 else top_operand.name,
        criterion=top_operand.safe_threshold
        and f"{top_operand.name}>={top_operand.safe_threshold}",
        confidence=max(ratings, default=LOWEST_RATING),
        training_regions=num_regions,
        held_out_error=error,
    )


def _coefficients_to_terms(
    coefficients: np.ndarray, candidates: Sequence[Candidate], baseline: Candidate
) -> dict[Candidate, float]:
    """Return operand weights in descending order, rescaled because equations divide each operand by its maximum."""
    weights = {
        c: k * c.typical_maximum
        for c, k in zip(candidates, coefficients, strict=True)
        if k > 0
    }
    terms = {
        c: weights[c] / sum(weights.values())
        for c in sorted(weights, key=weights.get, reverse=True)
    }
    if all(candidate.empty_regions > baseline.empty_regions for candidate in terms):
        terms[baseline] = FALLBACK_WEIGHT
    return terms


def _cross_validation_error(
    fit_fn: Callable[[Moments], np.ndarray], folds: Sequence[Moments]
) -> float:
    """Return the RMSE on held-out regions, relative to the root mean square of the target values."""
    residual_ss = sum(
        fold.squared_error(fit_fn(reduce(add, (f for f in folds if f is not fold))))
        for fold in folds
    )
    total_ss = sum(fold.products[-1, -1] for fold in folds)
    return math.sqrt(residual_ss / total_ss) if total_ss > 0 else 0.0


def _forward_select_terms(moments: Moments, max_terms: int) -> np.ndarray:
    """Greedily add operands while each reduces the error enough and there are enough observations per term."""
    num_features = len(moments.products) - 1
    selected, best_fit = [], np.zeros(num_features)
    for _ in range(
        min(
            max_terms,
            num_features,
            max(1, moments.observations // OBSERVATIONS_PER_TERM),
        )
    ):
        fits = {
            k: moments.fit([*selected, k])
            for k in range(num_features)
            if k not in selected
        }
        errors = {k: moments.squared_error(fit) for k, fit in fits.items()}
        next_feature = min(errors, key=errors.get)
        if selected and errors[next_feature] >= (
            1 - MIN_IMPROVEMENT
        ) * moments.squared_error(best_fit):
            break
        selected, best_fit = [*selected, next_feature], fits[next_feature]
    return best_fit
