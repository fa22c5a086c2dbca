"""Data-driven proxy design: fit proxy coefficients and suggest proxy equations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import Variable
from regiscale.concurrency import run_concurrently
from regiscale.learning.least_squares import (
    NUM_FOLDS,
    assign_fold,
    compute_moments_by_key,
)
from regiscale.learning.suggestions import (
    MAX_TERMS,
    MIN_COVERAGE,
    Candidate,
    Suggestion,
    profile_candidates,
    summarise_proxy_issues,
    suggest_proxy,
)
from regiscale.operators.allocation import (
    Allocation,
    AllocationSources,
    explode_target_levels,
)
from regiscale.operators.hierarchy import PARENT_KEY, with_self_as_parent
from regiscale.operators.rollup import sum_by_ancestor
from regiscale.operators.shaping import pivot_variables
from regiscale.operators.weights import normalize_operands
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.sources.scratch import materialize
from regiscale.sources.small import collect_small, create_small_df
from regiscale.sources.versions import FIRST_VERSION, OutputDir

PROXY_CANDIDATES = (
    "residents",
    "workplaces",
    "cropland_area",
    "woodland_area",
    "factory_sites",
    "street_length",
)
_PROPOSALS_SCHEMA = (
    "var_detail_id bigint, var_name string, problems string, affected_allocations bigint, "
    "disaggregation_proxy string, disaggregation_binary_criteria string, proxy_confidence_level int, "
    "training_regions bigint, held_out_error double"
)


def learn_proxy_weights(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    candidates: Sequence[str] = PROXY_CANDIDATES,
) -> DataFrame:
    """Regress each additive NUTS3 variable on the municipal candidate variables summed to NUTS3.

    Uses non-negative least squares with no intercept, and writes the version's ``proxy_coefficients`` table.
    """
    inputs = Inputs(spark, input_dir)
    target_vars = inputs.catalog.collected_at(model.NUTS3, method=model.SUM)
    sums_df = _compute_regional_sums(
        inputs, inputs.municipal_values(*candidates), candidates, [model.NUTS3]
    )
    training_df = _with_features(inputs.values(target_vars), sums_df, len(candidates))
    moments = compute_moments_by_key("var_detail_id", training_df, len(candidates))
    records = (
        (variable.name, candidate, coefficient, moments[variable.id].observations)
        for variable in target_vars
        if variable.id in moments
        for candidate, coefficient in zip(
            candidates, moments[variable.id].fit().tolist(), strict=True
        )
    )
    schema = "target_name string, candidate_name string, coefficient double, training_regions bigint"
    with inputs.write(
        output_dir, version, "learn proxy weights", candidates=list(candidates)
    ) as target:
        return target.table("proxy_coefficients").store(
            create_small_df(spark, records, schema)
        )


def suggest_proxy_equations(
    spark: SparkSession,
    input_dir: InputDir,
    min_coverage: float = MIN_COVERAGE,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Propose a proxy entry for each variable whose proxy is missing, unusable or falls back to an equal split.

    For an additive variable, the proposal is the equation of up to ``max_terms`` municipal variables that best fits
    its native regions, a criterion that masks only negligible municipalities, and a confidence level based on holdout
    error. For a rate, the proposal is to copy the value. Operands must reach ``min_coverage`` relative to the
    best-covered operand; the rest are excluded and logged.
    Each proposal is validated against the variable's source rows: ``affected_allocations`` counts the (source, level)
    pairs that currently have proxy issues, and ``still_affected`` counts those that would with the proposal applied.
    """
    inputs = Inputs(spark, input_dir)
    allocated_vars = inputs.catalog.of_family(model.COLLECTED, model.PATHWAY)

    def find_proxy_issues() -> dict[int, tuple[str, int]]:
        rows = collect_small(
            summarise_proxy_issues(inputs.allocation(allocated_vars).routes()),
            "the variables in trouble",
        )
        return {row.var_detail_id: (row.problems, row.affected) for row in rows}

    issues, (candidates, sums_df) = run_concurrently(
        spark, [find_proxy_issues, lambda: _candidates(inputs, min_coverage)]
    )
    proposals = _suggest_proxies(
        inputs,
        [v for v in allocated_vars if v.id in issues],
        candidates,
        sums_df,
        max_terms,
    )
    records = (
        (v.id, v.name, *issues[v.id], *astuple(proposal))
        for v, proposal in proposals.items()
    )
    remaining_issues_df = _validate_proposals(inputs, proposals).selectExpr(
        "var_detail_id", "affected AS still_affected"
    )
    proposals_df = create_small_df(spark, records, _PROPOSALS_SCHEMA).join(
        remaining_issues_df, "var_detail_id", "left"
    )
    return proposals_df.drop("var_detail_id").fillna({"still_affected": 0})


def _compute_regional_sums(
    inputs: Inputs, municipal_df: DataFrame, names: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    return pivot_variables(
        sum_by_ancestor(municipal_df, levels), inputs.catalog, names, PARENT_KEY
    )


def _with_features(
    targets_df: DataFrame, sums_df: DataFrame, num_features: int
) -> DataFrame:
    """Drop null targets and add a ``features`` array of each region's municipal sums, with missing sums set to 0."""
    features = F.array(
        *(F.coalesce(F.col("values")[k], F.lit(0.0)) for k in range(num_features))
    ).cast("array<double>")
    return (
        with_self_as_parent(targets_df.dropna(subset="value"))
        .join(sums_df, list(PARENT_KEY), "left")
        .withColumn("features", features)
    )


def _candidates(
    inputs: Inputs, min_coverage: float
) -> tuple[list[Candidate], DataFrame]:
    """Return the stored municipal variables eligible as operands, and their normalized sums per parent region."""
    additive_vars = inputs.catalog.collected_at(model.LAU, method=model.SUM)
    normalized_df = materialize(
        normalize_operands(
            inputs.stored_operands(additive_vars, [model.LAU]),
            inputs.hierarchy,
            additive_vars,
        )
    )
    candidates = profile_candidates(normalized_df, additive_vars, min_coverage)
    names = [candidate.name for candidate in candidates]
    return candidates, _compute_regional_sums(
        inputs, normalized_df, names, model.PARENT_LEVELS
    )


def _suggest_proxies(
    inputs: Inputs,
    variables: Sequence[Variable],
    candidates: Sequence[Candidate],
    sums_df: DataFrame,
    max_terms: int,
) -> dict[Variable, Suggestion]:
    grouped = inputs.sources(variables).groupBy(
        "region_code", "resolution", "var_detail_id"
    )
    training_df = _with_features(
        grouped.agg(F.avg(F.abs("value")).alias("value")), sums_df, len(candidates)
    )
    folds_df = training_df.withColumn(
        "target", F.struct("var_detail_id", assign_fold())
    )
    # Larger regions have higher variance. Down-weight them so that the capital region does not dominate the fit.
    weight = F.expr("coalesce(try_divide(1, abs(array_max(features))), 0D)")
    moments = compute_moments_by_key("target", folds_df, len(candidates), weight)
    fold_moments = {
        v: [moments[v.id, fold] for fold in range(NUM_FOLDS) if (v.id, fold) in moments]
        for v in variables
    }
    return {
        variable: suggest_proxy(variable, candidates, fold_moments[variable], max_terms)
        for variable in variables
    }


def _validate_proposals(
    inputs: Inputs, proposals: dict[Variable, Suggestion]
) -> DataFrame:
    """Return the proxy issues that remain, per variable ID, when all of a variable's source rows use its proposal."""
    proxies = [
        inputs.catalog.interpret_proxy(
            variable.id, proposal.equation, proposal.confidence, proposal.criterion
        )
        for variable, proposal in proposals.items()
    ]
    sources_df = explode_target_levels(
        inputs.sources(proposals).withColumn("proxy_detail_id", F.col("var_detail_id"))
    )
    sources = AllocationSources.profile(materialize(sources_df), proposals, proxies)
    return summarise_proxy_issues(
        Allocation(
            sources, inputs.hierarchy, inputs.stored_weights(sources.equations)
        ).routes()
    )
