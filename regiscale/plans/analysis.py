"""Analytical queries on the statistics: rankings, rates, scenarios and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import matches_variables
from regiscale.operators.ordering import rank_regions
from regiscale.operators.rollup import compute_weighted_means, with_residents
from regiscale.operators.series import (
    compute_behavioural_savings,
    compute_exposure,
    compute_trends,
    interpolate_yearly_series,
)
from regiscale.operators.sketches import (
    CLASS_BREAK_QUANTILES,
    SPREAD_QUANTILES,
    compute_class_breaks,
    count_regions_with_data,
    compute_model_run_spread,
)
from regiscale.operators.staging import get_native_levels, get_native_values
from regiscale.plans.inputs import RESIDENTS, InputDir, Inputs
from regiscale.sources.schemas import STAGED_CLIMATE


def municipal_rankings(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Rank every municipality on every collected variable, within its country and across all countries."""
    inputs = Inputs(spark, input_dir)
    collected_df = inputs.facts.filter(
        matches_variables(inputs.catalog.of_family(model.COLLECTED))
    ).dropna(subset="value")
    values_df = collected_df.groupBy("region_id", "var_detail_id").agg(
        F.max("value").alias("value")
    )
    ranked_df = inputs.catalog.with_names(
        rank_regions(values_df.join(inputs.hierarchy.at(model.LAU), "region_id"))
    )
    return ranked_df.select(
        "region_code",
        "var_name",
        "value",
        "country_rank",
        "overall_rank",
        "overall_percentile",
    )


def resident_weighted_rollup(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Roll up rates as population-weighted means, and return the unweighted means alongside them."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    rate_vars = catalog.collected_at(*model.TARGET_LEVELS, method=model.AVG)
    weighted_df = with_residents(
        inputs.values(rate_vars),
        inputs.municipal_values(RESIDENTS),
        get_native_levels(catalog, rate_vars),
    )
    means_df = catalog.with_names(compute_weighted_means(weighted_df, inputs.hierarchy))
    return means_df.select(
        "region_code", "var_name", "regions", "residents", "plain_mean", "weighted_mean"
    )


def pathway_savings(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute total and per-resident savings of the behavioural pathway over the national one, by region and year."""
    inputs = Inputs(spark, input_dir)
    catalog, facts_df = inputs.catalog, inputs.facts
    pathways_df = facts_df.filter(matches_variables(catalog.of_family(model.PATHWAY)))
    savings_df = compute_behavioural_savings(
        pathways_df, facts_df.filter(matches_variables(catalog.named(RESIDENTS)))
    )
    return catalog.with_names(
        savings_df.join(inputs.hierarchy.regions, "region_id")
    ).select(
        "region_code",
        "var_name",
        "year",
        "national",
        "behavioural",
        "saving",
        "saving_share",
        "saving_per_resident",
    )


def annual_pathway_budgets(
    spark: SparkSession,
    input_dir: InputDir,
    var_name: str = "eucalc_heat_emissions",
    first_year: int = 2020,
    last_year: int = 2050,
) -> DataFrame:
    """Interpolate five-yearly emission pathways to annual values and compute a cumulative budget for every region."""
    inputs = Inputs(spark, input_dir)
    return interpolate_yearly_series(
        inputs.facts.filter(matches_variables(inputs.catalog.named(var_name))),
        first_year,
        last_year,
    )


def climate_trends(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute the trend of each climate series per NUTS3 region over all years, including unpublished ones."""
    inputs = Inputs(spark, input_dir)
    metric_cols = (
        "years",
        "first_year",
        "last_year",
        "total_change",
        "trend_per_decade",
    )
    trends_df = inputs.catalog.with_names(
        compute_trends(_read_climate_values(inputs, *model.CLIMATE_FAMILIES))
    )
    return trends_df.select(
        "region_code", "var_name", "climate_experiment", *metric_cols
    )


def climate_exposure(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute the population-weighted mean climate impact and the number of residents in the worst-affected regions."""
    inputs = Inputs(spark, input_dir)
    impacts_df = with_residents(
        _read_climate_values(inputs, model.IMPACT),
        inputs.municipal_values(RESIDENTS),
        [model.NUTS3],
    )
    metric_cols = ("residents", "mean_impact", "worst_impact", "exposed_residents")
    exposure_df = inputs.catalog.with_names(
        compute_exposure(impacts_df, inputs.hierarchy)
    )
    return exposure_df.select(
        "country", "var_name", "climate_experiment", "year", *metric_cols
    )


def approx_value_quantiles(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute approximate quintiles of every variable at every level, for use as class breaks in maps."""
    inputs = Inputs(spark, input_dir)
    breaks_df = inputs.catalog.with_names(
        compute_class_breaks(inputs.hierarchy.locate(inputs.facts))
    )
    return breaks_df.select(
        "var_name", "resolution", "n", "min_value", "max_value", *CLASS_BREAK_QUANTILES
    )


def approx_region_coverage(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Approximate the distinct count of regions with data, per variable and confidence level. Null keys mark totals."""
    inputs = Inputs(spark, input_dir)
    return count_regions_with_data(inputs.catalog.with_names(inputs.facts))


def approx_pathway_spread(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute the spread of all model runs around the national pathway, per country, variable and year."""
    inputs = Inputs(spark, input_dir)
    spread_df = inputs.catalog.with_names(
        compute_model_run_spread(inputs.native(inputs.catalog.of_family(model.PATHWAY)))
    )
    return spread_df.select(
        "country", "var_name", "year", "runs", "national", *SPREAD_QUANTILES
    )


def _read_climate_values(inputs: Inputs, *families: str) -> DataFrame:
    variables = inputs.catalog.of_family(*families)
    scenario_cols = ["climate_experiment", "year"]
    return get_native_values(
        inputs.read(STAGED_CLIMATE),
        inputs.hierarchy,
        inputs.catalog,
        variables,
        per=scenario_cols,
    )
