"""Time series operators for pathway and climate experiment scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscale.functions.codes import extract_country
from regiscale.model import BEHAVIOURAL, NATIONAL
from regiscale.operators.hierarchy import Hierarchy

# Residents count as exposed where the impact is at least this fraction of their country's maximum.
EXPOSURE_THRESHOLD = 0.5


def compute_behavioural_savings(pathways: DataFrame, residents: DataFrame) -> DataFrame:
    """Compute savings (national minus behavioural pathway) per region, variable and year."""

    def pathway_value(pathway: str):
        return F.max(F.when(F.col("pathway") == pathway, F.col("value")))

    saving = F.col("national") - F.col("behavioural")
    return (
        pathways.filter(
            F.col("year").isNotNull() & F.col("pathway").isin(NATIONAL, BEHAVIOURAL)
        )
        .groupBy("region_id", "var_detail_id", "year")
        .agg(
            pathway_value(NATIONAL).alias("national"),
            pathway_value(BEHAVIOURAL).alias("behavioural"),
        )
        .filter(saving.isNotNull())
        .join(
            residents.groupBy("region_id").agg(F.max("value").alias("residents")),
            "region_id",
            "left",
        )
        .withColumns(
            {
                "saving": saving,
                "saving_share": F.try_divide(saving, "national"),
                "saving_per_resident": F.try_divide(saving, "residents"),
            }
        )
    )


def interpolate_yearly_series(
    facts: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Linearly interpolate the years between known values per region and pathway, and add a cumulative sum.

    Rows are aggregated by year first, so each window partition has at most one row per year in the range.
    """
    yearly_values = (
        facts.filter(
            F.col("year").between(first_year, last_year) & F.col("pathway").isNotNull()
        )
        .dropna(subset="value")
        .groupBy("region_id", "pathway", "year")
        .agg(F.max("value").alias("value"))
    )
    window = Window.partitionBy("region_id", "pathway").orderBy("year")
    deltas = {
        "span": F.lead("year").over(window) - F.col("year"),
        "rise": F.lead("value").over(window) - F.col("value"),
    }
    return (
        yearly_values.withColumns(deltas)
        .withColumn("step", F.explode(F.expr("sequence(0, coalesce(span, 1) - 1)")))
        .selectExpr(
            "region_id",
            "pathway",
            "year + step AS year",
            "if(step = 0, value, value + rise * step / span) AS value",
            "step > 0 AS is_interpolated",
        )
        .withColumn(
            "cumulative",
            F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )


def compute_trends(yearly_values: DataFrame) -> DataFrame:
    """Compute the year range, total change and least-squares trend of each climate series with at least two years."""
    return (
        yearly_values.dropna(subset=["year", "value"])
        .groupBy("region_code", "var_detail_id", "climate_experiment")
        .agg(
            F.count("*").cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.max_by("value", "year") - F.min_by("value", "year")).alias(
                "total_change"
            ),
            (10 * F.regr_slope("value", "year")).alias("trend_per_decade"),
        )
        .filter(F.col("years") >= 2)
    )


def compute_exposure(impacts: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Compute the population-weighted mean impact, maximum impact and exposed residents per country and scenario.

    Each impact variable is aggregated separately.
    """
    scenario_keys = ["var_detail_id", "climate_experiment", "year"]
    non_null_impacts = impacts.dropna(subset="value")
    max_impacts = non_null_impacts.groupBy(extract_country(), *scenario_keys).agg(
        F.max("value").alias("worst_impact")
    )
    is_exposed = F.col("value") >= EXPOSURE_THRESHOLD * F.col("worst_impact")
    return (
        hierarchy.join_countries(
            non_null_impacts, max_impacts, scenario_keys, nullable=scenario_keys[1:]
        )
        .groupBy("country", *scenario_keys)
        .agg(
            F.sum("residents").alias("residents"),
            F.try_divide(
                F.sum(F.col("value") * F.col("residents")), F.sum("residents")
            ).alias("mean_impact"),
            F.max("value").alias("worst_impact"),
            F.sum(F.when(is_exposed, F.col("residents")).otherwise(0.0)).alias(
                "exposed_residents"
            ),
        )
    )
