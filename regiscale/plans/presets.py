"""Presets for jobs that require arguments. They also serve as usage examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiscale import model
from regiscale.operators.hierarchy import find_largest_countries
from regiscale.plans.disaggregation import refresh_variables
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.maintenance import delete_slice
from regiscale.plans.previews import preview_proxy_change
from regiscale.plans.release import rebuild_countries

WORK_AND_HAULAGE = (
    "workplaces",
    "jobs_services",
    "road_haulage",
    "haulage_fuel",
    "cproj_cooling_need",
)


def rebuild_two_largest_countries(
    spark: SparkSession, input_dir: InputDir
) -> DataFrame:
    """Rebuild the two countries that have the most municipalities."""
    return rebuild_countries(
        spark, input_dir, find_largest_countries(Inputs(spark, input_dir).hierarchy, 2)
    )


def refresh_work_and_haulage(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Refresh employment and road haulage statistics (used as proxies for one another) and projected cooling demand."""
    return refresh_variables(spark, input_dir, WORK_AND_HAULAGE)


def preview_built_area_proxy(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Preview replacing the workplaces and residents proxy with one based on workplaces and built area."""
    return preview_proxy_change(
        spark, input_dir, "2*workplaces + residents", "workplaces + 0.5*built_area"
    )


def delete_municipal_wood_heating(
    spark: SparkSession, input_dir: InputDir
) -> DataFrame:
    """Delete the municipal wood heating values for 2030 under the national pathway."""
    return delete_slice(
        spark, input_dir, "eucalc_heat_use_wood", model.LAU, 2030, model.NATIONAL
    )
