"""Estimation methods beyond manually defined proxies: imputation, table balancing and trained models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.functions.codes import region_code_at_level
from regiscale.functions.numeric import non_negative
from regiscale.learning.features import FeatureScaler
from regiscale.learning.imputation import compute_holdout_rmse, predict_out_of_fold
from regiscale.learning.shares import ShareModel
from regiscale.operators.balancing import SECTORS, balance, compute_max_residuals
from regiscale.operators.gaps import impute_from_ancestors
from regiscale.operators.hierarchy import with_self_as_parent
from regiscale.operators.shaping import pivot_variables
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.sources.scratch import materialize
from regiscale.sources.versions import FIRST_VERSION, OutputDir

log = logging.getLogger(__name__)

# Maps each sector to the municipal variable used as a proxy for the spatial distribution of its jobs.
SECTOR_PROXIES = {
    "jobs_farming": "cropland_area",
    "jobs_industry": "factory_sites",
    "jobs_services": "residents",
}
WORKPLACES = "workplaces"


def fill_gaps_from_ancestors(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Impute missing municipal values with the nearest ancestor's mean, so no municipality is excluded from a proxy.

    Imputed values get the lowest confidence. Values stay null if the whole country has no data.
    """
    inputs = Inputs(spark, input_dir)
    variables = inputs.catalog.collected_at(model.LAU)
    imputed_df = inputs.catalog.with_names(
        impute_from_ancestors(inputs.values(variables), inputs.hierarchy, variables)
    )
    return imputed_df.select(
        "region_code", "var_name", "value", "origin", "confidence_level_id"
    )


def balance_sector_jobs(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Estimate municipal jobs by sector so that they match both the NUTS3 totals and the shares of workplaces.

    Splitting each sector independently would match only the totals. Reports the maximum residual of each constraint.
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    values_col = F.col("values")
    sectors = list(SECTOR_PROXIES)
    proxy_names = [*SECTOR_PROXIES.values(), WORKPLACES]
    regional_df = inputs.values(
        [
            variable
            for variable in catalog.collected_at(model.NUTS3)
            if variable.name in sectors
        ]
    )
    totals_df = (
        pivot_variables(
            with_self_as_parent(regional_df), catalog, sectors, ["parent_code"]
        )
        .filter(F.forall(values_col, lambda total: total > 0))
        .select("parent_code", *(values_col[k].alias(f"total_{k}") for k in SECTORS))
    )
    seed_df = pivot_variables(
        inputs.municipal_values(*proxy_names), catalog, proxy_names, ["region_code"]
    ).select(
        "region_code",
        region_code_at_level(model.NUTS3).alias("parent_code"),
        values_col[len(sectors)].alias("size"),
        *((1 + non_negative(values_col[k])).alias(f"start_{k}") for k in SECTORS),
    )
    with inputs.write(output_dir, version, "balance sector jobs") as target:
        balanced_df = balance(
            seed_df.filter(F.col("size") > 0), totals_df, inputs.hierarchy
        )
        max_residuals = compute_max_residuals(balanced_df)
        log.info("largest remaining gaps, in jobs: %s", max_residuals)
        target.report("largest_gaps", max_residuals)
    sector_structs = (
        F.struct(F.lit(sectors[k]).alias("sector"), F.col(f"amount_{k}").alias("jobs"))
        for k in SECTORS
    )
    return balanced_df.select("region_code", F.inline(F.array(*sector_structs)))


def impute_missing_values(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    var_name: str = "broadband_share",
) -> DataFrame:
    """Impute missing values of a municipal rate, using the other municipal variables as features.

    Every municipality gets an out-of-fold prediction, and the holdout RMSE is reported.
    """
    inputs = Inputs(spark, input_dir)
    feature_names = [
        variable.name
        for variable in inputs.catalog.collected_at(model.LAU)
        if variable.name != var_name
    ]
    wide_df = pivot_variables(
        inputs.municipal_values(*feature_names, var_name),
        inputs.catalog,
        [*feature_names, var_name],
        ["region_id"],
    )
    municipalities_df = materialize(
        inputs.hierarchy.at(model.LAU).join(wide_df, "region_id", "left")
    )
    features = FeatureScaler.fit(municipalities_df, len(feature_names)).features()
    samples_df = municipalities_df.select(
        "region_code", features, F.col("values")[len(feature_names)].alias("observed")
    )
    predictions_df = predict_out_of_fold(samples_df, len(feature_names))
    with inputs.write(output_dir, version, "impute", var_name=var_name) as target:
        holdout_error = compute_holdout_rmse(predictions_df)
        log.info("held-out error of %s: %s", var_name, holdout_error)
        target.report("held_out_error", holdout_error)
    value_expr = "coalesce(observed, predicted) AS value"
    return predictions_df.selectExpr(
        "region_code",
        "observed",
        "observed IS NULL AS is_imputed",
        "predicted",
        value_expr,
    )


def learned_disaggregation(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
    var_name: str = WORKPLACES,
) -> DataFrame:
    """Disaggregate the NUTS3 totals of a municipal variable with a model trained on only those totals as labels.

    The model is saved and then reloaded for prediction. Since the municipal ground truth is known, the model's
    absolute error is reported alongside that of an equal-split baseline.
    """
    inputs = Inputs(spark, input_dir)
    feature_names = [
        v.name
        for v in inputs.catalog.collected_at(model.LAU, method=model.SUM)
        if v.name != var_name
    ]
    wide_df = pivot_variables(
        inputs.municipal_values(*feature_names, var_name),
        inputs.catalog,
        [*feature_names, var_name],
        ["region_code"],
    )
    columns = {
        "truth": F.col("values")[len(feature_names)],
        "values": F.slice("values", 1, len(feature_names)),
    }
    municipalities_df = materialize(
        wide_df.withColumns(
            {**columns, "parent_code": region_code_at_level(model.NUTS3)}
        ).filter("truth >= 0")
    )
    totals_df = municipalities_df.groupBy("parent_code").agg(
        F.sum("truth").alias("total")
    )
    with inputs.write(
        output_dir, version, "learned disaggregation", var_name=var_name
    ) as target:
        model_path = target.folder / "models/shares.json"
        target.run_stage(
            "train",
            lambda: ShareModel.fit(
                municipalities_df.drop("truth"), totals_df, feature_names
            ).save(model_path),
        )
        estimates_df = ShareModel.load(model_path).split(
            municipalities_df, totals_df, inputs.hierarchy
        )
        error_exprs = (
            "sum(abs(estimate - truth)) AS model",
            "sum(abs(equal_part - truth)) AS equal_split",
        )
        abs_errors = estimates_df.selectExpr(*error_exprs).first().asDict()
        log.info("absolute error of %s: %s", var_name, abs_errors)
        target.report("absolute_error", abs_errors)
    return estimates_df.select(
        "region_code", F.col("total").alias("nuts3_total"), "estimate"
    )
