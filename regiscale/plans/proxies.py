"""Proxy weights, shares and quality diagnostics. Operands are read from the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscale import model
from regiscale.catalog import matches_proxies, map_proxy_property
from regiscale.operators.allocation import count_equal_splits
from regiscale.operators.diagnostics import (
    backtest_proxies,
    compute_correlations,
    compute_level_drift,
    count_confidence_limiters,
)
from regiscale.operators.hierarchy import with_self_as_parent
from regiscale.operators.rollup import sum_by_ancestor
from regiscale.operators.shares import compute_ancestor_shares
from regiscale.operators.staging import union_all
from regiscale.operators.weights import (
    normalize_operands,
    get_operand_variables,
    compute_weight_rows,
)
from regiscale.plans.inputs import InputDir, Inputs
from regiscale.plans.waves import report_equal_splits
from regiscale.sources.schemas import STAGED_COLLECTED, STAGED_PATHWAYS
from regiscale.sources.scratch import materialize
from regiscale.sources.small import create_small_df
from regiscale.sources.versions import FIRST_VERSION, OutputDir


def validate_proxy_catalog(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Return each proxy's validation status, its operands and the number of staged rows that reference it."""
    inputs = Inputs(spark, input_dir)
    records = (
        (proxy.id, proxy.status, ",".join(proxy.operands) or None)
        for proxy in inputs.catalog.proxies
    )
    proxies_df = create_small_df(
        spark, records, "proxy_detail_id bigint, status string, operands string"
    )
    references_df = union_all(
        inputs.read(table).select("proxy_detail_id")
        for table in (STAGED_COLLECTED, STAGED_PATHWAYS)
    )
    usage_df = references_df.groupBy("proxy_detail_id").agg(
        F.count("*").alias("staged_rows")
    )
    return proxies_df.join(usage_df, "proxy_detail_id", "left").fillna(
        {"staged_rows": 0}
    )


def normalize_proxies(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Normalize each proxy operand by its maximum per country and level, as done when evaluating proxy equations.

    A variable that is constant within a country and level is normalized to 0.
    """
    inputs = Inputs(spark, input_dir)
    variables = get_operand_variables(inputs.catalog, inputs.catalog.equation_proxies)
    normalized_df = normalize_operands(
        inputs.stored_operands(variables, model.TARGET_LEVELS),
        inputs.hierarchy,
        variables,
    )
    columns = (
        "var_name",
        "region_id",
        "value",
        "normalized",
        "year",
        "confidence_level_id",
    )
    return inputs.catalog.with_names(normalized_df).select(*columns)


def proxy_weights(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """Compute each region's weight for each equation proxy, before and after masking by the proxy's criterion.

    The criterion is applied after normalization, so a threshold above 1 masks every region. Proxies that cannot be
    evaluated are logged and listed in the version's report.
    """
    inputs = Inputs(spark, input_dir)
    unusable_proxies = [
        {"proxy_detail_id": p.id, "problem": p.status}
        for p in inputs.catalog.proxies
        if not p.is_usable
    ]
    with inputs.write(output_dir, version, "proxy weights") as target:
        target.warn("unusable_proxies", unusable_proxies)
    columns = (
        "proxy_detail_id",
        "region_id",
        "raw_weight",
        "criterion_value",
        "weight",
        "year",
        "confidence_level_id",
    )
    proxies = inputs.catalog.equation_proxies
    operands_df = inputs.stored_operands(
        get_operand_variables(inputs.catalog, proxies), model.TARGET_LEVELS
    )
    return compute_weight_rows(
        operands_df, inputs.hierarchy, inputs.catalog, proxies
    ).select(*columns)


def proxy_shares(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Build reusable allocation keys: each region's share of every ancestor for every equation proxy."""
    inputs = Inputs(spark, input_dir)
    return compute_ancestor_shares(
        materialize(inputs.stored_weights(inputs.catalog.equation_proxies)),
        inputs.hierarchy,
    )


def bad_proxy_report(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: OutputDir = None,
    version: str = FIRST_VERSION,
) -> DataFrame:
    """List the variables, years and pathways that fall back to an equal split because a region's weights sum to 0.

    Also writes one JSON report per target level.
    """
    inputs = Inputs(spark, input_dir)
    routes_df = inputs.allocation(
        inputs.catalog.of_family(model.COLLECTED, model.PATHWAY)
    ).routes()
    with inputs.write(output_dir, version, "bad proxy report") as target:
        report_df = materialize(count_equal_splits(routes_df, inputs.catalog))
        report_equal_splits(target, report_df, model.TARGET_LEVELS)
    return report_df


def confidence_bottlenecks(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Count how often municipal confidence levels are limited by the source, the proxy entry or the proxy operands."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    proxies = catalog.equation_proxies
    sources_df = inputs.sources(catalog.of_family(model.COLLECTED, model.PATHWAY))
    confidence_df = sources_df.withColumn(
        "proxy_confidence",
        map_proxy_property(proxies, lambda proxy: proxy.confidence, "int"),
    )
    counts_df = catalog.with_names(
        count_confidence_limiters(
            confidence_df, materialize(inputs.stored_weights(proxies, [model.LAU]))
        )
    )
    return counts_df.select(
        "country",
        "var_name",
        "pairs",
        "mean_rating",
        "by_source",
        "by_proxy",
        "by_operands",
    )


def cross_level_drift(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Find regions where municipal estimates do not sum to the NUTS3 estimate of the same variable.

    Operands are normalized per level, so their relative weights in a composite proxy differ between levels.
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    allocation = inputs.allocation(
        catalog.collected_at(*model.get_coarser_levels(model.NUTS3)),
        [model.NUTS3, model.LAU],
    )
    allocated_df = (
        allocation.spread(whole_counts=False)
        .filter(matches_proxies(catalog.equation_proxies))
        .dropna(subset="value")
    )
    drift_df = catalog.with_names(compute_level_drift(allocated_df))
    return drift_df.select(
        "nuts3_code", "var_name", "direct_value", "lau_value", "drifts"
    )


def proxy_backtest(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Measure each proxy's error in reconstructing known municipal values from their NUTS3 totals; 0 is perfect."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    actuals_df = inputs.values(catalog.collected_at(model.LAU, method=model.SUM))
    errors_df = backtest_proxies(
        actuals_df,
        inputs.stored_weights(catalog.equation_proxies, [model.LAU]),
        inputs.hierarchy,
    )
    return catalog.with_names(errors_df).select(
        "var_name", "proxy_detail_id", "municipalities", "misplaced_share"
    )


def proxy_correlations(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Correlate every NUTS3 variable with every additive municipal variable summed to NUTS3, for proxy selection."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.catalog
    targets_df = with_self_as_parent(inputs.values(catalog.collected_at(model.NUTS3)))
    candidates_df = sum_by_ancestor(
        inputs.values(catalog.collected_at(model.LAU, method=model.SUM)), [model.NUTS3]
    )
    correlations_df = catalog.with_names(
        compute_correlations(targets_df, candidates_df), "target_id", "target_name"
    )
    correlations_df = catalog.with_names(
        correlations_df, "candidate_id", "candidate_name"
    )
    return correlations_df.select(
        "target_name", "candidate_name", "regions", "correlation"
    )
