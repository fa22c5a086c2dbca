"""Registry of runnable jobs. Each takes a Spark session and an input location, and returns a DataFrame."""

from regiscale.plans.analysis import (
    annual_pathway_budgets,
    approx_pathway_spread,
    approx_region_coverage,
    approx_value_quantiles,
    climate_exposure,
    climate_trends,
    municipal_rankings,
    pathway_savings,
    resident_weighted_rollup,
)
from regiscale.plans.audits import stale_indicators, trace_estimates, truncation_losses
from regiscale.plans.corrections import (
    incremental_rollup,
    merge_revisions,
    rebuild_after_revisions,
    resolve_revision_keys,
)
from regiscale.plans.disaggregation import (
    allocate_by_residents,
    allocate_whole_counts,
    disaggregate_climate,
    disaggregate_collected,
    disaggregate_pathways,
    disaggregate_to_lau,
    disaggregate_to_nuts1,
    disaggregate_to_nuts2,
    disaggregate_to_nuts3,
    refresh_pathway_variable,
    refresh_variables,
    resume_stopped_run,
    stepwise_disaggregation,
)
from regiscale.plans.estimation import (
    balance_sector_jobs,
    fill_gaps_from_ancestors,
    impute_missing_values,
    learned_disaggregation,
)
from regiscale.plans.indicators import derive_indicators, derive_with_stored_sql
from regiscale.plans.maintenance import (
    clear_failed_slices,
    compact_fact_table,
    consolidate_version,
    delete_slice,
    purge_collected_variables,
    purge_unfinished_variables,
)
from regiscale.plans.planning import (
    plan_disaggregation_jobs,
    variable_build_order,
    variable_dependents,
)
from regiscale.plans.previews import preview_proxy_change
from regiscale.plans.proxies import (
    bad_proxy_report,
    confidence_bottlenecks,
    cross_level_drift,
    normalize_proxies,
    proxy_backtest,
    proxy_correlations,
    proxy_shares,
    proxy_weights,
    validate_proxy_catalog,
)
from regiscale.plans.proxy_design import learn_proxy_weights, suggest_proxy_equations
from regiscale.plans.quality import (
    audit_region_hierarchy,
    coverage_and_confidence,
    outlier_values,
    reconcile_levels,
    release_diff,
    unallocated_sources,
    validate_staged_rows,
)
from regiscale.plans.release import (
    build_all_levels,
    build_mini_release,
    rebuild_countries,
)
from regiscale.plans.similarity import municipality_typology, peer_municipalities
from regiscale.streaming.deliveries import (
    stream_climate_rollup,
    stream_load_collected,
    stream_pathway_allocation,
)
from regiscale.streaming.revisions import stream_latest_revisions, stream_refresh_bursts

__all__ = [
    "allocate_by_residents",
    "allocate_whole_counts",
    "annual_pathway_budgets",
    "approx_pathway_spread",
    "approx_region_coverage",
    "approx_value_quantiles",
    "audit_region_hierarchy",
    "bad_proxy_report",
    "balance_sector_jobs",
    "build_all_levels",
    "build_mini_release",
    "clear_failed_slices",
    "climate_exposure",
    "climate_trends",
    "compact_fact_table",
    "confidence_bottlenecks",
    "consolidate_version",
    "coverage_and_confidence",
    "cross_level_drift",
    "delete_slice",
    "derive_indicators",
    "derive_with_stored_sql",
    "disaggregate_climate",
    "disaggregate_collected",
    "disaggregate_pathways",
    "disaggregate_to_lau",
    "disaggregate_to_nuts1",
    "disaggregate_to_nuts2",
    "disaggregate_to_nuts3",
    "fill_gaps_from_ancestors",
    "impute_missing_values",
    "incremental_rollup",
    "learn_proxy_weights",
    "learned_disaggregation",
    "merge_revisions",
    "municipal_rankings",
    "municipality_typology",
    "normalize_proxies",
    "outlier_values",
    "pathway_savings",
    "peer_municipalities",
    "plan_disaggregation_jobs",
    "preview_proxy_change",
    "proxy_backtest",
    "proxy_correlations",
    "proxy_shares",
    "proxy_weights",
    "purge_collected_variables",
    "purge_unfinished_variables",
    "rebuild_after_revisions",
    "rebuild_countries",
    "reconcile_levels",
    "refresh_pathway_variable",
    "refresh_variables",
    "release_diff",
    "resident_weighted_rollup",
    "resolve_revision_keys",
    "resume_stopped_run",
    "stale_indicators",
    "stepwise_disaggregation",
    "stream_climate_rollup",
    "stream_latest_revisions",
    "stream_load_collected",
    "stream_pathway_allocation",
    "stream_refresh_bursts",
    "suggest_proxy_equations",
    "trace_estimates",
    "truncation_losses",
    "unallocated_sources",
    "validate_proxy_catalog",
    "validate_staged_rows",
    "variable_build_order",
    "variable_dependents",
]
